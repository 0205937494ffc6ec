"""Forecasts of a podium from what is known when a race starts.

Every entry gets the record of its driver and its team over earlier race days, the whole
of it and the last year, and its place on the grid. A logistic regression learns from
seasons long past. Nothing that a race brought is ever an input of its own forecasts, nor
of others run on the same day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock import DEFAULT_MONTH
from paddock.operators.storage import stored_once
from paddock.schema import ENTRY_KEY, RACE_KEY
from paddock.sources.tables import month_results

LAST_TRAINING_SEASON = 2016
PODIUM = 3
#: Days that count as recent form.
RECENT = 365
#: Races at the average rate that everyone starts with, so that a single podium isn't a certainty.
STARTERS = 5.0
#: Podiums among as many entries, before anything is known of a driver or team.
USUAL = 0.12
#: A chance is never closer to 0 or 1.
LEAST_CHANCE = 1e-4

#: Whose record counts. A team is followed by series, since one can enter them all.
RECORDS = {"driver": ["driver_id"], "team": ["series", "constructor_id"], "pairing": ["series", "constructor_id", "driver_id"]}


def _log_odds(podiums: Column, entries: Column) -> Column:
    rate = (podiums + STARTERS * USUAL) / (entries + STARTERS)
    return F.log(rate / (1 - rate))


def earlier_record(entries: DataFrame, who: list[str], name: str) -> DataFrame:
    """Podium rate of ``who`` over race days before each of theirs, as log odds.

    Days are added up first, so that the window holds one row a day and not one an entry.
    """
    days = entries.groupBy(*who, "day").agg(F.sum("podium").alias("podiums"), F.count("*").alias("n"))
    before = Window.partitionBy(*who).orderBy("day")
    spans = {"career": before.rangeBetween(Window.unboundedPreceding, -1), "recent": before.rangeBetween(-RECENT, -1)}
    total = lambda c, span: F.coalesce(F.sum(c).over(span), F.lit(0))
    rates = [_log_odds(total("podiums", span), total("n", span)).alias(f"{name}_{label}") for label, span in spans.items()]
    return days.select(*who, "day", *rates)


def race_features(results: DataFrame) -> tuple[DataFrame, list[str]]:
    """Entries with all that is known of them at the start, and the names of those columns.

    Takes the entry key, race_date, driver_id, constructor_id and grid. A start from the pit lane
    (grid 0) counts as the last place of the grid.
    """
    entries = results.withColumn("day", F.datediff("race_date", F.lit("1900-01-01"))).withColumn("podium", (F.col("position") <= PODIUM).cast("int"))
    field = entries.groupBy(*RACE_KEY).agg(F.count("*").alias("field"))
    joined = [(earlier_record(entries, who, name), [*who, "day"]) for name, who in RECORDS.items()]
    rows = reduce(lambda df, x: df.join(*x), joined, entries.join(field, RACE_KEY))
    slot = F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.greatest("field", F.lit(1)))
    rows = rows.withColumns({"front": 1 / slot, "slot": F.log(slot), "place": slot / F.col("field"), "first_rows": (slot <= PODIUM).cast("double")})
    names = [f"{name}_{span}" for name in RECORDS for span in ("career", "recent")]
    return rows, ["front", "slot", "place", "first_rows", *names]


def podium_forecast(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH, last_training_season: int = LAST_TRAINING_SEASON
) -> DataFrame:
    """The chance of a podium for every entry after ``last_training_season``.

    Where the training seasons hold only podiums or none, or nothing at all, everyone gets their share.
    """
    rows, names = race_features(month_results(spark, root, month, ["race_date", "driver_id", "constructor_id", "grid"]))
    rows = stored_once(VectorAssembler(inputCols=names, outputCol="features").transform(rows).select(*ENTRY_KEY, "driver_id", "podium", "features"), "entries")
    known, asked = rows.where(F.col("season") <= last_training_season), rows.where(F.col("season") > last_training_season)
    share = known.agg(F.avg("podium")).first()[0]
    if share is None or share in (0, 1):
        chance = F.lit(USUAL if share is None else float(share))
    else:
        model = LogisticRegression(labelCol="podium", regParam=1e-4, maxIter=50).fit(known)
        asked, chance = model.transform(asked), vector_to_array("probability")[1]
    chance = F.least(F.greatest(chance, F.lit(LEAST_CHANCE)), F.lit(1 - LEAST_CHANCE))
    return asked.select("series", "season", "round", "position", "driver_id", chance.alias("podium_chance"))
