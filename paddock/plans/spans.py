"""Distinct counts for any span of seasons, answered from one small summary per season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import DEFAULT_MONTH
from paddock.operators.storage import stored_once
from paddock.sources.tables import month_results

COUNTED = {"drivers": "driver_id", "constructors": "constructor_id", "circuits": "circuit_id"}
#: Sketches keep up to 2 to this power ids: exact below, and off by 0.8 % as a rule beyond.
SKETCH_POWER = 14


def season_summaries(results: DataFrame) -> DataFrame:
    """Per season: its number of entries, and a sketch of the ids of each kind. Sketches can be merged, so that
    someone who raced in several seasons counts once."""
    sketches = [F.theta_sketch_agg(column, SKETCH_POWER).alias(name) for name, column in COUNTED.items()]
    return results.groupBy("season").agg(F.count("*").alias("entries"), *sketches)


def span_counts(summaries: DataFrame) -> DataFrame:
    """Counts for every span of the summarised seasons.

    Each season's summary goes to all spans that hold it. Seasons are years, so there are few.
    """
    seasons = summaries.select("season")
    spans = seasons.select(F.col("season").alias("first_season")).join(seasons.select(F.col("season").alias("last_season")), F.expr("first_season <= last_season"))
    inside = F.broadcast(spans).join(summaries, F.col("season").between(F.col("first_season"), F.col("last_season")))
    merged = [F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_POWER)).cast("long").alias(name) for name in COUNTED]
    return inside.groupBy("first_season", "last_season").agg(F.sum("entries").alias("entries"), *merged)


def season_span_counts(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Entries, drivers, teams and circuits of every span of seasons, over all series."""
    results = month_results(spark, root, month, ["season", *COUNTED.values()])
    return span_counts(stored_once(season_summaries(results), "season-summaries"))
