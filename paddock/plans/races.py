"""Questions about races, circuits and teams: lap records, margins, fields,
calendars, retirements and team names.

A race is (series, season, round). Questions that only take minima, maxima
or distinct values read the month's rows as they are; the rest count each
entry once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock import DEFAULT_MONTH
from paddock.functions.columns import (
    count_where,
    decade,
    driver_name,
    is_classified,
    is_win,
    lap_time_ms,
)
from paddock.schema import RACE_KEY
from paddock.sources.tables import month_results, month_values

_R = "WITH r AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12')"
_LAP_MS = (
    "CASE WHEN regexp_full_match(fastest_lap_time, '[0-9]+:[0-9]{2}[.][0-9]{3}') THEN "
    "CAST(split_part(fastest_lap_time, ':', 1) AS BIGINT) * 60000 "
    "+ CAST(split_part(split_part(fastest_lap_time, ':', 2), '.', 1) AS BIGINT) * 1000 "
    "+ CAST(split_part(fastest_lap_time, '.', 2) AS BIGINT) END"
)


def circuit_lap_records(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Fastest race lap ever set at each circuit, with who set it and when.

    One aggregation: the minimum of (lap ms, season, round, series, position)
    picks the record and breaks ties toward the earliest race; partial
    aggregation keeps a busy circuit from landing all its rows in one task.
    """
    rows = month_values(
        spark,
        root,
        month,
        ["circuit_id", "fastest_lap_time", "driver_id", "series", "season", "round", "position"],
    )
    timed = rows.withColumn("ms", lap_time_ms()).where(F.col("ms").isNotNull())
    best = timed.groupBy("circuit_id").agg(
        F.min(
            F.struct(
                "ms", "season", "round", "series", "position", "fastest_lap_time", "driver_id"
            )
        ).alias("b")
    )
    return best.select(
        "circuit_id",
        F.col("b.ms").alias("best_lap_ms"),
        F.col("b.fastest_lap_time").alias("fastest_lap_time"),
        F.col("b.driver_id").alias("driver_id"),
        F.col("b.series").alias("series"),
        F.col("b.season").alias("season"),
        F.col("b.round").alias("round"),
    )


CIRCUIT_LAP_RECORDS_SQL = f"""
{_R},
t AS (SELECT *, {_LAP_MS} AS ms FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY circuit_id
                                   ORDER BY ms, season, round, series, position) AS rn
      FROM t WHERE ms IS NOT NULL)
SELECT circuit_id, ms AS best_lap_ms, fastest_lap_time, driver_id, series, season, round
FROM k WHERE rn = 1
"""


def circuit_usage(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """First and last season, races held and race titles used per circuit."""
    rows = month_values(spark, root, month, ["circuit_id", "series", "season", "round", "race_name"])
    return rows.groupBy("circuit_id").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("series", "season", "round").alias("races"),
        F.count_distinct("race_name").alias("titles"),
    )


CIRCUIT_USAGE_SQL = f"""
{_R}
SELECT circuit_id, min(season) AS first_season, max(season) AS last_season,
       count(DISTINCT (series, season, round)) AS races, count(DISTINCT race_name) AS titles
FROM r GROUP BY circuit_id
"""


def circuit_winners(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Wins per driver at each circuit, with the date of the latest."""
    r = month_results(spark, root, month, ["circuit_id", "driver_id", "race_date"])
    return (
        r.where(is_win())
        .groupBy("circuit_id", "driver_id")
        .agg(F.count(F.lit(1)).alias("wins"), F.max("race_date").alias("last_win"))
    )


CIRCUIT_WINNERS_SQL = f"""
{_R}
SELECT circuit_id, driver_id, count(*) AS wins, max(race_date) AS last_win
FROM r WHERE position = 1 GROUP BY ALL
"""


def entrants_per_race(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Entries, classified finishers and retirements of every race."""
    r = month_results(spark, root, month, ["race_date", "position_text"])
    return r.groupBy(*RACE_KEY).agg(
        F.min("race_date").alias("race_date"),
        F.count(F.lit(1)).alias("entries"),
        count_where(is_classified()).alias("classified"),
        count_where(F.col("position_text") == "R").alias("retired"),
    )


ENTRANTS_PER_RACE_SQL = f"""
{_R}
SELECT series, season, round, min(race_date) AS race_date, count(*) AS entries,
       count(*) FILTER (WHERE regexp_full_match(position_text, '[0-9]+')) AS classified,
       count(*) FILTER (WHERE position_text = 'R') AS retired
FROM r GROUP BY ALL
"""


def winning_margins(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Gap in ms between winner and runner-up of every race whose winner has a time.

    Positions are unique within a race, so conditional aggregates pick the
    first two rows without a self-join.
    """
    r = month_results(spark, root, month, ["driver_id", "millis"])
    per_race = r.groupBy(*RACE_KEY).agg(
        F.max(F.when(F.col("position") == 1, F.col("millis"))).alias("_w_ms"),
        F.max(F.when(F.col("position") == 1, F.col("driver_id"))).alias("winner_id"),
        F.max(F.when(F.col("position") == 2, F.col("millis"))).alias("_r_ms"),
    )
    return per_race.where(F.col("_w_ms").isNotNull()).select(
        *RACE_KEY, "winner_id", (F.col("_r_ms") - F.col("_w_ms")).alias("margin_ms")
    )


WINNING_MARGINS_SQL = f"""
{_R},
w AS (SELECT series, season, round, driver_id AS winner_id, millis FROM r
      WHERE position = 1 AND millis IS NOT NULL),
s AS (SELECT series, season, round, millis FROM r WHERE position = 2)
SELECT w.series, w.season, w.round, w.winner_id, s.millis - w.millis AS margin_ms
FROM w LEFT JOIN s USING (series, season, round)
"""


def race_classification(
    spark: SparkSession,
    root: str,
    month: str = DEFAULT_MONTH,
    series: str | None = None,
    season: int | None = None,
    round: int | None = None,
) -> DataFrame:
    """Full classification of one race, sorted by position.

    Of the races that have the given series, season and round, the latest is reported
    (greatest season, round, series); it is found by an aggregate joined back as one row.
    """
    r = month_results(
        spark,
        root,
        month,
        [
            "position_text",
            "driver_id",
            "given_name",
            "family_name",
            "constructor_name",
            "grid",
            "laps",
            "status",
            "race_time",
            "points",
        ],
    )
    named = {"series": series, "season": season, "round": round}
    named = {c: value for c, value in named.items() if value is not None}
    races = month_values(spark, root, month, RACE_KEY)
    for c, value in named.items():
        races, r = races.where(F.col(c) == value), r.where(F.col(c) == value)
    latest = races.agg(F.max(F.struct("season", "round", "series")).alias("m")).select("m.*")
    chosen = r if len(named) == len(RACE_KEY) else r.join(F.broadcast(latest), RACE_KEY)
    return chosen.select(
        "position",
        "position_text",
        "driver_id",
        driver_name().alias("driver_name"),
        "constructor_name",
        "grid",
        "laps",
        "status",
        "race_time",
        "points",
    ).orderBy("position")


RACE_CLASSIFICATION_SQL = f"""
{_R},
latest AS (SELECT series, season, round FROM r ORDER BY season DESC, round DESC, series DESC LIMIT 1)
SELECT position, position_text, driver_id, given_name || ' ' || family_name AS driver_name,
       constructor_name, grid, laps, status, race_time, points
FROM r JOIN latest USING (series, season, round)
ORDER BY position
"""


def season_calendar(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Rounds of every series season with date, title and venue; a race listed
    with conflicting dates or venues shows once per variant."""
    cal = ["series", "season", "round", "race_date", "race_name", "circuit_id"]
    r = month_results(spark, root, month, cal)
    return r.groupBy(*cal).agg(F.count(F.lit(1)).alias("entries"))


SEASON_CALENDAR_SQL = f"""
{_R}
SELECT series, season, round, race_date, race_name, circuit_id, count(*) AS entries
FROM r GROUP BY ALL
"""


def retirement_reasons_by_decade(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Retirements (position text 'R') per cause and decade, with each cause's
    share of the decade's retirements."""
    r = month_results(spark, root, month, ["position_text", "status"])
    counts = (
        r.where(F.col("position_text") == "R")
        .groupBy(decade().alias("decade"), "status")
        .agg(F.count(F.lit(1)).alias("retirements"))
    )
    per_decade = Window.partitionBy("decade")
    return counts.withColumn(
        "share", F.col("retirements") / F.sum("retirements").over(per_decade)
    )


RETIREMENT_REASONS_BY_DECADE_SQL = f"""
{_R},
c AS (SELECT CAST(season - season % 10 AS INT) AS decade, status, count(*) AS retirements
      FROM r WHERE position_text = 'R' GROUP BY ALL)
SELECT decade, status, retirements,
       retirements / sum(retirements) OVER (PARTITION BY decade) AS share
FROM c
"""


def fastest_lap_awards(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Fastest laps of the race (rank 1) per driver, with the first season."""
    r = month_results(spark, root, month, ["driver_id", "fastest_lap_rank"])
    return (
        r.where(F.col("fastest_lap_rank") == 1)
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("awards"), F.min("season").alias("first_season"))
    )


FASTEST_LAP_AWARDS_SQL = f"""
{_R}
SELECT driver_id, count(*) AS awards, min(season) AS first_season
FROM r WHERE fastest_lap_rank = 1 GROUP BY driver_id
"""


def constructor_podium_pivot(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """First, second and third places side by side per team (zeros kept)."""
    r = month_results(spark, root, month, ["constructor_id"])
    pivoted = r.groupBy("constructor_id").pivot("position", [1, 2, 3]).count()
    return pivoted.select(
        "constructor_id",
        *[F.coalesce(F.col(str(p)), F.lit(0)).cast("bigint").alias(f"p{p}") for p in (1, 2, 3)],
    )


CONSTRUCTOR_PODIUM_PIVOT_SQL = f"""
{_R}
SELECT constructor_id,
       count(*) FILTER (WHERE position = 1) AS p1,
       count(*) FILTER (WHERE position = 2) AS p2,
       count(*) FILTER (WHERE position = 3) AS p3
FROM r GROUP BY constructor_id
"""


def constructor_name_history(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Each team id's names with the seasons they were used and their entries."""
    r = month_results(spark, root, month, ["constructor_id", "constructor_name"])
    return r.groupBy("constructor_id", "constructor_name").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count(F.lit(1)).alias("entries"),
    )


CONSTRUCTOR_NAME_HISTORY_SQL = f"""
{_R}
SELECT constructor_id, constructor_name, min(season) AS first_season,
       max(season) AS last_season, count(*) AS entries
FROM r GROUP BY ALL
"""



# Finishing statuses that record a failure of the car itself (as opposed to
# accidents, collisions, disqualifications or withdrawals).
MECHANICAL_STATUSES = [
    "Engine",
    "Gearbox",
    "Transmission",
    "Clutch",
    "Hydraulics",
    "Electrical",
    "Brakes",
    "Suspension",
    "Driveshaft",
    "Wheel",
    "Oil leak",
    "Overheating",
    "Fuel system",
    "Fuel pressure",
    "Power Unit",
]


def constructor_reliability(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Per team and series season: entries, retirements, and the share of
    entries that ended in a mechanical failure."""
    r = month_results(spark, root, month, ["constructor_id", "position_text", "status"])
    mechanical = (F.col("position_text") == "R") & F.col("status").isin(MECHANICAL_STATUSES)
    return (
        r.groupBy("series", "season", "constructor_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            count_where(F.col("position_text") == "R").alias("retirements"),
            count_where(mechanical).alias("mechanical_failures"),
        )
        .withColumn("mechanical_rate", F.col("mechanical_failures") / F.col("entries"))
    )


CONSTRUCTOR_RELIABILITY_SQL = f"""
{_R}
SELECT series, season, constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE position_text = 'R') AS retirements,
       count(*) FILTER (WHERE position_text = 'R' AND status IN ({", ".join(f"'{s}'" for s in MECHANICAL_STATUSES)})) AS mechanical_failures,
       (count(*) FILTER (WHERE position_text = 'R' AND status IN ({", ".join(f"'{s}'" for s in MECHANICAL_STATUSES)}))) / count(*) AS mechanical_rate
FROM r GROUP BY ALL
"""
