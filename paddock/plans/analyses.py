"""The warehouse's standing questions: wins, poles, venues, podiums, points and
nationalities.

Each question reads one snapshot month with exact repeated lines counted once.
Answers group by the driver's display name, as the reports built on them do, so
different drivers who share a name are merged (``namesake_drivers`` lists
them). Every ``*_SQL`` constant states the same question for DuckDB over the
raw tables with default parameters; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock import DEFAULT_MONTH
from paddock.functions.columns import count_where, date_key, driver_name, is_podium
from paddock.sources.tables import month_results, month_values

NAME_PARTS = ["given_name", "family_name"]


def driver_wins(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Race wins (rows with position 1, whatever the status) per display name, most first."""
    r = month_results(spark, root, month, [*NAME_PARTS])
    return (
        r.where(F.col("position") == 1)
        .groupBy(driver_name().alias("driver_name"))
        .agg(F.count(F.lit(1)).alias("races_won"))
        .orderBy(F.desc("races_won"), F.asc_nulls_first("driver_name"))
    )


DRIVER_WINS_SQL = """
WITH r AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12')
SELECT given_name || ' ' || family_name AS driver_name, count(*) AS races_won
FROM r WHERE position = 1
GROUP BY 1
ORDER BY races_won DESC, driver_name NULLS FIRST
"""


def driver_poles(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Starts from grid slot 1 per display name, most first. No qualifying data is
    involved: a race may have no such start, or several."""
    r = month_results(spark, root, month, [*NAME_PARTS, "grid"])
    return (
        r.where(F.col("grid") == 1)
        .groupBy(driver_name().alias("driver_name"))
        .agg(F.count(F.lit(1)).alias("poles"))
        .orderBy(F.desc("poles"), F.asc_nulls_first("driver_name"))
    )


DRIVER_POLES_SQL = """
WITH r AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12')
SELECT given_name || ' ' || family_name AS driver_name, count(*) AS poles
FROM r WHERE grid = 1
GROUP BY 1
ORDER BY poles DESC, driver_name NULLS FIRST
"""

VENUE = ["latitude", "longitude", "country", "locality"]
RACE_AT_VENUE = ["race_name", "circuit_id", "circuit_name", "race_date"]


def races_per_venue(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Races held per venue location, most first.

    A race here is a title at a circuit on one day, so several series running
    the same event count once. Distinct tuples are taken first (partial
    aggregation shrinks them before the shuffle), then counted per venue.
    Tuples holding nulls count like any other, which ``count(distinct)`` would not do.
    """
    rows = month_values(spark, root, month, [*VENUE, *RACE_AT_VENUE])
    return (
        rows.distinct()
        .groupBy(*VENUE)
        .agg(F.count(F.lit(1)).alias("races_held"))
        .orderBy(F.desc("races_held"), *[F.asc_nulls_first(c) for c in VENUE])
    )


RACES_PER_VENUE_SQL = """
WITH r AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12'),
t AS (SELECT DISTINCT latitude, longitude, country, locality,
                      race_name, circuit_id, circuit_name, race_date FROM r)
SELECT latitude, longitude, country, locality, count(*) AS races_held
FROM t GROUP BY ALL
ORDER BY races_held DESC, latitude NULLS FIRST, longitude NULLS FIRST,
         country NULLS FIRST, locality NULLS FIRST
"""


def constructor_podiums(
    spark: SparkSession,
    root: str,
    month: str = DEFAULT_MONTH,
    constructor_ids: Sequence[str] = ("vulcan",),
    first_year: int = 2000,
    last_year: int = 2022,
) -> DataFrame:
    """Top-three finishes per team name and season for chosen teams, by year.

    Every car counts, whatever its status, and a team name with no podium in a
    season shows 0. A renamed team appears once per name.
    """
    r = month_results(spark, root, month, ["constructor_id", "constructor_name"])
    return (
        r.where(
            F.col("constructor_id").isin(list(constructor_ids))
            & F.col("season").between(first_year, last_year)
        )
        .groupBy("constructor_name", F.col("season").alias("year"))
        .agg(count_where(is_podium()).alias("podiums"))
        .orderBy("year", F.asc_nulls_first("constructor_name"))
    )


CONSTRUCTOR_PODIUMS_SQL = """
WITH r AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12')
SELECT constructor_name, season AS year,
       count(CASE WHEN position IN (1, 2, 3) THEN 1 END) AS podiums
FROM r
WHERE constructor_id IN ('vulcan') AND season BETWEEN 2000 AND 2022
GROUP BY constructor_name, season
ORDER BY year, constructor_name NULLS FIRST
"""


def points_progression(
    spark: SparkSession,
    root: str,
    month: str = DEFAULT_MONTH,
    driver_names: Sequence[str] | None = None,
    season: int = 2021,
) -> DataFrame:
    """Running championship points of chosen drivers through one season.

    ``driver_names`` lists display names; None follows every named driver. The
    running sum is ordered by round, then series, then position, so a driver
    with two entries in one race (a shared car) gets a defined order. The
    window is partitioned by name within one season, so each partition holds
    one driver's season.
    """
    r = month_results(spark, root, month, [*NAME_PARTS, "points"])
    named = r.where(F.col("season") == season).withColumn("driver_name", driver_name())
    if driver_names is None:
        named = named.where(F.col("driver_name").isNotNull())
    else:
        named = named.where(F.col("driver_name").isin(list(driver_names)))
    w = (
        Window.partitionBy("driver_name")
        .orderBy("round", "series", "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return named.select(
        "driver_name", "series", "round", "position", F.sum("points").over(w).alias("cpoints")
    )


POINTS_PROGRESSION_SQL = """
WITH r AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12'),
s AS (SELECT given_name || ' ' || family_name AS driver_name, series, round, position, points
      FROM r WHERE season = 2021)
SELECT driver_name, series, round, position,
       sum(points) OVER (PARTITION BY driver_name ORDER BY round, series, position
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpoints
FROM s WHERE driver_name IS NOT NULL
"""


def season_points(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH, season: int = 2021
) -> DataFrame:
    """Total points per display name in one season, zero scorers included."""
    r = month_results(spark, root, month, [*NAME_PARTS, "points"])
    return (
        r.where(F.col("season") == season)
        .groupBy(driver_name().alias("driver_name"))
        .agg(F.sum("points").alias("total_points"))
        .select("total_points", "driver_name")
    )


SEASON_POINTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12')
SELECT sum(points) AS total_points, given_name || ' ' || family_name AS driver_name
FROM r WHERE season = 2021
GROUP BY 2
"""


def season_points_by_date_substring(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH, text: str = "2021"
) -> DataFrame:
    """Total points per display name over races whose eight-digit date key
    contains ``text`` anywhere.

    Some reports pick a season this way; note that '2021' also
    matches 10 to 19 February of years ending in 2. ``season_points`` selects
    by the season itself.
    """
    r = month_results(spark, root, month, [*NAME_PARTS, "points", "race_date"])
    return (
        r.where(date_key("race_date").contains(text))
        .groupBy(driver_name().alias("driver_name"))
        .agg(F.sum("points").alias("total_points"))
        .select("total_points", "driver_name")
    )


SEASON_POINTS_BY_DATE_SUBSTRING_SQL = """
WITH r AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12')
SELECT sum(points) AS total_points, given_name || ' ' || family_name AS driver_name
FROM r WHERE strftime(race_date, '%Y%m%d') LIKE '%2021%'
GROUP BY 2
"""


def drivers_by_nationality(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Distinct display names per driver nationality, most first; a null name
    counts as one value and namesakes of one nationality count once."""
    rows = month_values(spark, root, month, ["driver_nationality", *NAME_PARTS])
    return (
        rows.select("driver_nationality", driver_name().alias("driver_name"))
        .distinct()
        .groupBy("driver_nationality")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), F.asc_nulls_first("driver_nationality"))
    )


DRIVERS_BY_NATIONALITY_SQL = """
WITH r AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12'),
t AS (SELECT DISTINCT driver_nationality, given_name || ' ' || family_name AS driver_name FROM r)
SELECT driver_nationality, count(*) AS total
FROM t GROUP BY driver_nationality
ORDER BY total DESC, driver_nationality NULLS FIRST
"""


def constructors_by_nationality(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Distinct team names per team nationality, most first; a team renamed over
    the years counts once per name."""
    rows = month_values(spark, root, month, ["constructor_nationality", "constructor_name"])
    return (
        rows.distinct()
        .groupBy("constructor_nationality")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), F.asc_nulls_first("constructor_nationality"))
    )


CONSTRUCTORS_BY_NATIONALITY_SQL = """
WITH r AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12'),
t AS (SELECT DISTINCT constructor_nationality, constructor_name FROM r)
SELECT constructor_nationality, count(*) AS total
FROM t GROUP BY constructor_nationality
ORDER BY total DESC, constructor_nationality NULLS FIRST
"""


def constructor_directory(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Distinct team nationality and team id pairs, sorted by both, nulls first."""
    rows = month_values(spark, root, month, ["constructor_nationality", "constructor_id"])
    return rows.distinct().orderBy(
        F.asc_nulls_first("constructor_nationality"), F.asc_nulls_first("constructor_id")
    )


CONSTRUCTOR_DIRECTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12')
SELECT DISTINCT constructor_nationality, constructor_id FROM r
ORDER BY constructor_nationality NULLS FIRST, constructor_id NULLS FIRST
"""
