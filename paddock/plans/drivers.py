"""Questions about drivers: careers, team moves, team-mates, namesakes,
shared cars, pole conversion, places gained and youngest winners.

Drivers are identified by ``driver_id`` here, unlike the name-based standing
questions; ``namesake_drivers`` shows where the two views differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock import DEFAULT_MONTH
from paddock.functions.columns import (
    count_where,
    driver_name,
    is_classified,
    is_podium,
    is_pole,
    is_win,
)
from paddock.schema import RACE_KEY
from paddock.sources.tables import month_results, month_values

_R = "WITH r AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12')"


def driver_career_summary(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Seasons, entries, races, wins, podiums, poles and points per driver id."""
    r = month_results(spark, root, month, ["driver_id", "points", "grid"])
    return r.groupBy("driver_id").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct(*RACE_KEY).alias("races"),
        count_where(is_win()).alias("wins"),
        count_where(is_podium()).alias("podiums"),
        count_where(is_pole()).alias("poles"),
        F.sum("points").alias("points"),
    )


DRIVER_CAREER_SUMMARY_SQL = f"""
{_R}
SELECT driver_id, min(season) AS first_season, max(season) AS last_season, count(*) AS entries,
       count(DISTINCT (series, season, round)) AS races,
       count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position IN (1, 2, 3)) AS podiums,
       count(*) FILTER (WHERE grid = 1) AS poles,
       sum(points) AS points
FROM r GROUP BY driver_id
"""


def driver_team_moves(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Seasons in which a driver's main team differs from the previous season raced.

    The main team of a season is the team with most of the driver's entries
    over all series, ties to the smallest id (the minimum of (-entries, id)).
    """
    r = month_results(spark, root, month, ["driver_id", "constructor_id"])
    counts = r.groupBy("driver_id", "season", "constructor_id").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("driver_id", "season").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("constructor_id").alias("id"))).alias("m")
    ).select("driver_id", "season", F.col("m.id").alias("team"))
    career = Window.partitionBy("driver_id").orderBy("season")
    moves = main.select(
        "driver_id",
        "season",
        F.lag("season").over(career).alias("from_season"),
        F.lag("team").over(career).alias("from_constructor"),
        F.col("team").alias("to_constructor"),
    )
    return moves.where(
        F.col("from_season").isNotNull() & (F.col("from_constructor") != F.col("to_constructor"))
    )


DRIVER_TEAM_MOVES_SQL = f"""
{_R},
c AS (SELECT driver_id, season, constructor_id, count(*) AS n FROM r GROUP BY ALL),
m AS (SELECT driver_id, season, constructor_id AS team FROM (
        SELECT *, row_number() OVER (PARTITION BY driver_id, season ORDER BY n DESC, constructor_id) AS rn
        FROM c) WHERE rn = 1),
l AS (SELECT driver_id, season, lag(season) OVER (PARTITION BY driver_id ORDER BY season) AS from_season,
             lag(team) OVER (PARTITION BY driver_id ORDER BY season) AS from_constructor,
             team AS to_constructor FROM m)
SELECT * FROM l WHERE from_season IS NOT NULL AND from_constructor <> to_constructor
"""


def teammate_head_to_head(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Head-to-head of team-mates in races both started for the same team.

    A driver's place for a team in a race is their best position there. The
    pairing is an equi-join on (race, team), so it only meets the few cars a
    team fields in one race, never a whole team's history.
    """
    r = month_results(spark, root, month, ["constructor_id", "driver_id"])
    team_race = [*RACE_KEY, "constructor_id"]
    places = r.groupBy(*team_race, "driver_id").agg(F.min("position").alias("place"))
    a = places.select(*team_race, F.col("driver_id").alias("driver_a"), F.col("place").alias("pa"))
    b = places.select(*team_race, F.col("driver_id").alias("driver_b"), F.col("place").alias("pb"))
    pairs = a.join(b, team_race).where(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("series", "season", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"),
        count_where(F.col("pa") < F.col("pb")).alias("a_ahead"),
        count_where(F.col("pb") < F.col("pa")).alias("b_ahead"),
    )


TEAMMATE_HEAD_TO_HEAD_SQL = f"""
{_R},
p AS (SELECT series, season, round, constructor_id, driver_id, min(position) AS place
      FROM r GROUP BY ALL)
SELECT a.series, a.season, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(*) AS races,
       count(*) FILTER (WHERE a.place < b.place) AS a_ahead,
       count(*) FILTER (WHERE b.place < a.place) AS b_ahead
FROM p a JOIN p b
  ON a.series = b.series AND a.season = b.season AND a.round = b.round
 AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY ALL
"""


def namesake_drivers(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Display names held by two or more driver ids, with the ids in order."""
    rows = month_values(spark, root, month, ["driver_id", "given_name", "family_name"])
    pairs = (
        rows.select(driver_name().alias("driver_name"), "driver_id")
        .where(F.col("driver_name").isNotNull())
        .distinct()
    )
    return (
        pairs.groupBy("driver_name")
        .agg(
            F.sort_array(F.collect_list("driver_id")).alias("driver_ids"),
            F.count(F.lit(1)).alias("n"),
        )
        .where(F.col("n") >= 2)
    )


NAMESAKE_DRIVERS_SQL = f"""
{_R},
p AS (SELECT DISTINCT given_name || ' ' || family_name AS driver_name, driver_id FROM r)
SELECT driver_name, list_sort(list(driver_id)) AS driver_ids, count(*) AS n
FROM p WHERE driver_name IS NOT NULL
GROUP BY driver_name HAVING count(*) >= 2
"""


def shared_drives(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Drivers with more than one entry in the same race, with those positions."""
    r = month_results(spark, root, month, ["driver_id"])
    return (
        r.groupBy(*RACE_KEY, "driver_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.sort_array(F.collect_list("position")).alias("positions"),
        )
        .where(F.col("entries") >= 2)
    )


SHARED_DRIVES_SQL = f"""
{_R}
SELECT series, season, round, driver_id, count(*) AS entries, list_sort(list(position)) AS positions
FROM r GROUP BY ALL HAVING count(*) >= 2
"""


def pole_to_win_conversion(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Starts from grid slot 1 per driver, how many were won, and the ratio."""
    r = month_results(spark, root, month, ["driver_id", "grid"])
    return (
        r.where(is_pole())
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("poles"), count_where(is_win()).alias("wins_from_pole"))
        .withColumn("conversion", F.col("wins_from_pole") / F.col("poles"))
    )


POLE_TO_WIN_CONVERSION_SQL = f"""
{_R}
SELECT driver_id, count(*) AS poles, count(*) FILTER (WHERE position = 1) AS wins_from_pole,
       (count(*) FILTER (WHERE position = 1)) / count(*) AS conversion
FROM r WHERE grid = 1 GROUP BY driver_id
"""


def positions_gained(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Mean places gained from grid to finish per driver and season, over
    classified finishes that started from a grid slot (grid above 0)."""
    r = month_results(spark, root, month, ["driver_id", "grid", "position_text"])
    counted = r.where((F.col("grid") > 0) & is_classified())
    return counted.groupBy("series", "season", "driver_id").agg(
        F.count(F.lit(1)).alias("counted"),
        F.avg((F.col("grid") - F.col("position")).cast("double")).alias("avg_gain"),
    )


POSITIONS_GAINED_SQL = f"""
{_R}
SELECT series, season, driver_id, count(*) AS counted, avg(grid - position) AS avg_gain
FROM r WHERE grid > 0 AND regexp_full_match(position_text, '[0-9]+')
GROUP BY ALL
"""


def youngest_winners(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH, k: int = 10
) -> DataFrame:
    """Drivers youngest at their first win: the ``k`` smallest ages in days,
    with every driver tied at the cut kept.

    The cut is the largest age among the ``k`` smallest, found by a top-k
    (per-partition, then merged: at most k rows per partition meet in one
    task) and used as a scalar subquery.
    """
    rows = month_values(spark, root, month, ["driver_id", "race_date", "date_of_birth", "position"])
    firsts = (
        rows.where(is_win() & F.col("date_of_birth").isNotNull())
        .groupBy("driver_id")
        .agg(F.min(F.struct("race_date", "date_of_birth")).alias("f"))
        .select(
            "driver_id",
            F.col("f.race_date").alias("race_date"),
            F.datediff(F.col("f.race_date"), F.col("f.date_of_birth")).alias("age_days"),
        )
    )
    cut = firsts.select("age_days").orderBy("age_days").limit(k).agg(F.max("age_days"))
    return firsts.where(F.col("age_days") <= cut.scalar())


YOUNGEST_WINNERS_SQL = f"""
{_R},
f AS (SELECT driver_id, min(race_date) AS race_date FROM r
      WHERE position = 1 AND date_of_birth IS NOT NULL GROUP BY driver_id),
a AS (SELECT f.driver_id, f.race_date,
             CAST(f.race_date - min(r.date_of_birth) AS INT) AS age_days
      FROM f JOIN r ON r.driver_id = f.driver_id AND r.race_date = f.race_date
       AND r.position = 1 AND r.date_of_birth IS NOT NULL
      GROUP BY f.driver_id, f.race_date)
SELECT * FROM a
WHERE age_days <= (SELECT max(age_days) FROM (SELECT age_days FROM a ORDER BY age_days LIMIT 10))
"""
