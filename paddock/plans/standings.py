"""Championship tables: standings, champions, running gaps, roll-ups and streaks.

Points are summed per series and season; a tie on points is broken by wins,
and entries still tied share a rank. Sums of points are exact because points
come in halves.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock import DEFAULT_MONTH
from paddock.functions.columns import count_where, decade, is_win
from paddock.sources.tables import month_results

_R = "WITH r AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12')"


def standings_table(results: DataFrame, competitor: str) -> DataFrame:
    """Points, wins and rank per (series, season, competitor).

    The rank window is partitioned by series and season, so each partition
    holds one season's competitors.
    """
    totals = results.groupBy("series", "season", competitor).agg(
        F.sum("points").alias("points"), count_where(is_win()).alias("wins")
    )
    w = Window.partitionBy("series", "season").orderBy(F.desc("points"), F.desc("wins"))
    return totals.withColumn("rank", F.rank().over(w))


def driver_standings(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Final drivers' championship table per series and season."""
    r = month_results(spark, root, month, ["driver_id", "points"])
    return standings_table(r, "driver_id")


DRIVER_STANDINGS_SQL = f"""
{_R},
t AS (SELECT series, season, driver_id, sum(points) AS points,
             count(*) FILTER (WHERE position = 1) AS wins
      FROM r GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY series, season ORDER BY points DESC, wins DESC) AS INT) AS rank
FROM t
"""


def constructor_standings(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Final constructors' championship table per series and season; every car counts."""
    r = month_results(spark, root, month, ["constructor_id", "points"])
    return standings_table(r, "constructor_id")


CONSTRUCTOR_STANDINGS_SQL = f"""
{_R},
t AS (SELECT series, season, constructor_id, sum(points) AS points,
             count(*) FILTER (WHERE position = 1) AS wins
      FROM r GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY series, season ORDER BY points DESC, wins DESC) AS INT) AS rank
FROM t
"""


def season_champions(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The drivers' champion of every series season; ties on points and wins all kept."""
    table = driver_standings(spark, root, month)
    return table.where(F.col("rank") == 1).select("series", "season", "driver_id", "points", "wins")


SEASON_CHAMPIONS_SQL = f"""
{_R},
t AS (SELECT series, season, driver_id, sum(points) AS points,
             count(*) FILTER (WHERE position = 1) AS wins
      FROM r GROUP BY ALL),
k AS (SELECT *, rank() OVER (PARTITION BY series, season ORDER BY points DESC, wins DESC) AS rk FROM t)
SELECT series, season, driver_id, points, wins FROM k WHERE rk = 1
"""


GAP_SCHEMA = (
    "series string, season int, round int, driver_id string, "
    "cum_points double, leader_points double, gap double"
)


def _season_gaps(season: pd.DataFrame) -> pd.DataFrame:
    """Running totals and leader of one series season, round by round; a
    driver who skips a round keeps their total."""
    totals: dict[str, float] = {}
    out = []
    for rnd, rows in season.sort_values("round").groupby("round", sort=True):
        for driver, pts in zip(rows["driver_id"], rows["round_points"]):
            totals[driver] = totals.get(driver, 0.0) + float(pts)
        leader = max(totals.values())
        for driver in rows["driver_id"]:
            out.append((rows["series"].iloc[0], int(rows["season"].iloc[0]), int(rnd), driver,
                        totals[driver], leader, leader - totals[driver]))
    return pd.DataFrame(out, columns=[c.split()[0] for c in GAP_SCHEMA.split(", ")])


def running_gaps(results: DataFrame) -> DataFrame:
    """Each driver's running points after every round they raced, and the gap
    to the running leader.

    A driver who skips a round keeps their total. While no round brings a
    driver negative points, totals never fall, so the leader's total after
    round r is the largest running total of any row up to r: a running
    maximum over the season (a RANGE frame, so all rows of round r count).
    Seasons holding a negative round total (a penalty) are computed exactly
    instead, one series season per group in ``applyInPandas``.
    """
    per_round = results.groupBy("series", "season", "round", "driver_id").agg(
        F.sum("points").alias("round_points")
    )
    season_key = ["series", "season"]
    # Flag seasons holding a penalty in the partitioning the leader window
    # uses anyway (hash of series and season), so no extra pass is needed.
    whole_season = Window.partitionBy(*season_key)
    flagged = per_round.withColumn(
        "_penalised", F.min("round_points").over(whole_season) < 0
    )
    own = (
        Window.partitionBy("series", "season", "driver_id")
        .orderBy("round")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    season_so_far = (
        Window.partitionBy(*season_key)
        .orderBy("round")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cum = flagged.where(~F.col("_penalised")).withColumn(
        "cum_points", F.sum("round_points").over(own)
    )
    monotone = cum.select(
        "series",
        "season",
        "round",
        "driver_id",
        "cum_points",
        F.max("cum_points").over(season_so_far).alias("leader_points"),
    ).withColumn("gap", F.col("leader_points") - F.col("cum_points"))
    exact = (
        flagged.where(F.col("_penalised"))
        .drop("_penalised")
        .groupBy(*season_key)
        .applyInPandas(_season_gaps, GAP_SCHEMA)
    )
    return monotone.unionByName(exact)


def points_gap_to_leader(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """After each round, each driver's running points and gap to the running leader."""
    return running_gaps(month_results(spark, root, month, ["driver_id", "points"]))


POINTS_GAP_TO_LEADER_SQL = f"""
{_R},
dr AS (SELECT series, season, round, driver_id, sum(points) AS p FROM r GROUP BY ALL),
cum AS (SELECT *, sum(p) OVER (PARTITION BY series, season, driver_id ORDER BY round
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_points FROM dr),
rounds AS (SELECT DISTINCT series, season, round FROM dr),
carry AS (SELECT x.series, x.season, x.round, c.driver_id, arg_max(c.cum_points, c.round) AS v
          FROM rounds x JOIN cum c
            ON c.series = x.series AND c.season = x.season AND c.round <= x.round
          GROUP BY ALL),
lead AS (SELECT series, season, round, max(v) AS leader_points FROM carry GROUP BY ALL)
SELECT c.series, c.season, c.round, c.driver_id, c.cum_points, l.leader_points,
       l.leader_points - c.cum_points AS gap
FROM cum c JOIN lead l USING (series, season, round)
"""


def points_rollup(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Points and entries per team-season (level 3), season (2), series (1) and
    overall (0); columns above a row's level are null. One ROLLUP aggregation."""
    r = month_results(spark, root, month, ["constructor_id", "points"])
    rolled = r.rollup("series", "season", "constructor_id").agg(
        F.sum("points").alias("points"),
        F.count(F.lit(1)).alias("entries"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, 3)
        .when(F.col("_gid") == 1, 2)
        .when(F.col("_gid") == 3, 1)
        .otherwise(0)
        .cast("int")
    )
    return rolled.select(
        level.alias("level"), "series", "season", "constructor_id", "points", "entries"
    )


POINTS_ROLLUP_SQL = f"""
{_R}
SELECT 3 AS level, series, season, constructor_id, sum(points) AS points, count(*) AS entries
FROM r GROUP BY series, season, constructor_id
UNION ALL
SELECT 2, series, season, NULL, sum(points), count(*) FROM r GROUP BY series, season
UNION ALL
SELECT 1, series, NULL, NULL, sum(points), count(*) FROM r GROUP BY series
UNION ALL
SELECT 0, NULL, NULL, NULL, sum(points), count(*) FROM r
"""


def win_streaks(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Runs of two or more consecutive races won by a driver within a series.

    Gaps and islands: number a driver's races in a series, number the won ones
    separately; consecutive wins share the difference of the two numbers.
    Windows are partitioned by driver and series, one career per partition.
    """
    r = month_results(spark, root, month, ["driver_id"])
    races = r.groupBy("driver_id", "series", "season", "round").agg(
        F.max(F.coalesce(is_win(), F.lit(False))).alias("won")
    )
    career = Window.partitionBy("driver_id", "series").orderBy("season", "round")
    won = (
        races.withColumn("_all", F.row_number().over(career))
        .where("won")
        .withColumn("_won", F.row_number().over(career))
    )
    runs = won.groupBy("driver_id", "series", (F.col("_all") - F.col("_won")).alias("_run")).agg(
        F.min(F.struct("season", "round")).alias("first"),
        F.max(F.struct("season", "round")).alias("last"),
        F.count(F.lit(1)).alias("length"),
    )
    return runs.where(F.col("length") >= 2).select(
        "driver_id",
        "series",
        F.col("first.season").alias("start_season"),
        F.col("first.round").alias("start_round"),
        F.col("last.season").alias("end_season"),
        F.col("last.round").alias("end_round"),
        "length",
    )


WIN_STREAKS_SQL = f"""
{_R},
races AS (SELECT driver_id, series, season, round, bool_or(position = 1) AS won
          FROM r GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY driver_id, series ORDER BY season, round) AS a
      FROM races),
w AS (SELECT *, a - row_number() OVER (PARTITION BY driver_id, series ORDER BY season, round) AS g
      FROM n WHERE won)
SELECT driver_id, series,
       arg_min(season, season * 1000000 + round) AS start_season,
       arg_min(round, season * 1000000 + round) AS start_round,
       arg_max(season, season * 1000000 + round) AS end_season,
       arg_max(round, season * 1000000 + round) AS end_round,
       count(*) AS length
FROM w GROUP BY driver_id, series, g HAVING count(*) >= 2
"""


def top_winners_per_decade(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH, k: int = 5
) -> DataFrame:
    """The ``k`` drivers with most wins in each decade, ties at the cut kept."""
    r = month_results(spark, root, month, ["driver_id"])
    wins = (
        r.where(is_win())
        .groupBy(decade().alias("decade"), "driver_id")
        .agg(F.count(F.lit(1)).alias("wins"))
    )
    w = Window.partitionBy("decade").orderBy(F.desc("wins"))
    return wins.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


TOP_WINNERS_PER_DECADE_SQL = f"""
{_R},
w AS (SELECT CAST(season - season % 10 AS INT) AS decade, driver_id, count(*) AS wins
      FROM r WHERE position = 1 GROUP BY ALL),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY decade ORDER BY wins DESC) AS INT) AS rank FROM w)
SELECT * FROM k WHERE rank <= 5
"""


def nationality_points_by_season(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Points, wins and distinct drivers per season and driver nationality."""
    r = month_results(spark, root, month, ["driver_nationality", "driver_id", "points"])
    return r.groupBy("season", "driver_nationality").agg(
        F.sum("points").alias("points"),
        count_where(is_win()).alias("wins"),
        F.count_distinct("driver_id").alias("drivers"),
    )


NATIONALITY_POINTS_BY_SEASON_SQL = f"""
{_R}
SELECT season, driver_nationality, sum(points) AS points,
       count(*) FILTER (WHERE position = 1) AS wins, count(DISTINCT driver_id) AS drivers
FROM r GROUP BY ALL
"""


def points_per_entry_by_era(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Entries, points, points per entry and share of the decade's points per
    decade and driver nationality, to compare eras scored under different
    points systems."""
    r = month_results(spark, root, month, ["driver_nationality", "points"])
    per_group = r.groupBy(decade().alias("decade"), "driver_nationality").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("points").alias("points")
    )
    per_decade = Window.partitionBy("decade")
    return per_group.select(
        "decade",
        "driver_nationality",
        "entries",
        "points",
        (F.col("points") / F.col("entries")).alias("points_per_entry"),
        (F.col("points") / F.sum("points").over(per_decade)).alias("share_of_points"),
    )


POINTS_PER_ENTRY_BY_ERA_SQL = f"""
{_R},
g AS (SELECT CAST(season - season % 10 AS INT) AS decade, driver_nationality,
             count(*) AS entries, sum(points) AS points
      FROM r GROUP BY ALL)
SELECT decade, driver_nationality, entries, points, points / entries AS points_per_entry,
       points / sum(points) OVER (PARTITION BY decade) AS share_of_points
FROM g
"""


def title_deciders(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The round after which nobody could catch the championship leader any more.

    What a rival can still gain is taken as the most that any driver did score in
    each round to come. Every driver of a season needs a total after every round,
    also those who sat it out; a season has some dozens of drivers and rounds, so
    pairing them stays small, and all steps share one shuffle by season.
    """
    season = ["series", "season"]
    entries = month_results(spark, root, month, ["driver_id", "points"]).repartition(*season)
    scores = entries.groupBy(*season, "round", "driver_id").agg(F.sum("points").alias("points"))
    rounds = scores.groupBy(*season, "round").agg(F.max("points").alias("most"))
    to_come = Window.partitionBy(*season).orderBy(F.desc("round")).rowsBetween(Window.unboundedPreceding, -1)
    rounds = rounds.select(
        *season, "round",
        F.coalesce(F.sum("most").over(to_come), F.lit(0.0)).alias("open"),
        F.count("*").over(to_come).cast("int").alias("rounds_left"),
    )
    so_far = Window.partitionBy(*season, "driver_id").orderBy("round")
    totals = (
        rounds.join(scores.select(*season, "driver_id").distinct(), season)
        .join(scores, [*season, "round", "driver_id"], "left")
        .withColumn("total", F.coalesce(F.sum("points").over(so_far), F.lit(0.0)))
    )
    order = F.sort_array(F.collect_list(F.struct("total", "driver_id")), asc=False)
    after = totals.groupBy(*season, "round", "open", "rounds_left").agg(order.alias("order"))
    first, second = F.get("order", F.lit(0)), F.get("order", F.lit(1))
    safe = second.isNull() | (first["total"] - second["total"] > F.col("open"))
    decision = F.min(F.when(safe, F.struct("round", first["driver_id"].alias("driver_id"), "rounds_left")))
    return after.groupBy(*season).agg(decision.alias("d")).select(
        *season, "d.driver_id", F.col("d.round").alias("decided_round"), "d.rounds_left"
    )


TITLE_DECIDERS_SQL = f"""
{_R},
s AS (SELECT series, season, round, driver_id, sum(points) AS points FROM r GROUP BY ALL),
n AS (SELECT series, season, round, max(points) AS most FROM s GROUP BY ALL),
o AS (SELECT a.series, a.season, a.round, coalesce(sum(b.most), 0) AS open, count(b.round) AS rounds_left
      FROM n a LEFT JOIN n b ON a.series = b.series AND a.season = b.season AND b.round > a.round GROUP BY ALL),
t AS (SELECT o.series, o.season, o.round, o.open, o.rounds_left, d.driver_id,
             coalesce(sum(s.points), 0) AS total
      FROM o JOIN (SELECT DISTINCT series, season, driver_id FROM s) d USING (series, season)
      LEFT JOIN s ON s.series = o.series AND s.season = o.season AND s.driver_id = d.driver_id AND s.round <= o.round
      GROUP BY ALL),
c AS (SELECT * FROM t WHERE NOT EXISTS (
        SELECT 1 FROM t u WHERE u.series = t.series AND u.season = t.season AND u.round = t.round
                            AND u.driver_id <> t.driver_id AND t.total - u.total <= t.open))
SELECT k.series, k.season, arg_min(c.driver_id, c.round) AS driver_id, min(c.round) AS decided_round,
       CAST(arg_min(c.rounds_left, c.round) AS INT) AS rounds_left
FROM (SELECT DISTINCT series, season FROM s) k LEFT JOIN c USING (series, season) GROUP BY ALL
"""
