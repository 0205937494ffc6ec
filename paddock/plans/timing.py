"""Questions about qualifying sessions and lap-by-lap times.

Lap times are by far the longest table. Its rows are dealt out by race once;
dropping repeated lines, summing up drivers and ranking them within the race all
reuse that partitioning. A race holds a few thousand laps at most, so no task
gets a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock import DEFAULT_MONTH
from paddock.schema import RACE_KEY
from paddock.sources.tables import LAP_TIMES, QUALIFYING_RESULTS, read_table, snapshot_rows

#: Rows of a feed for one task.
TASK_ROWS = 500_000
SESSIONS = ["q3_millis", "q2_millis", "q1_millis"]  # last first


def once_by_race(rows: DataFrame) -> DataFrame:
    """The lines of a feed with repeated ones counted once, dealt out by race.

    Tasks are given a number of rows, not of bytes: lap times shrink to a few bytes each when they travel, so by
    bytes tens of millions would meet in one task. Repeated lines are found by sorting, which unlike a hash table
    can use the disk; what comes back is in order of race, driver and the other columns.
    """
    driver = [*RACE_KEY, "driver_id"]
    others = [c for c in rows.columns if c not in driver]
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))
    before = F.lag(F.struct(*others)).over(Window.partitionBy(*driver).orderBy(*others))
    marked = rows.repartition(tasks, *RACE_KEY).withColumn("_before", before)
    return marked.where(~F.struct(*others).eqNullSafe(F.col("_before"))).drop("_before")


def race_laps(spark: SparkSession, root: str) -> DataFrame:
    """All laps with repeated lines counted once, dealt out by race."""
    return once_by_race(read_table(spark, root, LAP_TIMES).select(*RACE_KEY, "driver_id", "lap", "millis"))


def _finishes(spark: SparkSession, root: str, month: str) -> DataFrame:
    """Best finishing position of each driver in each race, and the grid slot of that entry."""
    entries = snapshot_rows(spark, root, month, [*RACE_KEY, "driver_id", "position", "grid"])
    best = entries.groupBy(*RACE_KEY, "driver_id").agg(F.min(F.struct("position", "grid")).alias("best"))
    return best.select(*RACE_KEY, "driver_id", F.col("best.position").alias("finish_position"), "best.grid")


def qualifying_poles(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Who was fastest in qualifying, by what margin, and their race from there.

    The pole time is that of the last session in which the driver set one; the
    margin compares it with the runner-up's time in the same session. A grid slot
    other than 1 tells of a penalty.
    """
    front = read_table(spark, root, QUALIFYING_RESULTS).where(F.col("position").isin(1, 2))
    row = F.struct("driver_id", "constructor_id", *SESSIONS)
    races = front.groupBy(*RACE_KEY).agg(
        F.max(F.when(F.col("position") == 1, row)).alias("pole"),
        F.max(F.when(F.col("position") == 2, row)).alias("second"),
    )
    margins = [F.when(F.col(f"pole.{s}").isNotNull(), F.struct((F.col(f"second.{s}") - F.col(f"pole.{s}")).alias("ms"))) for s in SESSIONS]
    poles = races.where("pole is not null").select(
        *RACE_KEY,
        "pole.driver_id",
        "pole.constructor_id",
        F.coalesce(*[F.col(f"pole.{s}") for s in SESSIONS]).alias("pole_millis"),
        F.coalesce(*margins)["ms"].alias("margin_millis"),
    )
    return poles.join(_finishes(spark, root, month), [*RACE_KEY, "driver_id"], "left").select(
        *poles.columns, "grid", "finish_position"
    )


QUALIFYING_POLES_SQL = """
WITH q AS (SELECT DISTINCT * FROM qualifying_results),
p AS (SELECT *, CASE WHEN q3_millis IS NOT NULL THEN 3 WHEN q2_millis IS NOT NULL THEN 2 ELSE 1 END AS session,
             coalesce(q3_millis, q2_millis, q1_millis) AS pole_millis FROM q WHERE position = 1),
f AS (SELECT series, season, round, driver_id, min(position) AS finish_position, arg_min(grid, position) AS grid
      FROM result_snapshots WHERE snapshot_month = '2026-12' GROUP BY ALL)
SELECT p.series, p.season, p.round, p.driver_id, p.constructor_id, p.pole_millis,
       CASE p.session WHEN 3 THEN s.q3_millis WHEN 2 THEN s.q2_millis ELSE s.q1_millis END - p.pole_millis AS margin_millis,
       f.grid, f.finish_position
FROM p LEFT JOIN q s ON s.series = p.series AND s.season = p.season AND s.round = p.round AND s.position = 2
LEFT JOIN f ON f.series = p.series AND f.season = p.season AND f.round = p.round AND f.driver_id = p.driver_id
"""


def race_pace(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Each driver's median lap of a race against the quickest median, beside the finish.

    The median shrugs off pit stops and safety-car laps, so a driver whose pace
    rank is better than the finish lost places by something else.
    """
    pace = race_laps(spark, root).groupBy(*RACE_KEY, "driver_id").agg(
        F.count("*").alias("laps_timed"), F.median("millis").alias("median_millis")
    )
    race = Window.partitionBy(*RACE_KEY)
    best = F.min("median_millis").over(race)
    ranked = pace.select(
        "*",
        F.try_divide((F.col("median_millis") - best) * 100, best).alias("gap_percent"),
        F.rank().over(race.orderBy("median_millis")).alias("pace_rank"),
    )
    finishes = _finishes(spark, root, month).drop("grid")
    return ranked.join(finishes, [*RACE_KEY, "driver_id"], "left")


RACE_PACE_SQL = """
WITH m AS (SELECT series, season, round, driver_id, count(*) AS laps_timed, CAST(median(millis) AS DOUBLE) AS median_millis
           FROM (SELECT DISTINCT * FROM lap_times) GROUP BY ALL),
f AS (SELECT series, season, round, driver_id, min(position) AS finish_position
      FROM result_snapshots WHERE snapshot_month = '2026-12' GROUP BY ALL)
SELECT m.*, (median_millis / min(median_millis) OVER race - 1) * 100 AS gap_percent,
       CAST(rank() OVER (race ORDER BY median_millis) AS INT) AS pace_rank, finish_position
FROM m LEFT JOIN f USING (series, season, round, driver_id)
WINDOW race AS (PARTITION BY series, season, round)
"""


def race_lead_history(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken spells in the lead of each race, in lap order.

    The leader of a lap has the smallest sum of lap times so far; a driver with a
    lap missing is out of the reckoning from there on. A lap that nobody completed
    ends a spell.
    """
    driver = Window.partitionBy(*RACE_KEY, "driver_id").orderBy("lap")
    elapsed = race_laps(spark, root).where("lap >= 1").select(
        *RACE_KEY, "driver_id", "lap",
        F.sum("millis").over(driver).alias("elapsed"),
        F.row_number().over(driver).alias("laps_so_far"),
    )
    leaders = elapsed.where("laps_so_far = lap").groupBy(*RACE_KEY, "lap").agg(
        F.min(F.struct("elapsed", "driver_id"))["driver_id"].alias("driver_id")
    )
    race = Window.partitionBy(*RACE_KEY).orderBy("lap")
    follows = (F.lag("driver_id").over(race) == F.col("driver_id")) & (F.lag("lap").over(race) == F.col("lap") - 1)
    begins = leaders.withColumn("begins", F.when(follows, 0).otherwise(1))
    spells = begins.withColumn("spell", F.sum("begins").over(race).cast("int"))
    return spells.groupBy(*RACE_KEY, "spell", "driver_id").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap")
    )


RACE_LEAD_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM lap_times WHERE lap >= 1),
e AS (SELECT a.series, a.season, a.round, a.driver_id, a.lap, sum(b.millis) AS elapsed
      FROM l a JOIN l b ON a.series = b.series AND a.season = b.season AND a.round = b.round
                       AND a.driver_id = b.driver_id AND b.lap <= a.lap
      GROUP BY ALL HAVING count(*) = a.lap),
w AS (SELECT series, season, round, lap, driver_id FROM e
      QUALIFY row_number() OVER (PARTITION BY series, season, round, lap ORDER BY elapsed, driver_id) = 1),
g AS (SELECT *, lap - row_number() OVER (PARTITION BY series, season, round, driver_id ORDER BY lap) AS island FROM w),
s AS (SELECT series, season, round, driver_id, min(lap) AS first_lap, max(lap) AS last_lap
      FROM g GROUP BY series, season, round, driver_id, island)
SELECT series, season, round, CAST(row_number() OVER (PARTITION BY series, season, round ORDER BY first_lap) AS INT) AS spell,
       driver_id, first_lap, last_lap FROM s
"""
