"""The feeds of results, qualifying and lap times checked against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import DEFAULT_MONTH
from paddock.plans.timing import race_laps
from paddock.schema import RACE_KEY
from paddock.sources.tables import QUALIFYING_RESULTS, month_results, read_table


def race_feed_coverage(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Per race of any feed: how many entries and drivers each has, drivers whom the results don't know,
    and drivers whose laps or times differ from their result (the best placed, if they have several)."""
    driver = [*RACE_KEY, "driver_id"]
    results = month_results(spark, root, month, ["driver_id", "laps", "millis"]).groupBy(*driver).agg(
        F.count("*").alias("entries"), F.min_by(F.struct("laps", "millis"), "position").alias("result")
    )
    qualified = read_table(spark, root, QUALIFYING_RESULTS).select(*driver).distinct().withColumn("qualified", F.lit(1))
    timed = race_laps(spark, root).groupBy(*driver).agg(F.struct(F.count("*").alias("laps"), F.sum("millis").alias("millis")).alias("timed"))
    feeds = results.join(qualified, driver, "full").join(timed, driver, "full")
    return feeds.groupBy(*RACE_KEY).agg(
        F.coalesce(F.sum("entries"), F.lit(0)).alias("entries"),
        F.count("qualified").alias("qualified"),
        F.count("timed").alias("timed"),
        F.count_if(F.col("result").isNull()).alias("unknown_drivers"),
        F.count_if(F.col("timed.laps") != F.col("result.laps")).alias("laps_differ"),
        F.count_if(F.col("timed.millis") != F.col("result.millis")).alias("time_differs"),
    )


RACE_FEED_COVERAGE_SQL = """
WITH r AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12'),
l AS (SELECT DISTINCT * FROM lap_times),
races AS (SELECT series, season, round FROM r UNION SELECT series, season, round FROM qualifying_results UNION SELECT series, season, round FROM l),
e AS (SELECT series, season, round, count(*) AS entries FROM r GROUP BY ALL),
q AS (SELECT series, season, round, count(DISTINCT driver_id) AS qualified FROM qualifying_results GROUP BY ALL),
best AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY series, season, round, driver_id ORDER BY position) = 1),
t AS (SELECT series, season, round, driver_id, count(*) AS n, sum(millis) AS total FROM l GROUP BY ALL),
d AS (SELECT series, season, round, count(*) AS timed,
             count(*) FILTER (WHERE best.laps IS NOT NULL AND best.laps <> n) AS laps_differ,
             count(*) FILTER (WHERE best.millis IS NOT NULL AND best.millis <> total) AS time_differs
      FROM t LEFT JOIN best USING (series, season, round, driver_id) GROUP BY ALL),
u AS (SELECT series, season, round, count(DISTINCT driver_id) AS unknown_drivers
      FROM (SELECT series, season, round, driver_id FROM l UNION SELECT series, season, round, driver_id FROM qualifying_results)
      ANTI JOIN r USING (series, season, round, driver_id) GROUP BY ALL)
SELECT series, season, round, coalesce(entries, 0) AS entries, coalesce(qualified, 0) AS qualified, coalesce(timed, 0) AS timed,
       coalesce(unknown_drivers, 0) AS unknown_drivers, coalesce(laps_differ, 0) AS laps_differ, coalesce(time_differs, 0) AS time_differs
FROM races LEFT JOIN e USING (series, season, round) LEFT JOIN q USING (series, season, round)
LEFT JOIN d USING (series, season, round) LEFT JOIN u USING (series, season, round)
"""
