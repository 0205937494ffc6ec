"""Approximate distinct counts and quantiles for very large histories.

Sketches merge in the map-side partial aggregation, so a group's state stays
a few kilobytes however many rows it holds, and no distinct set or sorted
list of a group is ever built in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import DEFAULT_MONTH
from paddock.functions.columns import lap_time_ms
from paddock.plans.analyses import RACE_AT_VENUE, VENUE
from paddock.sources.tables import month_results, month_values

# HLL sketch size (log2 of the number of buckets). 2^14 buckets give about
# 0.8% relative error; small groups stay in the sketch's exact list mode.
HLL_LG_K = 14

# percentile_approx accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: Column) -> Column:
    """Approximate distinct count of ``col`` as bigint via an HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))


def approx_distinct_drivers_by_nationality(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Approximate distinct drivers and exact entries per driver nationality."""
    r = month_results(spark, root, month, ["driver_nationality", "driver_id"])
    return r.groupBy("driver_nationality").agg(
        approx_distinct(F.col("driver_id")).alias("drivers"),
        F.count(F.lit(1)).alias("entries"),
    )


APPROX_DISTINCT_DRIVERS_BY_NATIONALITY_SQL = """
WITH r AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12')
SELECT driver_nationality, count(DISTINCT driver_id) AS drivers, count(*) AS entries
FROM r GROUP BY driver_nationality
"""


def approx_lap_time_quantiles(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Approximate median and 90th percentile of fastest-lap times per circuit;
    the number of timed laps is exact."""
    r = month_results(spark, root, month, ["circuit_id", "fastest_lap_time"])
    timed = r.withColumn("ms", lap_time_ms()).where(F.col("ms").isNotNull())
    q = timed.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("laps_timed"),
        F.percentile_approx("ms", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select(
        "circuit_id",
        "laps_timed",
        F.col("q")[0].cast("bigint").alias("p50_ms"),
        F.col("q")[1].cast("bigint").alias("p90_ms"),
    )


def approx_races_per_venue(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Approximate races held per venue: distinct (title, circuit, date) tuples
    counted with an HLL sketch. The tuple is sketched as its JSON text, which
    keeps tuples holding nulls apart."""
    rows = month_values(spark, root, month, [*VENUE, *RACE_AT_VENUE])
    return rows.groupBy(*VENUE).agg(
        approx_distinct(F.to_json(F.struct(*RACE_AT_VENUE))).alias("races_held")
    )


APPROX_RACES_PER_VENUE_SQL = """
WITH r AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12'),
t AS (SELECT DISTINCT latitude, longitude, country, locality,
                      race_name, circuit_id, circuit_name, race_date FROM r)
SELECT latitude, longitude, country, locality, count(*) AS races_held
FROM t GROUP BY ALL
"""
