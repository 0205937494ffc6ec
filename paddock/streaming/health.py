"""Extract monitoring: requests, successes and errors per ten-minute window.

Each micro-batch is pre-aggregated per (window, series) and written as its
own partition of the sink; the final answer sums the partials per window.
Late rows, even days late, simply add partials to their own window, so no
watermark has to drop them, and state never grows beyond one row per window
and series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.storage import scratch_path
from paddock.sources.tables import API_PAGES
from paddock.streaming.source import run_until_caught_up, stream_table, write_batch_partition

WINDOW = "10 minutes"


def window_partials(pages: DataFrame) -> DataFrame:
    """Counts per ten-minute window (aligned to the hour) and series."""
    return pages.groupBy(F.window("fetched_at", WINDOW).alias("w"), "series").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("http_status") == 200).alias("ok"),
        F.count_if(F.col("http_status") != 200).alias("errors"),
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "series",
        "requests",
        "ok",
        "errors",
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "window_end").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("ok").cast("bigint").alias("ok"),
        F.sum("errors").cast("bigint").alias("errors"),
        F.count_distinct("series").alias("series"),
    )


def start_health_stream(spark: SparkSession, root: str, sink: str, checkpoint: str):
    """Start the monitoring stream; partials land in ``sink``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(window_partials(batch), sink, batch_id)

    return (
        stream_table(spark, root, API_PAGES)
        .select("fetched_at", "series", "http_status")
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_health(spark: SparkSession, sink: str) -> DataFrame:
    return merge_partials(spark.read.parquet(sink))


def fetch_health_windows(
    spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Run the monitoring stream over everything landed so far and return the
    windows. Rerunning with the same ``sink`` and ``checkpoint`` resumes."""
    base = scratch_path(spark, "fetch-health")
    sink = sink or f"{base}/partials"
    checkpoint = checkpoint or f"{base}/checkpoint"
    run_until_caught_up(start_health_stream(spark, root, sink, checkpoint))
    return read_health(spark, sink)


FETCH_HEALTH_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, fetched_at) + INTERVAL 10 MINUTE AS window_end,
       count(*) AS requests,
       count(*) FILTER (WHERE http_status = 200) AS ok,
       count(*) FILTER (WHERE http_status <> 200) AS errors,
       count(DISTINCT series) AS series
FROM api_pages GROUP BY 1, 2
"""
