"""Continuous flattening of result pages as the extract lands them.

Each micro-batch decodes its pages once and writes the staged rows (entries
and page heads, see ``paddock.sources.api_pages``) as its own ``batch_id``
partition of the sink. The flat results table is the entries of the winning
response of every offset (latest arrival, then larger page id) over all
staged batches, so a retry landing days later replaces the rows of the
earlier response of its offset, a batch replayed after a restart overwrites
its own partition, and no entry is ever counted twice. Quarantined pages and
entries are read from the same staged rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import DEFAULT_RUN_MONTH
from paddock.operators.storage import file_status, scratch_path
from paddock.plans.extract import INGEST_API_PAGES_SQL
from paddock.plans.standings import standings_table
from paddock.sources import api_pages as ap
from paddock.sources.tables import API_PAGES
from paddock.streaming.source import run_until_caught_up, stream_table


# Both tables of the sink are split by a hash of the page's series, so that a batch
# only touches the parts its series fall into, and few folders hold any number of series.
BUCKETS = 16
STAGED_DDL = f"{ap.STAGED_DDL}, series_bucket int, batch_id bigint"
STANDINGS_DDL = (
    "series string, season int, driver_id string, points double, wins bigint, rank int, series_bucket int"
)


def _bucket() -> Column:
    return F.pmod(F.xxhash64("series"), F.lit(BUCKETS)).cast("int")


def _staged_path(sink: str) -> str:
    return f"{sink}/staged"


def _standings_path(sink: str) -> str:
    return f"{sink}/standings"


def ingest_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, runs: DataFrame, sink: str
) -> list[int]:
    """Stage one micro-batch of landed pages; return the buckets it touched
    (at most ``BUCKETS``, none if it holds no page of the month)."""
    rows = ap.staged_rows(batch.join(F.broadcast(runs), "run_id", "left_semi"))
    (
        rows.withColumn("series_bucket", _bucket())
        .write.mode("overwrite")
        .partitionBy("series_bucket")
        .parquet(f"{_staged_path(sink)}/batch_id={batch_id}")
    )
    staged = read_staged(spark, sink).where(F.col("batch_id") == batch_id)
    return [row.series_bucket for row in staged.select("series_bucket").distinct().collect()]


def read_staged(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(STAGED_DDL).parquet(_staged_path(sink))


def read_flat_results(spark: SparkSession, sink: str) -> DataFrame:
    """The current flat results: entries of each offset's winning response."""
    return ap.flatten(ap.taken_entries(read_staged(spark, sink)))


def read_quarantined_pages(spark: SparkSession, sink: str) -> DataFrame:
    return ap.unusable_pages(ap.page_heads(read_staged(spark, sink)))


def read_quarantined_results(spark: SparkSession, sink: str) -> DataFrame:
    return ap.quarantined_entries(ap.taken_entries(read_staged(spark, sink)))


def _runs(spark: SparkSession, root: str, run_month: str) -> DataFrame:
    return ap.run_ids(spark, root, run_month)


def start_ingest_stream(
    spark: SparkSession,
    root: str,
    run_month: str,
    sink: str,
    checkpoint: str,
    keep_standings: bool = False,
):
    """Start flattening the run month's pages into ``sink`` as they land.

    With ``keep_standings`` each batch also recomputes the drivers' standings
    of the buckets it touched.
    """
    runs = _runs(spark, root, run_month)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        touched = ingest_batch(spark, batch, batch_id, runs, sink)
        if keep_standings:
            update_standings(spark, sink, touched)

    return (
        stream_table(spark, root, API_PAGES)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def update_standings(spark: SparkSession, sink: str, touched: list[int]) -> None:
    """Recompute the standings of the touched buckets from the current results.

    Only the folders of these buckets are read. Repeated entries count once, as
    in the batch standings. Each bucket also gets a row without a series: it
    makes Spark replace the bucket when a retry has left it without results.
    """
    if not touched:
        return
    staged = read_staged(spark, sink).where(F.col("series_bucket").isin(touched))
    table = standings_table(ap.flatten(ap.taken_entries(staged)).distinct(), "driver_id")
    marks = spark.createDataFrame([(b,) for b in touched], "series_bucket int")
    (
        table.withColumn("series_bucket", _bucket())
        .unionByName(marks, allowMissingColumns=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("series_bucket")
        .parquet(_standings_path(sink))
    )


def read_standings(spark: SparkSession, sink: str) -> DataFrame:
    """The standings so far; none before the first page of the month has landed."""
    if file_status(spark, _standings_path(sink)) is None:
        return spark.createDataFrame([], STANDINGS_DDL).drop("series_bucket")
    rows = spark.read.schema(STANDINGS_DDL).parquet(_standings_path(sink))
    return rows.where("series is not null").drop("series_bucket")


def stream_ingest_pages(
    spark: SparkSession,
    root: str,
    run_month: str = DEFAULT_RUN_MONTH,
    sink: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Flatten everything landed so far for the run month through the
    stream and return the flat results. Rerunning with the same ``sink`` and
    ``checkpoint`` resumes where the last run stopped."""
    base = scratch_path(spark, "stream-pages")
    sink = sink or f"{base}/sink"
    checkpoint = checkpoint or f"{base}/checkpoint"
    run_until_caught_up(start_ingest_stream(spark, root, run_month, sink, checkpoint))
    return read_flat_results(spark, sink)


def stream_running_standings(
    spark: SparkSession,
    root: str,
    run_month: str = DEFAULT_RUN_MONTH,
    sink: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Keep the drivers' standings of the run month current while its pages
    stream in, and return them once everything landed has been applied."""
    base = scratch_path(spark, "stream-standings")
    sink = sink or f"{base}/sink"
    checkpoint = checkpoint or f"{base}/checkpoint"
    run_until_caught_up(
        start_ingest_stream(spark, root, run_month, sink, checkpoint, keep_standings=True)
    )
    return read_standings(spark, sink)


def _stream_sql() -> tuple[str, str]:
    ingest = INGEST_API_PAGES_SQL
    with_rows = ingest.replace("\nSELECT ", ",\ning AS (SELECT ", 1).rstrip() + ")"
    standings = (
        with_rows
        + """,
r AS (SELECT DISTINCT * FROM ing),
t AS (SELECT series, season, driver_id, sum(points) AS points,
             count(*) FILTER (WHERE position = 1) AS wins FROM r GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY series, season ORDER BY points DESC, wins DESC) AS INT) AS rank
FROM t
"""
    )
    return ingest, standings


STREAM_INGEST_PAGES_SQL, STREAM_RUNNING_STANDINGS_SQL = _stream_sql()
