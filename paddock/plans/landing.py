"""Fetching what a monthly extract still lacks, and landing it beside the earlier responses.

The job plans the page offsets without a usable response, requests some of them,
appends the responses to the landing folder, and plans again: a page may be the first
to tell how many results its series has. Responses are only ever added, each wave by one
append. After a stop, the next run plans from what has landed and requests only the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import DEFAULT_RUN_MONTH
from paddock.operators.numbering import dense_number
from paddock.operators.storage import file_status, scratch_path, stored_once
from paddock.plans.extract import PAGE_SIZE, plan_refetch
from paddock.sources import api_pages as ap
from paddock.sources.tables import API_PAGES, EXTRACT_RUNS, read_table

PAGES_DDL = (
    "page_id bigint, run_id bigint, series string, request_url string, request_offset bigint, page_limit int, "
    "attempt int, fetched_at timestamp_ntz, http_status int, content_type string, body string"
)
#: Responses landed by one append; a stop loses no more than these.
WAVE = 1000
#: The job gives up after so many waves in a row without any usable page.
PATIENCE = 3

Fetch = Callable[[DataFrame], DataFrame]


class SourceUnavailable(RuntimeError):
    """The source gave no usable page several times in a row; what had landed stays."""


def landed_pages(spark: SparkSession, root: str, landing: str) -> DataFrame:
    """All responses: the ``api_pages`` table and those that later runs added in ``landing``."""
    pages = read_table(spark, root, API_PAGES)
    pages = pages.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    if file_status(spark, landing) is None:
        return pages
    return pages.unionByName(spark.read.schema(PAGES_DDL).parquet(landing))


def _current_try(spark: SparkSession, root: str, run_month: str) -> int:
    """The latest try of the month, to which further responses belong."""
    tries = read_table(spark, root, EXTRACT_RUNS).where(F.col("run_month") == run_month)
    found = tries.orderBy(F.desc("try_number"), F.desc("run_id")).select("run_id").first()
    if found is None:
        raise ValueError(f"no extract was started for {run_month}")
    return found[0]


def land(responses: DataFrame, earlier: DataFrame, run_id: int, landing: str) -> DataFrame:
    """Append responses to the landing folder, with ids after all ``earlier`` ones and the
    number of the attempt within the run; returns them as landed."""
    highest = earlier.agg(F.max("page_id")).first()[0] or 0
    tried = earlier.where(F.col("run_id") == run_id).groupBy("series", "request_offset").agg(F.max("attempt").alias("tried"))
    numbered = dense_number(responses, [F.asc("series"), F.asc("request_offset")], "page_id")
    rows = numbered.join(tried, ["series", "request_offset"], "left").select(
        (F.col("page_id") + highest).alias("page_id"), F.lit(run_id).cast("long").alias("run_id"), "series", "request_url",
        "request_offset", "page_limit", (F.coalesce("tried", F.lit(0)) + 1).cast("int").alias("attempt"),
        "fetched_at", "http_status", "content_type", "body",
    )
    rows = stored_once(rows, "responses")
    rows.write.mode("append").parquet(landing)
    return rows


def finish_extract(
    spark: SparkSession,
    root: str,
    landing: str,
    fetch: Fetch,
    run_month: str = DEFAULT_RUN_MONTH,
    page_size: int = PAGE_SIZE,
    wave: int = WAVE,
) -> DataFrame:
    """Request every planned offset of a run month that lacks a usable response, until none does.

    ``fetch`` takes rows of series and request_offset and returns a response for each (see
    ``sources.paged_api.fetch_pages``). Returns one row per offset with a usable response:
    series, request_offset, ``fetched_now`` (this run requested it) and ``entries``, the number
    of results on the page that the extract takes.
    """
    run_id, months = _current_try(spark, root, run_month), F.broadcast(ap.run_ids(spark, root, run_month))
    # Each body is decoded once, when it joins the summaries.
    summaries = scratch_path(spark, "landed-summaries")

    def summarize(pages: DataFrame, now: bool) -> DataFrame:
        ap.page_summaries(pages).withColumn("now", F.lit(now)).write.mode("append").parquet(summaries)
        return spark.read.parquet(summaries)

    heads = summarize(landed_pages(spark, root, landing).join(months, "run_id", "left_semi"), False)
    fruitless = 0
    while True:
        missing = stored_once(plan_refetch(heads, page_size).orderBy("series", "request_offset").limit(wave), "missing")
        if missing.isEmpty():
            break
        responses = stored_once(fetch(missing.select("series", "request_offset")), "fetched")
        rows = land(responses, landed_pages(spark, root, landing), run_id, landing)
        heads = summarize(rows, True)
        useful = heads.join(rows.select("page_id"), "page_id", "left_semi").where("usable")
        fruitless = fruitless + 1 if useful.isEmpty() else 0
        if fruitless == PATIENCE:
            raise SourceUnavailable(f"{PATIENCE} waves in a row brought no usable page")
    return heads.where("usable").groupBy("series", "request_offset").agg(
        F.max("now").alias("fetched_now"), F.max_by("results", F.struct(*ap.RECENCY)).cast("long").alias("entries")
    )
