"""Full refresh of the published star, and the monthly job around it.

The star is published as versions: the five dimensions are written first,
read back, and the fact is built against the stored copies, so its keys can
never drift from them; the fact is written last and only then is the new
version marked published. Any failure (an empty month, duplicate dimension
keys, a lost job) leaves the previously published tables in place, and two
runs over equal inputs publish identical tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import DEFAULT_LOAD_DATE, DEFAULT_MONTH, DEFAULT_RUN_MONTH
from paddock.operators.storage import (
    mark_published,
    new_version,
    scratch_path,
    stored_once,
    write_version_table,
)
from paddock.plans import extract, star
from paddock.plans.history import file_quality_report
from paddock.sources.snapshots import read_month
from paddock.sources.tables import dedupe_entries, month_results, require_rows, snapshot_rows


class DimensionKeyError(RuntimeError):
    """A dimension key occurs in more than one row; nothing was published."""


def publish_star(
    spark: SparkSession, results: DataFrame, target: str, load_date: str = DEFAULT_LOAD_DATE
) -> list[tuple[str, int]]:
    """Build the star from deduplicated result rows and publish it under ``target``.

    Returns (table, rows) for the six published tables. The caller has
    checked that the month has rows.
    """
    results = stored_once(results, "results")
    # Generated keys are unique by construction; the date key is the one taken
    # from the data, so it is the one checked before anything is written.
    violations = star.key_violations({"dim_date": star.build_dim_date(results, load_date)})
    if not violations.isEmpty():
        sample = [tuple(r) for r in violations.limit(5).collect()]
        raise DimensionKeyError(f"duplicate dimension keys, e.g. {sample}; nothing published")

    version = new_version()
    stored = star.build_star(results, f"{target}/{version}", load_date)
    stored["fact_result"] = spark.read.parquet(
        write_version_table(stored["fact_result"], target, version, "fact_result")
    )
    mark_published(spark, target, version, f"load_date={load_date}")
    return table_sizes(stored)


def table_sizes(tables: dict[str, DataFrame]) -> list[tuple[str, int]]:
    """Row counts of stored tables in one job (Parquet counts read footers)."""
    counts = reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n") for name, df in tables.items()],
    )
    got = {row.t: row.n for row in counts.collect()}
    return [(name, got[name]) for name in tables]


def _counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_warehouse(
    spark: SparkSession,
    root: str,
    month: str = DEFAULT_MONTH,
    load_date: str = DEFAULT_LOAD_DATE,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the star from snapshot month ``month`` and replace the published tables.

    Returns one row per published table with its row count. Without
    ``target`` a fresh folder under the checkpoint root is used.
    """
    target = target or scratch_path(spark, "star")
    require_rows(snapshot_rows(spark, root, month, ["series"]), f"snapshot month {month}")
    results = month_results(spark, root, month, star.FACT_SOURCE)
    return _counts_frame(spark, publish_star(spark, results, target, load_date))


def monthly_refresh(
    spark: SparkSession,
    root: str,
    run_month: str = DEFAULT_RUN_MONTH,
    load_date: str = DEFAULT_LOAD_DATE,
    store: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """The monthly job: flatten the run's pages, file them as snapshot month
    ``run_month`` (with quarantine and quality reports beside the store), and
    refresh the star from that month.

    Every write replaces what an earlier attempt of the same month wrote, so
    a rerun after a stop duplicates nothing; the star is published only
    after all six tables were written.
    """
    store = store or scratch_path(spark, "snapshot-store")
    target = target or scratch_path(spark, "star")

    extract.file_month(spark, root, run_month, store)
    filed = read_month(spark, store, run_month)
    file_quality_report(filed, store, line_key=None)
    results = dedupe_entries(filed)
    counts = publish_star(spark, results, target, load_date)
    return _counts_frame(spark, [("snapshot", filed.count()), *counts])


_STAR_COUNTS = """
SELECT 'dim_constructor' AS table_name,
       (SELECT count(*) FROM (SELECT DISTINCT constructor_id, constructor_name, constructor_nationality FROM r)) AS row_count
UNION ALL SELECT 'dim_driver',
       (SELECT count(*) FROM (SELECT DISTINCT driver_id, driver_number, permanent_number, code,
                                     given_name || ' ' || family_name, date_of_birth, driver_nationality FROM r))
UNION ALL SELECT 'dim_race',
       (SELECT count(*) FROM (SELECT DISTINCT race_name, circuit_id, circuit_name, latitude, longitude,
                                     locality, country FROM r))
UNION ALL SELECT 'dim_status', (SELECT count(DISTINCT status) FROM r)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM (SELECT DISTINCT race_date, season FROM r))
UNION ALL SELECT 'fact_result', (SELECT count(*) FROM r)
"""

REFRESH_WAREHOUSE_SQL = (
    "WITH r AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12')"
    + _STAR_COUNTS
)

MONTHLY_REFRESH_SQL = (
    extract.INGEST_API_PAGES_SQL.replace("\nSELECT ", ",\ning AS (SELECT ", 1).rstrip()
    + "),\nr AS (SELECT DISTINCT * FROM ing)\n"
    + "SELECT 'snapshot' AS table_name, (SELECT count(*) FROM ing) AS row_count\nUNION ALL"
    + _STAR_COUNTS.replace("AS table_name,", ",").replace("AS row_count", "")
)
