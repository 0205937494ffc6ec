"""Access to the warehouse's input tables.

Tables live as Parquet under one root folder (``<root>/<name>.parquet``), which
may be any Hadoop filesystem URI. Reads are lazy: filters and column choices
made later reach the Parquet scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.schema import ENTRY_KEY, FLAT_NAMES, RACE_KEY, SNAPSHOT_NAMES

RESULT_SNAPSHOTS = "result_snapshots"
API_PAGES = "api_pages"
EXTRACT_RUNS = "extract_runs"
QUALIFYING_RESULTS = "qualifying_results"
LAP_TIMES = "lap_times"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from the root folder."""
    return spark.read.parquet(table_path(root, name))


def _unique(names: Iterable[str]) -> list[str]:
    seen: dict[str, None] = {}
    for n in names:
        seen.setdefault(n, None)
    return list(seen)


def snapshot_rows(
    spark: SparkSession, root: str, month: str | None = None, columns: Iterable[str] | None = None
) -> DataFrame:
    """Raw snapshot rows, repeated lines kept; one month, or all when ``month`` is None."""
    df = read_table(spark, root, RESULT_SNAPSHOTS)
    if month is not None:
        df = df.where(F.col("snapshot_month") == F.lit(month))
    cols = SNAPSHOT_NAMES if columns is None else _unique(columns)
    return df.select(*cols)


def dedupe_entries(rows: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per entry of a month, keeping ``columns`` (all flat columns by default).

    Within a month, rows that agree on (series, season, round, position) are
    exact copies, so projecting the entry key plus the needed columns and then
    dropping duplicates equals deduplicating whole rows first. Projecting first
    keeps the Parquet read to the needed columns instead of all of them.

    Rows are dealt out by race: entries of a race share most of their text, so
    side by side they take about half the space on their way and in files.
    """
    wanted = FLAT_NAMES if columns is None else list(columns)
    return rows.select(*_unique([*ENTRY_KEY, *wanted])).repartition(*RACE_KEY).distinct()


def month_results(
    spark: SparkSession, root: str, month: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """The entries of one snapshot month with exact repeated lines counted once.

    The result holds the entry key (series, season, round, position) and the
    requested columns.
    """
    cols = FLAT_NAMES if columns is None else list(columns)
    raw = snapshot_rows(spark, root, month, _unique([*ENTRY_KEY, *cols]))
    return dedupe_entries(raw, cols)


def month_values(
    spark: SparkSession, root: str, month: str, columns: Iterable[str]
) -> DataFrame:
    """Rows of one month projected to ``columns`` with no deduplication.

    For questions that only take distinct values, minima or maxima, repeated
    lines cannot change the answer, so the entry-level deduplication and its
    shuffle are skipped.
    """
    return snapshot_rows(spark, root, month, columns)


def require_rows(df: DataFrame, what: str) -> None:
    """Fail when ``df`` is empty (one small job that stops at the first row)."""
    if df.isEmpty():
        raise ValueError(f"no rows for {what}")


def col_list(names: Iterable[str]) -> list[Column]:
    return [F.col(n) for n in names]
