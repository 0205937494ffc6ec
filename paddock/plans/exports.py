"""Filing, exporting and cleaning one month of flat results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import DEFAULT_EARLIER_MONTH, DEFAULT_MONTH
from paddock.functions.columns import repair_latin1_garbling
from paddock.operators.storage import scratch_path
from paddock.schema import FLAT_NAMES, SNAPSHOT_NAMES, STRING_NAMES
from paddock.sources.snapshots import (
    SNAPSHOT_DDL,
    read_csv,
    read_csv_inferred,
    read_month,
    write_csv,
    write_month,
)
from paddock.sources.tables import snapshot_rows

_M = "SELECT * FROM result_snapshots WHERE snapshot_month = '2026-12'"


def write_month_snapshot(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH, store: str | None = None
) -> DataFrame:
    """File one month's rows as its partition of a snapshot store and read them back.

    Repeated lines stay repeated. Without ``store`` a fresh folder under the
    checkpoint root is used.
    """
    store = store or scratch_path(spark, "snapshot-store")
    rows = snapshot_rows(spark, root, month).select(*FLAT_NAMES)
    write_month(rows, store, month)
    return read_month(spark, store, month)


WRITE_MONTH_SNAPSHOT_SQL = _M


def export_snapshot_csv(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH, path: str | None = None
) -> DataFrame:
    """Write one month as UTF-8 CSV with a header and read it back with the table's types."""
    path = path or scratch_path(spark, "snapshot-csv")
    write_csv(snapshot_rows(spark, root, month), path)
    return read_csv(spark, path, SNAPSHOT_DDL)


EXPORT_SNAPSHOT_CSV_SQL = _M


def infer_csv_types(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH, path: str | None = None
) -> DataFrame:
    """Export one month as CSV, then read it back with inferred column types."""
    path = path or scratch_path(spark, "snapshot-csv")
    write_csv(snapshot_rows(spark, root, month), path)
    return read_csv_inferred(spark, path)


def blank_nulls(rows: DataFrame) -> DataFrame:
    """Nulls in text columns become ''; other columns are left as they are."""
    text = [n for n, t in rows.dtypes if t == "string"]
    return rows.na.fill("", subset=text)


def blank_nulls_snapshot(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """One month's rows with null text replaced by empty strings."""
    return blank_nulls(snapshot_rows(spark, root, month))


BLANK_NULLS_SNAPSHOT_SQL = (
    "SELECT "
    + ", ".join(
        f"coalesce({c}, '') AS {c}" if c in STRING_NAMES or c == "snapshot_month" else c
        for c in SNAPSHOT_NAMES
    )
    + " FROM result_snapshots WHERE snapshot_month = '2026-12'"
)

REPAIRED = [c for c in STRING_NAMES if c != "series"]


def repair_charset(rows: DataFrame) -> DataFrame:
    """Undo Latin-1 misdecoding in every text column but the month and series ids."""
    return rows.select(
        *[
            repair_latin1_garbling(F.col(c)).alias(c) if c in REPAIRED else F.col(c)
            for c in rows.columns
        ]
    )


def repair_charset_garbling(
    spark: SparkSession, root: str, month: str = DEFAULT_EARLIER_MONTH
) -> DataFrame:
    """One month's rows with text garbled by a wrong charset decoded again."""
    return repair_charset(snapshot_rows(spark, root, month))
