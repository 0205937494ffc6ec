"""The monthly snapshot store and CSV exchange files.

The store is Parquet partitioned by ``snapshot_month``; writing a month
replaces only that month's partition (dynamic partition overwrite), so
reruns are idempotent and other months stay untouched. CSV files carry a
header, UTF-8 text, quotes only where needed with embedded quotes doubled,
and null as an empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.schema import FLAT_COLUMNS, SNAPSHOT_NAMES

SNAPSHOT_DDL = ", ".join(["snapshot_month string", *[f"`{n}` {t}" for n, t in FLAT_COLUMNS]])


def write_month(rows: DataFrame, store: str, month: str) -> None:
    """File ``rows`` (flat columns) as month ``month`` of the store.

    Only that month's partition is replaced. An empty input would replace
    nothing and leave an earlier version in place, so it is an error, raised
    before anything is written.
    """
    if rows.isEmpty():
        raise ValueError(f"month {month} has no rows; nothing written")
    stamped = rows.withColumn("snapshot_month", F.lit(month)).select(*SNAPSHOT_NAMES)
    (
        stamped.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_month")
        .parquet(store)
    )


def read_month(spark: SparkSession, store: str, month: str) -> DataFrame:
    """One month of the store (partition pruning reads only its folder).

    A month that was never written is an error rather than an empty result.
    """
    df = (
        spark.read.schema(SNAPSHOT_DDL)
        .parquet(store)
        .where(F.col("snapshot_month") == F.lit(month))
        .select(*SNAPSHOT_NAMES)
    )
    if df.isEmpty():
        raise ValueError(f"no snapshot for month {month} in {store}")
    return df


CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Write ``df`` as CSV files with a header in ``encoding``, replacing
    earlier output. Reading back must name the same encoding."""
    df.write.mode("overwrite").options(**{**CSV_OPTIONS, "encoding": encoding}).csv(path)


# On read, an unquoted empty field must become null while a quoted empty
# field ("") stays an empty string. Spark compares every field with nullValue
# after parsing, so nullValue is set to a control character that never
# occurs in text; the parser substitutes it for unquoted empty fields only.
_READ_NULL = "\u0000"


def read_csv(spark: SparkSession, path: str, ddl: str, encoding: str = "UTF-8") -> DataFrame:
    """Read CSV files written by :func:`write_csv` with declared column types."""
    opts = {**CSV_OPTIONS, "nullValue": _READ_NULL, "encoding": encoding}
    return spark.read.schema(ddl).options(**opts).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read CSV with column types inferred from the data (one extra pass).

    Inference depends on the values present: a column of 'H:MM:SS.mmm'
    times can come back as a timestamp, and '+5.478' gaps as doubles.
    """
    opts = {**CSV_OPTIONS, "encoding": encoding, "inferSchema": "true", "nullValue": _READ_NULL}
    return spark.read.options(**opts).csv(path)
