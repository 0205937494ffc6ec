"""Comparing and maintaining monthly snapshots.

Every monthly extract is a full copy of the history, so consecutive months
mostly agree. These jobs find what changed (added, removed and corrected
entries, late results), keep a results table current by upserting a newer
month, track driver attributes across months, and report data-quality rule
violations per month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import DEFAULT_EARLIER_MONTH, DEFAULT_MONTH
from paddock.functions.columns import looks_garbled
from paddock.operators.storage import (
    mark_published,
    new_version,
    published_version,
    read_published,
    scratch_path,
    stored_once,
    write_version_table,
)
from paddock.schema import ENTRY_KEY, FLAT_COLUMNS, FLAT_NAMES, RACE_KEY, REQUIRED_NAMES, SNAPSHOT_NAMES
from paddock.sources.tables import month_results, snapshot_rows

COMPARED = sorted(c for c in FLAT_NAMES if c not in ENTRY_KEY)


def _differing(left: str, right: str) -> Column:
    """Names of compared columns whose values differ (null equals null), sorted."""
    return F.array_compact(
        F.array(
            *[
                F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c))
                for c in COMPARED
            ]
        )
    )


def pair_entries(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Each entry key with its row in ``older`` (``a``) and in ``newer`` (``b``),
    null where a side lacks the key.

    Both inputs may hold copies of a row (equal keys are exact copies), so
    one aggregation over their union, keyed on the entry, replaces a
    deduplication of each side followed by a join: the rows shuffle once,
    and partial aggregation drops copies before the shuffle.
    """
    a = older.select(*ENTRY_KEY, F.struct(*COMPARED).alias("_row"), F.lit(0).alias("_side"))
    b = newer.select(*ENTRY_KEY, F.struct(*COMPARED).alias("_row"), F.lit(1).alias("_side"))
    return a.unionByName(b).groupBy(*ENTRY_KEY).agg(
        F.max(F.when(F.col("_side") == 0, F.col("_row"))).alias("a"),
        F.max(F.when(F.col("_side") == 1, F.col("_row"))).alias("b"),
    )


def diff_entries(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Entries added, removed or changed between two months of rows."""
    joined = pair_entries(older, newer)
    change = (
        F.when(F.col("a").isNull(), F.lit("added"))
        .when(F.col("b").isNull(), F.lit("removed"))
        .when(~F.col("a").eqNullSafe(F.col("b")), F.lit("changed"))
    )
    return (
        joined.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            *ENTRY_KEY,
            "change",
            F.when(F.col("change") == "changed", _differing("a", "b"))
            .otherwise(F.array().cast("array<string>"))
            .alias("changed_columns"),
        )
    )


def snapshot_diff(
    spark: SparkSession,
    root: str,
    month_a: str = DEFAULT_EARLIER_MONTH,
    month_b: str = DEFAULT_MONTH,
) -> DataFrame:
    """Entry-by-entry comparison of two monthly snapshots."""
    return diff_entries(
        snapshot_rows(spark, root, month_a, FLAT_NAMES),
        snapshot_rows(spark, root, month_b, FLAT_NAMES),
    )


SNAPSHOT_DIFF_SQL = (
    """
WITH a AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-11'),
b AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12'),
j AS (
  SELECT coalesce(a.series, b.series) AS series, coalesce(a.season, b.season) AS season,
         coalesce(a.round, b.round) AS round, coalesce(a.position, b.position) AS position,
         a.series IS NULL AS only_b, b.series IS NULL AS only_a,
         list_filter([
"""
    + ",\n".join(
        f"           CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in COMPARED
    )
    + """
         ], lambda x: x IS NOT NULL) AS diffs
  FROM a FULL OUTER JOIN b
    ON a.series = b.series AND a.season = b.season AND a.round = b.round AND a.position = b.position)
SELECT series, season, round, position,
       CASE WHEN only_b THEN 'added' WHEN only_a THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN only_a OR only_b THEN []::VARCHAR[] ELSE list_sort(diffs) END AS changed_columns
FROM j WHERE only_a OR only_b OR len(diffs) > 0
"""
)


def late_results(
    spark: SparkSession,
    root: str,
    month_a: str = DEFAULT_EARLIER_MONTH,
    month_b: str = DEFAULT_MONTH,
) -> DataFrame:
    """Races first seen in month B although run before month A was taken.

    Both months' race rows meet in one aggregation keyed on the race: whether
    month A has it, month B's earliest date, and month B's entries (distinct
    positions, since a position identifies an entry and repeats are copies).
    """
    a = snapshot_rows(spark, root, month_a, RACE_KEY).select(
        *RACE_KEY, F.lit(True).alias("_in_a"), F.lit(None).cast("date").alias("_date"),
        F.lit(None).cast("int").alias("_position"),
    )
    b = snapshot_rows(spark, root, month_b, [*RACE_KEY, "race_date", "position"]).select(
        *RACE_KEY, F.lit(False).alias("_in_a"), F.col("race_date").alias("_date"),
        F.col("position").alias("_position"),
    )
    races = a.unionByName(b).groupBy(*RACE_KEY).agg(
        F.max("_in_a").alias("_in_a"),
        F.min("_date").alias("race_date"),
        F.count_distinct("_position").alias("entries"),
    )
    start_of_a = F.to_date(F.lit(f"{month_a}-01"))
    return races.where(
        ~F.col("_in_a") & (F.col("entries") > 0) & (F.col("race_date") < start_of_a)
    ).select(*RACE_KEY, "race_date", "entries")


LATE_RESULTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-11'),
b AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12'),
rb AS (SELECT series, season, round, min(race_date) AS race_date, count(*) AS entries
       FROM b GROUP BY ALL)
SELECT * FROM rb
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.series = rb.series AND a.season = rb.season
                                      AND a.round = rb.round)
  AND race_date < DATE '2026-11-01'
"""

# Folders of a results store: seasons, split by a hash of the series. Their number
# doesn't grow with the number of series.
STORE_PARTITIONS = ["season", "series_bucket"]
SERIES_BUCKETS = 8
STORE_DDL = ", ".join([*[f"`{n}` {t}" for n, t in FLAT_COLUMNS], "loaded_month string, series_bucket int"])
PARTITIONS_DDL = "season int, series_bucket int, version string"


def _bucketed(rows: DataFrame) -> DataFrame:
    bucket = F.pmod(F.xxhash64("series"), F.lit(SERIES_BUCKETS)).cast("int")
    return rows.withColumn("series_bucket", bucket)


def changed_entries(target: DataFrame, updates: DataFrame, month: str) -> DataFrame:
    """Only the rows an upsert would insert or replace, stamped with ``month``.

    ``updates`` may hold copies of a row; pairing both sides in one
    aggregation drops them and compares in a single shuffle.
    """
    pairs = pair_entries(target, updates)
    new_or_changed = F.col("b").isNotNull() & (
        F.col("a").isNull() | ~F.col("a").eqNullSafe(F.col("b"))
    )
    return pairs.where(new_or_changed).select(
        *ENTRY_KEY, *[F.col(f"b.{c}").alias(c) for c in COMPARED], F.lit(month).alias("loaded_month")
    ).select(*FLAT_NAMES, "loaded_month")


def _clustered(rows: DataFrame) -> DataFrame:
    """Rows gathered by store folder, so that a folder holds few files; Spark
    splits a folder that is larger than the advised partition size."""
    return rows.hint("rebalance", *STORE_PARTITIONS)


def _write_partitions(
    store: str, rows: DataFrame, month: str, kept: dict[tuple, str]
) -> None:
    """Write ``rows`` as a new version of their partitions, then publish it.

    ``kept`` names the version of every other partition. The list of partitions is
    bounded by the calendar: seasons times buckets.
    """
    spark = rows.sparkSession
    version = new_version()
    folder = f"{store}/rows/version={version}"
    _clustered(rows).write.partitionBy(*STORE_PARTITIONS).option("compression", "zstd").parquet(folder)
    written = spark.read.schema(STORE_DDL).parquet(folder)
    current = kept | dict.fromkeys(_partition_names(written), version)
    listed = spark.createDataFrame([(*k, v) for k, v in current.items()], PARTITIONS_DDL)
    write_version_table(listed.coalesce(1), store, version, "partitions")
    mark_published(spark, store, version, month)


def create_results_store(rows: DataFrame, store: str, month: str) -> None:
    """Start a results store from one month's deduplicated rows."""
    stamped = _bucketed(rows.select(*FLAT_NAMES).withColumn("loaded_month", F.lit(month)))
    _write_partitions(store, stamped, month, {})


def _partition_names(rows: DataFrame) -> set[tuple]:
    return {tuple(r) for r in rows.select(*STORE_PARTITIONS).distinct().collect()}


def _partitions(spark: SparkSession, store: str) -> dict[tuple, str]:
    """The current version of each partition of a store."""
    listed = read_published(spark, store, "partitions")
    return {(r.season, r.series_bucket): r.version for r in listed.collect()}


def _stored_rows(spark: SparkSession, store: str, partitions: dict[tuple, str]) -> DataFrame:
    if not partitions:
        return spark.createDataFrame([], STORE_DDL)
    folders = [
        f"{store}/rows/version={v}/season={season}/series_bucket={bucket}"
        for (season, bucket), v in partitions.items()
    ]
    reader = spark.read.schema(STORE_DDL).option("basePath", f"{store}/rows")
    return reader.parquet(*folders).select(*FLAT_NAMES, "loaded_month", "series_bucket")


def read_results_store(spark: SparkSession, store: str) -> DataFrame:
    return _stored_rows(spark, store, _partitions(spark, store)).select(*FLAT_NAMES, "loaded_month")


def upsert_into_store(spark: SparkSession, store: str, updates: DataFrame, month: str) -> int:
    """Merge a newer month into the stored results table; return the number
    of entries inserted or replaced.

    The store is partitioned by season and a hash of the series. Only
    partitions holding a new or changed entry are written, as a new version that
    readers follow once it is complete: a run that stops half-way leaves the
    table as it was. Rerunning finds nothing changed and writes nothing, and no
    entry is ever deleted.
    """
    partitions = _partitions(spark, store)
    current = _stored_rows(spark, store, partitions)
    changed = stored_once(_bucketed(changed_entries(current, updates, month)), "changed")
    touched = _partition_names(changed)
    if not touched:
        return 0
    old = {k: v for k, v in partitions.items() if k in touched}
    kept = _stored_rows(spark, store, old).join(changed.select(*ENTRY_KEY), ENTRY_KEY, "left_anti")
    others = {k: v for k, v in partitions.items() if k not in touched}
    _write_partitions(store, kept.unionByName(changed), month, others)
    return changed.count()


def merge_month_into_results(
    spark: SparkSession,
    root: str,
    month_a: str = DEFAULT_EARLIER_MONTH,
    month_b: str = DEFAULT_MONTH,
    store: str | None = None,
) -> DataFrame:
    """Build a results store from month A, upsert month B into it, return the store.

    A store that is already there is kept, so a rerun changes nothing; one whose
    creation was interrupted is created anew. Without ``store`` a fresh folder under
    the checkpoint root is used.
    """
    store = store or scratch_path(spark, "results-store")
    if published_version(spark, store) is None:
        create_results_store(month_results(spark, root, month_a), store, month_a)
    upsert_into_store(spark, store, snapshot_rows(spark, root, month_b, FLAT_NAMES), month_b)
    return read_results_store(spark, store)


MERGE_MONTH_INTO_RESULTS_SQL = (
    """
WITH a AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-11'),
b AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12'),
j AS (SELECT a.*, b.series AS b_series,
             (b.series IS NOT NULL AND (
"""
    + "\n              OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in COMPARED)
    + """
             )) AS differs
      FROM a LEFT JOIN b USING (series, season, round, position))
SELECT """
    + ", ".join(FLAT_NAMES)
    + """, '2026-11' AS loaded_month
FROM j WHERE b_series IS NULL OR NOT differs
UNION ALL
SELECT """
    + ", ".join(f"b.{c}" for c in FLAT_NAMES)
    + """, '2026-12' AS loaded_month
FROM b LEFT JOIN a USING (series, season, round, position)
WHERE a.series IS NULL OR (
"""
    + "\n   OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in COMPARED)
    + "\n)\n"
)

ATTRIBUTES = [
    "driver_id",
    "given_name",
    "family_name",
    "date_of_birth",
    "driver_nationality",
    "permanent_number",
    "code",
]


def driver_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of a driver's attributes with the first and last month
    it appears in. Text compares exactly, so a garbled or corrected name is
    its own version."""
    rows = snapshot_rows(spark, root, None, [*ATTRIBUTES, "snapshot_month"])
    return rows.groupBy(*ATTRIBUTES).agg(
        F.min("snapshot_month").alias("first_month"), F.max("snapshot_month").alias("last_month")
    )


DRIVER_ATTRIBUTE_HISTORY_SQL = """
SELECT driver_id, given_name, family_name, date_of_birth, driver_nationality, permanent_number,
       code, min(snapshot_month) AS first_month, max(snapshot_month) AS last_month
FROM result_snapshots GROUP BY ALL
"""


SNAPSHOT_KEY = ["snapshot_month", *ENTRY_KEY]


def repeated_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated lines in the snapshots (such as a page landed twice),
    with their number of copies.

    Lines that agree on month and entry key are exact copies, so copies are
    counted on those five columns alone; full rows are fetched only for the
    repeated keys, a small set that adaptive execution broadcasts when its
    measured size allows.
    """
    keys = snapshot_rows(spark, root, None, SNAPSHOT_KEY)
    repeated = (
        keys.groupBy(*SNAPSHOT_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    rows = snapshot_rows(spark, root).join(repeated, SNAPSHOT_KEY, "left_semi").distinct()
    return rows.join(repeated, SNAPSHOT_KEY).select(*SNAPSHOT_NAMES, "copies")


REPEATED_SNAPSHOT_ROWS_SQL = f"""
SELECT {", ".join(SNAPSHOT_NAMES)}, count(*) AS copies
FROM result_snapshots GROUP BY ALL HAVING count(*) > 1
"""

GARBLE_CHECKED = [
    "race_name",
    "circuit_name",
    "locality",
    "given_name",
    "family_name",
    "constructor_name",
]
RULES = ["missing_required", "repeated_row", "garbled_text"]


def quality_report(rows: DataFrame, line_key: list[str] | None = SNAPSHOT_KEY) -> DataFrame:
    """Rule violations per month of snapshot rows, zero counts included.

    The two row-level rules are evaluated before any shuffle. In the snapshot
    tables copies of a line agree on month and entry key, so distinct lines
    are counted by grouping on those five columns and only they and two flags
    are shuffled; for rows without that guarantee pass ``line_key=None`` to
    compare whole lines.
    """
    key = list(rows.columns) if line_key is None else line_key
    missing = reduce(lambda x, y: x | y, [F.col(c).isNull() for c in REQUIRED_NAMES])
    flagged = rows.select(
        *key,
        F.coalesce(missing, F.lit(False)).alias("_missing"),
        looks_garbled(*GARBLE_CHECKED).alias("_garbled"),
    )
    per_line = flagged.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max("_missing").alias("_missing"),
        F.max("_garbled").alias("_garbled"),
    )
    per_month = per_line.groupBy("snapshot_month").agg(
        F.sum(F.when(F.col("_missing"), F.col("_copies")).otherwise(0)).alias("missing_required"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_row"),
        F.sum(F.when(F.col("_garbled"), F.col("_copies")).otherwise(0)).alias("garbled_text"),
    )
    stacked = F.expr(
        "stack(3, 'missing_required', missing_required, 'repeated_row', repeated_row, "
        "'garbled_text', garbled_text) AS (rule, violations)"
    )
    return per_month.select("snapshot_month", stacked).select(
        "snapshot_month", "rule", F.col("violations").cast("bigint").alias("violations")
    )


def file_quality_report(rows: DataFrame, store: str, line_key: list[str] | None = SNAPSHOT_KEY) -> DataFrame:
    """Write the quality report of ``rows`` beside the snapshots of ``store``,
    replacing that of the same months, and return what the store then holds."""
    folder = f"{store}/_quality"
    report = quality_report(rows, line_key)
    (
        report.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_month")
        .parquet(folder)
    )
    ddl = "snapshot_month string, rule string, violations bigint"
    return rows.sparkSession.read.schema(ddl).parquet(folder).select("snapshot_month", "rule", "violations")


def snapshot_quality_report(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Missing required fields, repeated lines and garbled text per snapshot month.

    The report is filed in ``store``, or in a fresh folder under the checkpoint root.
    """
    return file_quality_report(snapshot_rows(spark, root), store or scratch_path(spark, "snapshot-store"))


SNAPSHOT_QUALITY_REPORT_SQL = (
    """
WITH m AS (
  SELECT snapshot_month,
         count(*) FILTER (WHERE """
    + " OR ".join(f"{c} IS NULL" for c in REQUIRED_NAMES)
    + """) AS missing_required,
         count(*) FILTER (WHERE """
    + " OR ".join(f"contains({c}, 'Ã') OR contains({c}, 'Â')" for c in GARBLE_CHECKED)
    + """) AS garbled_text
  FROM result_snapshots GROUP BY snapshot_month),
d AS (SELECT snapshot_month, count(*) AS n FROM (SELECT DISTINCT * FROM result_snapshots) GROUP BY 1),
t AS (SELECT snapshot_month, count(*) AS n FROM result_snapshots GROUP BY 1)
SELECT snapshot_month, 'missing_required' AS rule, missing_required AS violations FROM m
UNION ALL SELECT snapshot_month, 'repeated_row', t.n - d.n FROM t JOIN d USING (snapshot_month)
UNION ALL SELECT snapshot_month, 'garbled_text', garbled_text FROM m
"""
)
