"""Dense surrogate keys (1..N, no gaps) assigned in a total order, without
moving all rows into one partition.

``Window.orderBy(...)`` with no partitioning numbers rows correctly but sends
every row to a single task. The operators here keep the work distributed and
only ever put a table whose size is bounded by the number of partitions (or by
the racing calendar) in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.storage import stored_once

_LOW_BITS = (1 << 33) - 1


def dense_number(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` numbering the rows 1..N in ``order``.

    The order must be total over the rows (dimension rows are distinct and are
    ordered on all their columns), which makes the keys independent of input
    order and partitioning.

    The rows are stored first, so that ``df`` is computed once and its size is
    known. Rows that Spark reads as one partition are numbered by a plain window.

    More rows are range-partitioned on the order and sorted within partitions; then
    ``monotonically_increasing_id`` holds the partition index in its upper 31
    bits and the row's place within the partition in its lower 33. The tagged
    rows are stored in the shared scratch folder, because a sampled range
    partitioning is not guaranteed to come out the same if recomputed.
    Partition sizes give each partition its starting offset; that table has one
    row per partition, so broadcasting it is safe whatever the data size.
    """
    rows = stored_once(df, "to-number")
    if rows.rdd.getNumPartitions() <= 1:
        place = F.row_number().over(Window.orderBy(*order))
        return rows.coalesce(1).withColumn(name, place.cast("bigint"))
    tagged = stored_once(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id()),
        "numbered",
    ).withColumn("_part", F.shiftright("_row_id", 33))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    place = F.col("_row_id").bitwiseAND(F.lit(_LOW_BITS))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + place + 1).cast("bigint"))
        .drop("_row_id", "_part", "_offset")
    )


def dense_number_by_levels(
    df: DataFrame,
    outer: Sequence[str],
    middle: Sequence[str],
    inner: Sequence[str],
    name: str,
) -> DataFrame:
    """Add ``name`` numbering rows 1..N in order of ``outer``, ``middle``, ``inner``.

    Rows that agree on all of these are told apart by their other columns, so
    every distinct row has its own number and the numbering is deterministic.

    Made for result rows ordered by (season, round) → series → position, where
    the outer level is bounded by the calendar. Counts per middle group get
    running offsets: first across the outer groups (a table of a few thousand
    rows at most), then within each outer group. Rows then join their group's
    start and take a ``row_number`` inside the group; the join and that window
    share one hash partitioning on the group columns, so the rows shuffle once.
    Nothing here depends on partitioning, so a recomputed task gives the same keys.
    """
    group = [*outer, *middle]
    ties = [c for c in df.columns if c not in {*group, *inner}]
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_size"))
    outer_sizes = sizes.groupBy(*outer).agg(F.sum("_size").alias("_outer_size"))
    before_outer = Window.orderBy(*outer).rowsBetween(Window.unboundedPreceding, -1)
    outer_start = outer_sizes.select(
        *outer, F.coalesce(F.sum("_outer_size").over(before_outer), F.lit(0)).alias("_o")
    )
    before_middle = (
        Window.partitionBy(*outer).orderBy(*middle).rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = (
        sizes.select(
            *group, F.coalesce(F.sum("_size").over(before_middle), F.lit(0)).alias("_m")
        )
        .join(outer_start, list(outer))
        .select(*group, (F.col("_o") + F.col("_m")).alias("_start"))
    )
    within = Window.partitionBy(*group).orderBy(*inner, *ties)
    return (
        df.join(group_start, list(group))
        .withColumn(name, (F.col("_start") + F.row_number().over(within)).cast("bigint"))
        .drop("_start")
    )
