"""Star schema: dimensions and fact against DuckDB, key properties, and
independence from input partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.operators.numbering import dense_number, dense_number_by_levels


@pytest.mark.parametrize("partitions", [1, 3, 50])
def test_keys_are_dense_for_any_partitioning(spark, partitions):
    names = [None, "", "Z", "a", "é", "漢"] + [f"n{i:04d}" for i in range(2000)]
    rows = spark.createDataFrame([(n,) for n in names], "name string").repartition(partitions)
    got = dense_number(rows, [F.asc_nulls_first("name")], "key").collect()
    in_order = [None, *sorted(n for n in names if n is not None)]
    assert {r.name: r.key for r in got} == {n: i + 1 for i, n in enumerate(in_order)}


def test_empty_table_gets_no_keys(spark):
    assert dense_number(spark.createDataFrame([], "name string"), [F.asc("name")], "key").count() == 0


def test_entries_that_disagree_get_their_own_fact_keys(spark):
    # Made-up entries: two versions of the winner, from pages fetched days apart.
    rows = [(2021, 1, "a", 1, 25.0), (2021, 1, "a", 1, 18.0), (2021, 1, "b", 1, 25.0), (2021, 1, "a", 2, 15.0)]
    df = spark.createDataFrame(rows, "season int, round int, series string, position int, points double")
    got = dense_number_by_levels(df, ["season", "round"], ["series"], ["position"], "key").orderBy("key").collect()
    assert [(r.key, r.series, r.position, r.points) for r in got] == [
        (1, "a", 1, 18.0), (2, "a", 1, 25.0), (3, "a", 2, 15.0), (4, "b", 1, 25.0),
    ]
