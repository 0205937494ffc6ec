"""Attribute-to-key lookups against dimension tables.

A lookup matches every attribute null-safely, so a row whose optional fields
are null still finds its key and no result is dropped or multiplied.

The join strategy is left to Spark's size checks: a stored dimension is
broadcast when its files are under ``spark.sql.autoBroadcastJoinThreshold``,
and one computed in the same plan is measured at run time by adaptive query
execution, which turns the sort-merge join into a broadcast join only when
the measured size is under the threshold. Past it, the sort-merge join stays.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_key(
    rows: DataFrame,
    dim: DataFrame,
    attributes: Sequence[str],
    key: str,
) -> DataFrame:
    """Add the dimension's ``key`` to ``rows`` by matching ``attributes``.

    Null matches null (``<=>``), which Spark plans as an equi-join.
    """
    side = dim.select(F.col(key), *[F.col(a).alias(f"_dim_{a}") for a in attributes])
    cond = reduce(
        lambda x, y: x & y, [F.col(a).eqNullSafe(F.col(f"_dim_{a}")) for a in attributes]
    )
    return rows.join(side, cond, "inner").drop(*[f"_dim_{a}" for a in attributes])
