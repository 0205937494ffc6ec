"""Large sparse systems of equations, solved by conjugate gradients over tables.

Unknowns are rows of one table and the links between them rows of another, so neither
has to fit on one machine. Each step multiplies the matrix by one vector: a join and a
grouped sum. Only a few sums reach the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.storage import stored_once

MOST_STEPS = 1000


def solve(unknowns: DataFrame, links: DataFrame, tolerance: float) -> DataFrame:
    """The values x with ``diagonal * x + sum(weight * x of other) = target`` for every unknown.

    ``unknowns`` has id, diagonal and target; ``links`` has id, other and weight, with each
    link in both directions and equal weights. The matrix has to be positive definite.
    Returns id and x. The differences between both sides, squared and added up, are at most
    ``tolerance`` squared.
    """
    rest, search = F.col("target"), F.col("target") / F.col("diagonal")
    state = stored_once(unknowns.select("id", "diagonal", F.lit(0.0).alias("x"), rest.alias("rest"), search.alias("search")), "unknowns")
    for _ in range(MOST_STEPS):
        across = links.join(state.select(F.col("id").alias("other"), "search"), "other").groupBy("id").agg(F.sum(F.col("weight") * F.col("search")).alias("across"))
        image = F.col("diagonal") * F.col("search") + F.coalesce("across", F.lit(0.0))
        state = stored_once(state.join(across, "id", "left").withColumn("image", image).drop("across"), "unknowns")
        sums = state.agg(
            F.sum(F.col("rest") ** 2).alias("error"),
            F.sum(F.col("search") * F.col("image")).alias("curve"),
            F.sum(F.col("rest") ** 2 / F.col("diagonal")).alias("now"),
            F.sum(F.col("rest") * F.col("image") / F.col("diagonal")).alias("mixed"),
            F.sum(F.col("image") ** 2 / F.col("diagonal")).alias("images"),
        ).first()
        if sums.error is None or math.sqrt(sums.error) <= tolerance:
            return state.select("id", "x")
        step = sums.now / sums.curve
        after = sums.now - 2 * step * sums.mixed + step**2 * sums.images
        rest = F.col("rest") - step * F.col("image")
        search = rest / F.col("diagonal") + after / sums.now * F.col("search")
        state = state.select("id", "diagonal", (F.col("x") + step * F.col("search")).alias("x"), rest.alias("rest"), search.alias("search"))
    raise RuntimeError(f"no solution within {MOST_STEPS} steps")
