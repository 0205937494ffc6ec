"""Ratings that tell drivers from cars: by comparisons with team-mates, and by results against the field."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock import DEFAULT_MONTH
from paddock.operators.linear import solve
from paddock.operators.storage import stored_once
from paddock.schema import RACE_KEY
from paddock.sources.tables import month_results

#: Every driver also has so many wins and losses against an average driver, rated 1.
PRIOR = 5.0
#: Ratings are exact within this share.
RATING_ERROR = 0.005
#: A step never changes a rating by more than this power of e.
LONGEST_STEP = 1.5
MOST_STEPS = 100

#: Weight of the squares of all driver and car parts against the errors.
SHRINKAGE = 5.0
#: Driver and car parts are exact within this difference.
PART_ERROR = 0.0005


def teammate_comparisons(results: DataFrame) -> DataFrame:
    """Per pair of drivers (both ways round): ``n`` comparisons in the same race and team,
    and ``ahead``, how often the first finished in front. A driver's best place counts."""
    best = results.groupBy(*RACE_KEY, "constructor_id", "driver_id").agg(F.min("position").alias("position"))
    other = best.select(*RACE_KEY, "constructor_id", F.col("driver_id").alias("other"), F.col("position").alias("theirs"))
    both = best.join(other, [*RACE_KEY, "constructor_id"]).where("driver_id <> other")
    return both.groupBy("driver_id", "other").agg(F.count("*").alias("n"), F.count_if(F.col("position") < F.col("theirs")).alias("ahead"))


def _chance(level: Column) -> Column:
    return 1 / (1 + F.exp(-level))


def rate(comparisons: DataFrame) -> DataFrame:
    """The rating r of each driver at which expected wins equal wins, where a driver beats
    another with a chance of r / (r + theirs).

    Newton's method on the logarithms; each step is one sparse system of equations. A driver
    whose rating is furthest off has an imbalance of at least what the prior wins and losses
    lose over that distance. So once no imbalance is as large as that over the allowed error, all
    ratings are within it.
    """
    comparisons = stored_once(comparisons, "comparisons")
    drivers = comparisons.groupBy("driver_id").agg(F.sum("n").alias("comparisons"), F.sum("ahead").alias("ahead"))
    drivers = stored_once(drivers.withColumn("level", F.lit(0.0)), "ratings")
    for _ in range(MOST_STEPS):
        other = drivers.select(F.col("driver_id").alias("other"), F.col("level").alias("theirs"))
        pairs = comparisons.drop("ahead").join(drivers.select("driver_id", "level"), "driver_id").join(other, "other")
        chance = _chance(F.col("level") - F.col("theirs"))
        pairs = stored_once(pairs.select("driver_id", "other", (F.col("n") * chance).alias("expected"), (F.col("n") * chance * (1 - chance)).alias("weight")), "pairs")
        sums = pairs.groupBy("driver_id").agg(F.sum("expected").alias("expected"), F.sum("weight").alias("weight"))
        average, level = _chance(F.col("level")), F.col("level")
        surplus = F.col("ahead") + PRIOR - 2 * PRIOR * average - F.col("expected")
        allowed = 2 * PRIOR * F.least(_chance(level + RATING_ERROR) - average, average - _chance(level - RATING_ERROR))
        state = drivers.join(sums, "driver_id").select(
            "driver_id", surplus.alias("target"), (2 * PRIOR * average * (1 - average) + F.col("weight")).alias("diagonal"), (F.abs(surplus) / allowed).alias("error")
        )
        state = stored_once(state, "imbalance")
        error, size = state.agg(F.max("error"), F.sum(F.col("target") ** 2)).first()
        if error is None or error <= 1:
            return drivers.select("driver_id", "comparisons", "ahead", F.exp("level").alias("rating"))
        links = pairs.select(F.col("driver_id").alias("id"), "other", (-F.col("weight")).alias("weight"))
        steps = solve(state.withColumnRenamed("driver_id", "id"), links, 0.05 * math.sqrt(size))
        step = F.greatest(F.lit(-LONGEST_STEP), F.least(F.lit(LONGEST_STEP), F.col("x")))
        drivers = stored_once(drivers.join(steps.withColumnRenamed("id", "driver_id"), "driver_id").withColumn("level", level + step).drop("x"), "ratings")
    raise RuntimeError(f"ratings did not settle within {MOST_STEPS} steps")


def driver_ratings(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Drivers rated across teams and eras by how they did against team-mates, who had the same car.

    1 is an average driver. Everyone is also given five wins and five losses against such a
    driver, so that few comparisons give no extreme rating. Drivers without a team-mate are left out.
    """
    return rate(teammate_comparisons(month_results(spark, root, month, ["constructor_id", "driver_id"])))


def split_shares(entries: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """The part of each driver and each car in ``share`` (less one half), by ridge regression.

    Takes ``driver``, ``car`` and ``share``; returns id (a struct with one of both) and x.
    """
    seats = stored_once(entries.groupBy("driver", "car").agg(F.count("*").alias("n"), F.sum(F.col("share") - 0.5).alias("above")), "seats")
    absent = {c: F.lit(None).cast(seats.schema[c].dataType) for c in ("driver", "car")}
    driver, car = F.struct("driver", absent["car"].alias("car")), F.struct(absent["driver"].alias("driver"), "car")
    both = seats.select(driver.alias("id"), car.alias("other"), "n", "above").unionByName(seats.select(car.alias("id"), driver.alias("other"), "n", "above"))
    both = stored_once(both.withColumn("weight", F.col("n").cast("double")), "seat-links")
    unknowns = both.groupBy("id").agg((F.sum("weight") + shrinkage).alias("diagonal"), F.sum("above").alias("target"))
    # No part is further off than the length of the remaining differences over the shrinkage.
    return solve(unknowns, both.select("id", "other", "weight"), PART_ERROR * shrinkage)


def car_strengths(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """How much of each team's season was due to the car, and how much to who drove it.

    An entry's share is that of the other entries of its race which it beat. Drivers keep their
    part over all teams and seasons, and a car is a team's season in a series, so drivers who
    change teams tell both apart. Returns per car: entries, the mean share, the car's part and the
    mean part of its drivers, by entry.
    """
    results = month_results(spark, root, month, ["constructor_id", "driver_id"])
    sizes = results.groupBy(*RACE_KEY).agg(F.count("*").alias("field")).where("field > 1")
    behind = F.rank().over(Window.partitionBy(*RACE_KEY).orderBy(F.desc("position"))) - 1
    car = F.struct("series", "season", "constructor_id")
    entries = results.withColumn("behind", behind).join(sizes, RACE_KEY)
    entries = stored_once(entries.select(F.col("driver_id").alias("driver"), car.alias("car"), (F.col("behind") / (F.col("field") - 1)).alias("share")), "shares")
    parts = split_shares(entries)
    drivers = parts.where("id.driver is not null").select("id.driver", F.col("x").alias("driver_part"))
    cars = parts.where("id.car is not null").select("id.car", F.col("x").alias("car_part"))
    seats = entries.groupBy("car", "driver").agg(F.count("*").alias("n"), F.sum("share").alias("share")).join(drivers, "driver")
    total = F.sum("n")
    found = seats.groupBy("car").agg(
        total.alias("entries"), (F.sum("share") / total).alias("beaten_share"), (F.sum(F.col("n") * F.col("driver_part")) / total).alias("driver_part")
    )
    return found.join(cars, "car").select("car.*", "entries", "beaten_share", "car_part", "driver_part")
