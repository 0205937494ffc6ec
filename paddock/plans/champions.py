"""How closely drivers are linked to champions through team-mates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import DEFAULT_MONTH
from paddock.operators.storage import scratch_path, stored_once
from paddock.plans.ratings import teammate_comparisons
from paddock.plans.standings import season_champions
from paddock.sources.tables import month_results


def shortest_chains(links: DataFrame, goals: DataFrame) -> DataFrame:
    """The shortest chain from each driver to a goal, for those that reach one.

    ``links`` has driver_id and other, in both directions; ``goals`` has driver_id. Searches outwards from
    the goals, one step at a time, and stores each step's drivers, so that none is met twice.
    Of equally short chains the one with the smaller driver_id wins where they first differ: it
    begins with the smallest next driver, whose own chain was chosen in the same way.
    """
    spark, path = links.sparkSession, scratch_path(links.sparkSession, "chains")
    goals.select("driver_id", F.lit(0).alias("distance"), F.array("driver_id").alias("chain")).write.parquet(path)
    distance = 0
    while True:
        found = spark.read.schema("driver_id string, distance int, chain array<string>").parquet(path)
        edge = found.where(F.col("distance") == distance).select(F.col("driver_id").alias("other"), "chain")
        reached = links.join(edge, "other").groupBy("driver_id").agg(F.min_by("chain", "other").alias("chain")).join(found, "driver_id", "left_anti")
        distance += 1
        step = stored_once(reached.select("driver_id", F.lit(distance).alias("distance"), F.concat(F.array("driver_id"), "chain").alias("chain")), "chain-step")
        if step.isEmpty():
            return found
        step.write.mode("append").parquet(path)


def champion_distance(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Steps from team-mate to team-mate that lead each driver to a champion of any season, and the drivers passed.

    0 for a champion, null where no chain leads to one.
    """
    results = month_results(spark, root, month, ["constructor_id", "driver_id"])
    links = stored_once(teammate_comparisons(results).select("driver_id", "other"), "team-mates")
    champions = season_champions(spark, root, month).select("driver_id").distinct()
    return results.select("driver_id").distinct().join(shortest_chains(links, champions), "driver_id", "left")
