"""Delivery of published tables to an external SQL database over JDBC."""

from __future__ import annotations

from pyspark.sql import SparkSession

from paddock.operators.storage import read_published
from paddock.plans.star import STAR_TABLES


def write_star_jdbc(
    spark: SparkSession,
    target: str,
    url: str,
    properties: dict[str, str],
    table_prefix: str = "",
    num_partitions: int = 8,
) -> list[str]:
    """Copy the currently published star under ``target`` into a database,
    replacing earlier copies table by table (dimensions first, fact last).

    ``num_partitions`` bounds the number of concurrent connections the write
    opens; each task inserts in batches. Returns the database table names.
    """
    written = []
    for name in STAR_TABLES:
        table = f"{table_prefix}{name}"
        (
            read_published(spark, target, name)
            .coalesce(num_partitions)
            .write.mode("overwrite")
            .option("truncate", "true")
            .option("batchsize", "10000")
            .jdbc(url, table, properties=properties)
        )
        written.append(table)
    return written
