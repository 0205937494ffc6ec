"""A driver dimension with validity periods, and the results of all months tied to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock import DEFAULT_RUN_MONTH
from paddock.operators.numbering import dense_number
from paddock.operators.storage import mark_published, new_version, read_published, scratch_path, stored_once, write_version_table
from paddock.plans.extract import ingest_api_pages
from paddock.schema import FLAT_NAMES
from paddock.sources.tables import snapshot_rows

#: Results for one task.
TASK_ROWS = 150_000
ATTRIBUTES = ["given_name", "family_name", "date_of_birth", "driver_nationality", "permanent_number", "code"]
LATEST_ENTRY = ["season", "round", "series", "position"]


def driver_versions(results: DataFrame) -> DataFrame:
    """The version of each driver in each month they appear in.

    A driver's attributes in a month are those of their latest entry there. A version begins whenever
    they differ from the month before in which the driver appeared; missing values equal each other, and
    attributes that return later make a new version. Returns driver_id, month, valid_from, valid_to (when the next
    version begins) and the attributes.
    """
    monthly = results.groupBy("driver_id", "month").agg(F.max_by(F.struct(*ATTRIBUTES), F.struct(*LATEST_ENTRY)).alias("now"))
    months = Window.partitionBy("driver_id").orderBy("month")
    begins = F.lag("month").over(months).isNull() | ~F.col("now").eqNullSafe(F.lag("now").over(months))
    marked = monthly.withColumn("begins", F.when(begins, F.col("month")))
    following = months.rowsBetween(1, Window.unboundedFollowing)
    return marked.select(
        "driver_id", "month",
        F.last("begins", ignorenulls=True).over(months.rowsBetween(Window.unboundedPreceding, 0)).alias("valid_from"),
        F.first("begins", ignorenulls=True).over(following).alias("valid_to"), "now.*",
    )


def publish_versions(results: DataFrame, target: str) -> None:
    """Store ``dim_driver_version`` and ``fact_entry``, all results with the key of the version valid in their month.

    Repeated lines of a month count once. A month's results find their version by equal driver and month,
    so no range has to be searched. Whole rows are dealt out by these two once, which serves both to find
    repeated lines and to join the keys; the versions need few columns and are taken from the rows as they come.
    """
    spark, version = results.sparkSession, new_version()
    monthly = stored_once(driver_versions(results), "driver-months")
    columns = ["driver_id", "valid_from", "valid_to", *ATTRIBUTES]
    keyed = dense_number(monthly.where("month = valid_from").select(*columns), [F.asc("driver_id"), F.asc("valid_from")], "version_key")
    path = write_version_table(keyed.select("version_key", *columns), target, version, "dim_driver_version")
    keys = monthly.join(spark.read.parquet(path).select("version_key", "driver_id", "valid_from"), ["driver_id", "valid_from"]).select("driver_id", "month", "version_key")
    tasks = max(spark.sparkContext.defaultParallelism, -(-results.count() // TASK_ROWS))
    facts = results.repartition(tasks, "driver_id", "month").distinct().join(keys, ["driver_id", "month"]).drop(*ATTRIBUTES)
    write_version_table(facts, target, version, "fact_entry")
    mark_published(spark, target, version, "driver versions")


def dim_driver_versions(spark: SparkSession, root: str, run_month: str = DEFAULT_RUN_MONTH, target: str | None = None) -> DataFrame:
    """Each driver as known over time, with the number of results that refer to each version.

    Takes all stored snapshot months and the pages of ``run_month``. Without ``target`` a fresh
    folder under the checkpoint root is used.
    """
    target = target or scratch_path(spark, "driver-versions")
    extracted = ingest_api_pages(spark, root, run_month).withColumn("month", F.lit(run_month))
    earlier = snapshot_rows(spark, root).where(F.col("snapshot_month") != run_month).withColumnRenamed("snapshot_month", "month")
    publish_versions(extracted.unionByName(earlier.select(*FLAT_NAMES, "month")), target)
    entries = read_published(spark, target, "fact_entry").groupBy("version_key").agg(F.count("*").alias("entries"))
    return read_published(spark, target, "dim_driver_version").join(entries, "version_key").drop("version_key")
