"""Report tables: the standing analyses, answered from the star and stored for dashboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import DEFAULT_LOAD_DATE, DEFAULT_MONTH
from paddock.operators.storage import mark_published, new_version, scratch_path, write_version_table
from paddock.plans import analyses, star_questions
from paddock.plans.refresh import refresh_warehouse

#: Each report table with its question and the measure that its total sums up.
REPORTS = {
    "driver_wins": (star_questions.driver_wins, "races_won"),
    "driver_poles": (star_questions.driver_poles, "poles"),
    "races_per_venue": (star_questions.races_per_venue, "races_held"),
    "constructor_podiums": (star_questions.constructor_podiums, "podiums"),
    "points_progression": (star_questions.points_progression, "cpoints"),
    "season_points": (star_questions.season_points, "total_points"),
    "drivers_by_nationality": (star_questions.drivers_by_nationality, "total"),
    "constructors_by_nationality": (star_questions.constructors_by_nationality, "total"),
    "constructor_directory": (star_questions.constructor_directory, None),
}


def publish_report_tables(
    spark: SparkSession,
    root: str,
    month: str = DEFAULT_MONTH,
    load_date: str = DEFAULT_LOAD_DATE,
    target: str | None = None,
    reports: str | None = None,
) -> DataFrame:
    """Publish the star of ``month`` under ``target`` and all report tables under ``reports``.

    The tables are answered from one version of the star and published together:
    readers (``operators.storage.read_published``) see the earlier ones until the
    last is written, and keep them if any step fails. Returns each table's number
    of rows and the total of its measure. Without folders, fresh ones under the
    checkpoint root are used.
    """
    target = target or scratch_path(spark, "star")
    reports = reports or scratch_path(spark, "reports")
    refresh_warehouse(spark, root, month, load_date, target)
    star = star_questions.published_star(spark, target)
    version = new_version()
    sizes = []
    for name, (question, measure) in REPORTS.items():
        stored = spark.read.parquet(write_version_table(question(star), reports, version, name))
        total = F.coalesce(F.sum(measure), F.lit(0)) if measure else F.lit(None)
        sizes.append(
            stored.agg(F.count("*").alias("row_count"), total.cast("double").alias("total")).select(
                F.lit(name).alias("table_name"), "row_count", "total"
            )
        )
    mark_published(spark, reports, version, f"month={month}")
    return reduce(DataFrame.unionByName, sizes)


PUBLISH_REPORT_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, "
    f"CAST({f'coalesce(sum({measure}), 0)' if measure else 'NULL'} AS DOUBLE) AS total "
    f"FROM ({getattr(analyses, f'{name.upper()}_SQL')})"
    for name, (_, measure) in REPORTS.items()
)
