"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from paddock.operators.storage import scratch_path

#: Has Spark drop what a query shuffled as soon as it ends, instead of when the driver next collects garbage.
DROP_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders written since the innermost ``leaves_result`` began, each with its name in the catalog if it has one.
_written: ContextVar[list[tuple[str, str | None]] | None] = ContextVar("written", default=None)


def staged(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` once to a fresh folder that all executors share, and read it back.

    With ``by`` it is stored in buckets of that column, so that joins on it don't
    shuffle the table again. Only the catalog knows buckets, so the table has an
    entry there until the function that ``leaves_result`` wraps has ended.
    """
    spark = df.sparkSession
    path, table = scratch_path(spark, name), None
    before = spark.conf.get(DROP_SHUFFLED, "false")
    spark.conf.set(DROP_SHUFFLED, "true")
    try:
        if by:
            table = path.rsplit("/", 1)[1].replace("-", "_")
            parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
            df.repartition(parts, by).write.format("parquet").bucketBy(parts, by).option("path", path).saveAsTable(table)
        else:
            df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLED, before)
    if (written := _written.get()) is not None:
        written.append((path, table))
    return spark.table(table) if table else spark.read.schema(df.schema).parquet(path)


def leaves_result(f: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store the table that ``f`` returns, and remove those that ``staged`` wrote on the way to it."""

    @wraps(f)
    def run(*args, **kwargs) -> DataFrame:
        before = _written.set(written := [])
        try:
            found = f(*args, **kwargs)
        finally:
            _written.reset(before)
        result = staged(found, f.__name__.strip("_"))
        for path, table in written:
            _remove(result.sparkSession, path, table)
        return result

    return run


def _remove(spark: SparkSession, path: str, table: str | None) -> None:
    if table:
        spark.sql(f"drop table {table}")
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
