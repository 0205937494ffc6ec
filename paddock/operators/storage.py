"""Where jobs keep intermediate state, and how they publish tables atomically.

Intermediate state goes under the shared checkpoint folder the session names
in ``spark.checkpoint.dir``, so it survives the loss of any executor. A local
session without that setting gets a private temporary folder; a cluster
session without it is refused, because a machine-local folder would not be
visible to the other machines.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from its configuration."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/paddock/{name}-{uuid.uuid4().hex}"


def file_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder on any filesystem, or None if there is none."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(place) if files.exists(place) else None


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh scratch folder and read it back.

    Used where later steps must all see one evaluation of a plan, because it is
    costly or could differ between evaluations (for example a sampled range
    partitioning): after the loss of an executor the stored files are read
    again instead of computing a different answer. Spark also knows the stored
    size, which decides how it joins the table.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


MARKERS = "_published"


def write_version_table(df: DataFrame, target: str, version: str, name: str) -> str:
    """Write one table of a not yet published version; returns its folder."""
    path = f"{target}/{version}/{name}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return path


def new_version() -> str:
    """A new version name: creation time, then a random suffix."""
    return f"v{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:12]}"


def mark_published(spark: SparkSession, target: str, version: str, label: str) -> None:
    """Append the marker that makes ``version`` the one readers follow.

    The marker is a single small file written after every table of the
    version, so publishing is one append that either lands or does not.
    """
    marker = spark.createDataFrame(
        [(version, label, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "version string, label string, published_at timestamp_ntz",
    )
    marker.coalesce(1).write.mode("append").parquet(f"{target}/{MARKERS}")


def published_version(spark: SparkSession, target: str) -> str | None:
    """The newest published version under ``target``, or None before the first."""
    try:
        markers = spark.read.parquet(f"{target}/{MARKERS}")
    except Exception as exc:  # no marker folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    row = markers.orderBy(F.desc("published_at"), F.desc("version")).select("version").first()
    return None if row is None else row[0]


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One table of the newest published version under ``target``."""
    version = published_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"nothing published under {target}")
    return spark.read.parquet(f"{target}/{version}/{name}")
