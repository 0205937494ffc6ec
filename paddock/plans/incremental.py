"""Loading another month into the published star, without rebuilding it.

Keys that were handed out stay: attributes the star already knows keep their key, and
an entry keeps its own even when its result was corrected. Only new attributes and new
entries get the next keys, and only new and corrected entries carry the new load date.
The outcome is published as a new version, so a failed load changes nothing; loading a
month again finds no difference and publishes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import date_key, driver_name
from paddock.operators.lookup import lookup_key
from paddock.operators.numbering import dense_number, dense_number_by_levels
from paddock.operators.storage import (
    mark_published,
    new_version,
    published_version,
    read_published,
    scratch_path,
    stored_once,
    write_version_table,
)
from paddock.plans import star
from paddock.plans.refresh import DimensionKeyError, refresh_warehouse
from paddock.schema import ENTRY_KEY
from paddock.sources.tables import month_results, require_rows, snapshot_rows

DEFAULT_RUN_DATE = "2026-12-01"
DEFAULT_PREVIOUS_RUN_DATE = "2026-11-01"

DATE_ATTRS = ["date_key", "race_date", "year"]
ORDERS = {**star.LOOKUPS, "race_key": star.RACE_ORDER}
VALUES = [*star.KEYS, "date_key", *(c for c in star.FACT_MEASURES if c not in ENTRY_KEY)]


def labels_of_run(run_date: str | dt.date) -> tuple[str, str]:
    """Snapshot month and load date of the monthly run on ``run_date``."""
    day = dt.date.fromisoformat(str(run_date))
    return f"{day:%Y-%m}", day.isoformat()


def _unknown(rows: DataFrame, stored: DataFrame, attributes: list[str]) -> DataFrame:
    """Distinct attributes of ``rows`` that no stored row has; missing values match each other."""
    known = stored.select(*(F.col(a).alias(f"_{a}") for a in attributes))
    same = F.lit(True)
    for a in attributes:
        same &= F.col(a).eqNullSafe(F.col(f"_{a}"))
    return rows.select(*attributes).distinct().join(known, same, "left_anti")


def new_dimension_rows(results: DataFrame, stored: dict[str, DataFrame], load_date: str) -> dict[str, DataFrame]:
    """Rows that the five stored dimensions lack, with the next free keys."""
    rows = results.withColumn("driver_name", driver_name()).withColumn("date_key", date_key("race_date")).withColumn("year", F.col("season"))
    stamp = F.lit(load_date).cast("date").alias("insert_date")
    found = {"dim_date": stored_once(_unknown(rows, stored["dim_date"], DATE_ATTRS).select(*DATE_ATTRS, stamp), "new-dates")}
    for key, attributes in star.LOOKUPS.items():
        name = f"dim_{key.removesuffix('_key')}"
        highest = stored[name].agg(F.max(key)).first()[0] or 0
        keyed = dense_number(_unknown(rows, stored[name], attributes), [F.asc_nulls_first(a) for a in ORDERS[key]], key)
        found[name] = keyed.select((F.col(key) + highest).alias(key), *attributes, stamp)
    return found


def changed_facts(results: DataFrame, fact: DataFrame, dims: dict[str, DataFrame], load_date: str) -> DataFrame:
    """Fact rows of entries that are new or differ from the stored ones, the latter under their old key."""
    rows = results.withColumn("driver_name", driver_name()).withColumn("date_key", date_key("race_date"))
    for key, attributes in star.LOOKUPS.items():
        rows = lookup_key(rows, dims[f"dim_{key.removesuffix('_key')}"], attributes, key)
    # The fact has no season of its own; its date does.
    seasons = dims["dim_date"].select("date_key", F.col("year").alias("season"))
    before = fact.join(seasons, "date_key").select(*ENTRY_KEY, "result_key", F.struct(*VALUES).alias("_before"))
    differing = stored_once(
        rows.select(*ENTRY_KEY, *VALUES).join(before, ENTRY_KEY, "left").where(~F.struct(*VALUES).eqNullSafe(F.col("_before"))).drop("_before"),
        "changed-entries",
    )
    highest = fact.agg(F.max("result_key")).first()[0] or 0
    added = differing.where("result_key is null").drop("result_key")
    added = dense_number_by_levels(added, ["season", "round"], ["series"], ["position"], "result_key")
    added = added.withColumn("result_key", F.col("result_key") + highest)
    replaced = differing.where("result_key is not null")
    return replaced.unionByName(added).withColumn("insert_date", F.lit(load_date).cast("date")).select(*fact.columns)


def load_into_star(spark: SparkSession, results: DataFrame, target: str, load_date: str) -> bool:
    """Load deduplicated result rows into the star published under ``target``; False if it had them all.

    A race date in two seasons is an error, raised before anything is written.
    """
    results = stored_once(results, "results")
    stored = {name: read_published(spark, target, name) for name in star.STAR_TABLES}
    new = new_dimension_rows(results, stored, load_date)
    dims = {name: stored[name].unionByName(rows) for name, rows in new.items()}
    violations = [tuple(r) for r in star.key_violations({"dim_date": dims["dim_date"]}).limit(5).collect()]
    if violations:
        raise DimensionKeyError(f"duplicate dimension keys, e.g. {violations}; nothing published")
    changed = stored_once(changed_facts(results, stored["fact_result"], dims, load_date), "changed-facts")
    if changed.isEmpty() and all(rows.isEmpty() for rows in new.values()):
        return False

    version = new_version()
    kept = stored["fact_result"].join(changed.select("result_key"), "result_key", "left_anti")
    for name, rows in {**dims, "fact_result": kept.unionByName(changed)}.items():
        write_version_table(rows, target, version, name)
    mark_published(spark, target, version, f"load_date={load_date}")
    return True


def load_run(spark: SparkSession, root: str, target: str, run_date: str) -> bool:
    """Load the snapshot month of a monthly run; a month without rows is an error."""
    month, load_date = labels_of_run(run_date)
    require_rows(snapshot_rows(spark, root, month, ["series"]), f"snapshot month {month}")
    return load_into_star(spark, month_results(spark, root, month, star.FACT_SOURCE), target, load_date)


def incremental_star_load(
    spark: SparkSession,
    root: str,
    run_date: str = DEFAULT_RUN_DATE,
    previous_run_date: str = DEFAULT_PREVIOUS_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Load a run's month into the published star and return the fact.

    Where nothing is published under ``target`` yet, the star is first built for the
    previous run. Without ``target`` a fresh folder under the checkpoint root is used.
    """
    target = target or scratch_path(spark, "star")
    if published_version(spark, target) is None:
        month, load_date = labels_of_run(previous_run_date)
        refresh_warehouse(spark, root, month, load_date, target)
    load_run(spark, root, target, run_date)
    return read_published(spark, target, "fact_result")


def _dimension_sql(key: str) -> str:
    """Keys of the earlier month's attributes, and the next ones for attributes only the later month has."""
    name, columns = key.removesuffix("_key"), ", ".join(star.LOOKUPS[key])
    number = f"row_number() OVER (ORDER BY {', '.join(f'{c} NULLS FIRST' for c in ORDERS[key])})"
    return f"""
{name}_old AS (SELECT {number} AS {key}, {columns} FROM (SELECT DISTINCT {columns} FROM a) t),
{name}_dim AS (SELECT * FROM {name}_old UNION ALL
  SELECT (SELECT count(*) FROM {name}_old) + {number} AS {key}, {columns}
  FROM (SELECT {columns} FROM b EXCEPT SELECT {columns} FROM {name}_old) t)"""


def _fact_sql(rows: str) -> str:
    joins = "\n".join(
        f"JOIN {(name := key.removesuffix('_key'))}_dim ON " + " AND ".join(f"{name}_dim.{c} IS NOT DISTINCT FROM r.{c}" for c in attributes)
        for key, attributes in star.LOOKUPS.items()
    )
    measures = ", ".join(f"r.{c}" for c in [*ENTRY_KEY, *(c for c in star.FACT_MEASURES if c not in ENTRY_KEY)])
    return f"(SELECT {', '.join(star.KEYS)}, strftime(r.race_date, '%Y%m%d') AS date_key, {measures} FROM {rows} r {joins})"


INCREMENTAL_STAR_LOAD_SQL = f"""
WITH a AS (SELECT DISTINCT *, given_name || ' ' || family_name AS driver_name FROM result_snapshots WHERE snapshot_month = '2026-11'),
b AS (SELECT DISTINCT *, given_name || ' ' || family_name AS driver_name FROM result_snapshots WHERE snapshot_month = '2026-12'),
{",".join(_dimension_sql(key) for key in star.LOOKUPS)},
old AS (SELECT row_number() OVER (ORDER BY season, round, series, position) AS result_key, * FROM {_fact_sql("a")} t),
now AS (SELECT * FROM {_fact_sql("b")} t),
added AS (SELECT now.* FROM now ANTI JOIN old USING (series, season, round, position)),
replaced AS (SELECT old.result_key, now.* FROM now JOIN old USING (series, season, round, position)
             WHERE {" OR ".join(f"now.{c} IS DISTINCT FROM old.{c}" for c in VALUES)}),
fact AS (
  SELECT *, DATE '2026-11-01' AS insert_date FROM old WHERE result_key NOT IN (SELECT result_key FROM replaced)
  UNION ALL BY NAME SELECT *, DATE '2026-12-01' AS insert_date FROM replaced
  UNION ALL BY NAME SELECT (SELECT count(*) FROM old) + row_number() OVER (ORDER BY season, round, series, position) AS result_key,
                           *, DATE '2026-12-01' AS insert_date FROM added)
SELECT result_key, {", ".join(star.KEYS)}, date_key, {", ".join(star.FACT_MEASURES)}, insert_date FROM fact
"""
