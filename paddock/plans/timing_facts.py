"""Qualifying and laps as further facts of the star.

Each row takes the keys of its driver's entry in the race from the published star, so both
facts can be asked by driver, team, race and date like the results. Rows without such an
entry are kept apart, with everything the source said.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import DEFAULT_LOAD_DATE, DEFAULT_MONTH
from paddock.operators.storage import mark_published, new_version, published_version, read_published, scratch_path, stored_once, write_version_table
from paddock.plans.refresh import refresh_warehouse
from paddock.plans.timing import once_by_race
from paddock.schema import RACE_KEY
from paddock.sources.tables import LAP_TIMES, QUALIFYING_RESULTS, read_table

ENTRY_KEYS = ["result_key", "constructor_key", "driver_key", "race_key", "date_key"]
QUALIFYING_COLUMNS = ["position", "q1_millis", "q2_millis", "q3_millis"]
LAP_COLUMNS = ["lap", "millis"]


def driver_entries(spark: SparkSession, target: str) -> DataFrame:
    """Keys of each driver's entry in each race of the published star; of several, the best placed."""
    fact, drivers, dates = (read_published(spark, target, name) for name in ("fact_result", "dim_driver", "dim_date"))
    entries = fact.join(drivers.select("driver_key", "driver_id"), "driver_key").join(dates.select("date_key", F.col("year").alias("season")), "date_key")
    best = entries.groupBy(*RACE_KEY, "driver_id").agg(F.min_by(F.struct(*ENTRY_KEYS), F.struct("position", "result_key")).alias("keys"))
    return best.select(*RACE_KEY, "driver_id", "keys.*")


def load_fact(rows: DataFrame, entries: DataFrame, columns: list[str], times: list[str], folder: tuple[str, str], name: str) -> DataFrame:
    """Write ``fact_<name>`` and ``quarantine_<name>`` into a version; returns one row that sums them up."""
    matched = stored_once(once_by_race(rows).join(entries, [*RACE_KEY, "driver_id"], "left"), f"matched-{name}")
    write_version_table(matched.where("result_key is null").select(*rows.columns), *folder, f"quarantine_{name}")
    fact = matched.where("result_key is not null").select(*ENTRY_KEYS, *columns)
    stored = rows.sparkSession.read.schema(fact.schema).parquet(write_version_table(fact, *folder, f"fact_{name}"))
    total = reduce(lambda a, b: a + b, [F.coalesce(F.sum(c), F.lit(0)) for c in times])
    loaded = stored.agg(F.count("*").alias("row_count"), F.count_distinct("driver_key").alias("drivers"), total.cast("long").alias("total_millis"))
    left = matched.agg(F.count_if(F.col("result_key").isNull()).alias("quarantined"))
    return loaded.join(left).select(F.lit(f"fact_{name}").alias("table_name"), "row_count", "quarantined", "drivers", "total_millis")


def load_qualifying_and_laps(
    spark: SparkSession,
    root: str,
    month: str = DEFAULT_MONTH,
    load_date: str = DEFAULT_LOAD_DATE,
    target: str | None = None,
    facts: str | None = None,
) -> DataFrame:
    """Publish ``fact_qualifying`` and ``fact_lap`` under ``facts``, with keys of the star under ``target``.

    Where no star is published yet, it is built for ``month``. Both facts and their quarantines are
    published together. Returns one row per fact: the rows loaded and set aside, the drivers, and
    the sum of all times. Without folders, fresh ones under the checkpoint root are used.
    """
    target, facts = target or scratch_path(spark, "star"), facts or scratch_path(spark, "timing-facts")
    if published_version(spark, target) is None:
        refresh_warehouse(spark, root, month, load_date, target)
    entries = stored_once(driver_entries(spark, target), "driver-entries")
    folder = facts, new_version()
    qualifying = load_fact(read_table(spark, root, QUALIFYING_RESULTS), entries, QUALIFYING_COLUMNS, QUALIFYING_COLUMNS[1:], folder, "qualifying")
    laps = load_fact(read_table(spark, root, LAP_TIMES), entries, LAP_COLUMNS, LAP_COLUMNS[1:], folder, "lap")
    mark_published(spark, *folder, f"star={published_version(spark, target)}")
    return qualifying.unionByName(laps)


LOAD_QUALIFYING_AND_LAPS_SQL = """
WITH r AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12'),
d AS (SELECT DISTINCT driver_id, driver_number, permanent_number, code, given_name || ' ' || family_name AS driver_name,
             date_of_birth, driver_nationality, series, season, round, position FROM r),
e AS (SELECT series, season, round, driver_id,
             arg_min((driver_id, driver_number, permanent_number, code, driver_name, date_of_birth, driver_nationality), position) AS driver
      FROM d GROUP BY ALL),
q AS (SELECT DISTINCT * FROM qualifying_results),
l AS (SELECT DISTINCT * FROM lap_times)
SELECT 'fact_qualifying' AS table_name, count(driver) AS row_count, count(*) - count(driver) AS quarantined,
       count(DISTINCT driver) AS drivers,
       CAST(coalesce(sum(coalesce(q1_millis, 0) + coalesce(q2_millis, 0) + coalesce(q3_millis, 0)) FILTER (WHERE driver IS NOT NULL), 0) AS BIGINT) AS total_millis
FROM q LEFT JOIN e USING (series, season, round, driver_id)
UNION ALL
SELECT 'fact_lap', count(driver), count(*) - count(driver), count(DISTINCT driver),
       CAST(coalesce(sum(millis) FILTER (WHERE driver IS NOT NULL), 0) AS BIGINT)
FROM l LEFT JOIN e USING (series, season, round, driver_id)
"""
