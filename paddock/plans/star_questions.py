"""The standing questions asked of a published star.

``published_star`` opens one version of the six tables. Each question joins the
fact to the dimensions it needs and returns the same answer as the function of
the same name in ``paddock.plans.analyses`` over the month the star was built from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import count_where, is_podium, is_pole, is_win
from paddock.operators.storage import published_version
from paddock.plans.star import STAR_TABLES

Star = dict[str, DataFrame]


def published_star(spark: SparkSession, target: str) -> Star:
    """All tables of the newest version; the version is looked up once, so keys always match."""
    version = published_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"nothing published under {target}")
    return {table: spark.read.parquet(f"{target}/{version}/{table}") for table in STAR_TABLES}


def register_star_views(star: Star, prefix: str = "") -> list[str]:
    """Name the tables as temporary views, for questions in SQL."""
    for table, rows in star.items():
        rows.createOrReplaceTempView(prefix + table)
    return [prefix + table for table in star]


def save_star_tables(star: Star, location: str, database: str | None = None) -> list[str]:
    """Replace catalog tables, stored under ``location/<table>``, with those of the star."""
    names = [f"{database}.{table}" if database else table for table in star]
    for name, (table, rows) in zip(names, star.items()):
        rows.write.mode("overwrite").option("path", f"{location}/{table}").saveAsTable(name)
    return names


def _entries(star: Star, *dimensions: str) -> DataFrame:
    """The fact with the attributes of some dimensions; ``date`` adds the season as ``year``."""
    rows = star["fact_result"].drop("insert_date")
    for name in dimensions:
        attributes = star[f"dim_{name}"].drop("insert_date")
        if name == "date":
            attributes = attributes.select("date_key", "year").distinct()
        rows = rows.join(attributes, f"{name}_key")
    return rows


def _ranked(groups: DataFrame, measure: str) -> DataFrame:
    """Largest measure first, then by the other columns."""
    return groups.orderBy(F.desc(measure), *(F.asc_nulls_first(c) for c in groups.columns if c != measure))


def _per_driver(star: Star, which: Column, measure: str) -> DataFrame:
    met = star["fact_result"].where(which).select("driver_key")
    names = star["dim_driver"].select("driver_key", "driver_name")
    return _ranked(met.join(names, "driver_key").groupBy("driver_name").agg(F.count("*").alias(measure)), measure)


def driver_wins(star: Star) -> DataFrame:
    return _per_driver(star, is_win(), "races_won")


def driver_poles(star: Star) -> DataFrame:
    return _per_driver(star, is_pole(), "poles")


def races_per_venue(star: Star) -> DataFrame:
    venue = ["latitude", "longitude", "country", "locality"]
    held = star["fact_result"].select("race_key", "date_key").distinct().join(star["dim_race"], "race_key")
    return _ranked(held.groupBy(*venue).agg(F.count("*").alias("races_held")), "races_held")


def constructor_podiums(star: Star, constructor_ids: Sequence[str] = ("vulcan",), first_year: int = 2000, last_year: int = 2022) -> DataFrame:
    chosen = F.col("constructor_id").isin(list(constructor_ids)) & F.col("year").between(first_year, last_year)
    seasons = _entries(star, "constructor", "date").where(chosen).groupBy("constructor_name", "year")
    return seasons.agg(count_where(is_podium()).alias("podiums")).orderBy("year", F.asc_nulls_first("constructor_name"))


def points_progression(star: Star, driver_names: Sequence[str] | None = None, season: int = 2021) -> DataFrame:
    wanted = F.col("driver_name").isNotNull() if driver_names is None else F.col("driver_name").isin(list(driver_names))
    so_far = Window.partitionBy("driver_name").orderBy("round", "series", "position").rowsBetween(Window.unboundedPreceding, 0)
    raced = _entries(star, "driver", "date").where((F.col("year") == season) & wanted)
    return raced.select("driver_name", "series", "round", "position", F.sum("points").over(so_far).alias("cpoints"))


def _points(entries: DataFrame) -> DataFrame:
    return entries.groupBy("driver_name").agg(F.sum("points").alias("total_points")).select("total_points", "driver_name")


def season_points(star: Star, season: int = 2021) -> DataFrame:
    return _points(_entries(star, "driver", "date").where(F.col("year") == season))


def season_points_by_date_substring(star: Star, text: str = "2021") -> DataFrame:
    return _points(_entries(star, "driver").where(F.col("date_key").contains(text)))


def _names_by_nationality(people: DataFrame, nationality: str, name: str) -> DataFrame:
    return _ranked(people.select(nationality, name).distinct().groupBy(nationality).agg(F.count("*").alias("total")), "total")


def drivers_by_nationality(star: Star) -> DataFrame:
    return _names_by_nationality(star["dim_driver"], "driver_nationality", "driver_name")


def constructors_by_nationality(star: Star) -> DataFrame:
    return _names_by_nationality(star["dim_constructor"], "constructor_nationality", "constructor_name")


def constructor_directory(star: Star) -> DataFrame:
    pairs = star["dim_constructor"].select("constructor_nationality", "constructor_id").distinct()
    return pairs.orderBy(*(F.asc_nulls_first(c) for c in pairs.columns))
