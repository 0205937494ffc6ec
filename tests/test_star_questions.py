"""Questions asked of the published star give the same answers as over flat rows."""

from __future__ import annotations

import pytest

from comparing import assert_same
from paddock.functions.columns import is_classified, lap_time_ms, repair_latin1_garbling
from paddock.plans import analyses, refresh, star_questions
from paddock.sources.snapshots import read_csv, write_csv, write_month

ORDERED = ["driver_wins", "driver_poles", "races_per_venue", "constructor_podiums",
           "drivers_by_nationality", "constructors_by_nationality", "constructor_directory"]
OTHERS = ["points_progression", "season_points", "season_points_by_date_substring"]


@pytest.fixture(scope="module")
def star(spark, odd, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("star"))
    refresh.refresh_warehouse(spark, odd, target=target)
    return star_questions.published_star(spark, target)


@pytest.mark.parametrize("question", ORDERED + OTHERS)
def test_star_answer_equals_flat_answer(spark, odd, star, question):
    flat = getattr(analyses, question)(spark, odd).toPandas()
    assert_same(getattr(star_questions, question)(star), flat, ordered=question in ORDERED)


def test_final_line_breaks_are_part_of_a_text(spark):
    row = spark.createDataFrame([("12\n", "1:02.003\n", "Ã© ")], "a string, b string, c string")
    got = row.select(is_classified("a"), lap_time_ms("b"), repair_latin1_garbling(row.c)).first()
    assert tuple(got) == (False, None, "Ã© ")


def test_csv_keeps_outer_spaces(spark, tmp_path):
    write_csv(spark.createDataFrame([("  Stone ",)], "name string"), str(tmp_path / "csv"))
    assert read_csv(spark, str(tmp_path / "csv"), "name string").first().name == "  Stone "


def test_an_empty_month_is_an_error_and_keeps_the_old_one(spark, odd, tmp_path):
    rows = analyses.month_results(spark, odd, analyses.DEFAULT_MONTH)
    write_month(rows, str(tmp_path / "store"), "2026-12")
    with pytest.raises(ValueError):
        write_month(rows.where("false"), str(tmp_path / "store"), "2026-12")
    assert spark.read.parquet(str(tmp_path / "store")).count() == rows.count()


def test_questions_in_sql_over_views_and_saved_tables(spark, odd, tmp_path):
    refresh.refresh_warehouse(spark, odd, target=str(tmp_path / "star"))
    star = star_questions.published_star(spark, str(tmp_path / "star"))
    expected = {tuple(r) for r in star_questions.driver_wins(star).collect()}
    star_questions.register_star_views(star, "view_")
    names = star_questions.save_star_tables({f"saved_{name}": rows for name, rows in star.items()}, str(tmp_path / "saved"))
    try:
        for prefix in ("view_", "saved_"):
            rows = spark.sql(f"""
                SELECT driver_name, count(*) FROM {prefix}fact_result JOIN {prefix}dim_driver USING (driver_key)
                WHERE position = 1 GROUP BY driver_name""")
            assert {tuple(r) for r in rows.collect()} == expected
    finally:
        for name in names:
            spark.sql(f"DROP TABLE {name}")
        for name in star:
            spark.catalog.dropTempView(f"view_{name}")
