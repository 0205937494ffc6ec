"""Qualifying, lap times, title deciders and report tables: against DuckDB, and
against answers worked out by hand on small made-up races."""

from __future__ import annotations

import pytest

from paddock.operators.storage import read_published
from paddock.plans import coverage, reports, standings, timing

CASES = [
    (timing.qualifying_poles, timing.QUALIFYING_POLES_SQL),
    (timing.race_pace, timing.RACE_PACE_SQL),
    (timing.race_lead_history, timing.RACE_LEAD_HISTORY_SQL),
    (standings.title_deciders, standings.TITLE_DECIDERS_SQL),
    (reports.publish_report_tables, reports.PUBLISH_REPORT_TABLES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, compare, request, folder, fn, sql):
    root = request.getfixturevalue(folder)
    compare(fn(spark, root), root, sql)


def test_lead_changes_and_missing_laps(spark, tmp_path):
    # Made-up laps: ada leads, bo passes on lap 2, bo's lap 3 is missing, nobody completes lap 4.
    laps = {"ada": {1: 90, 2: 95, 3: 91, 5: 90}, "bo": {1: 91, 2: 90, 4: 90}, "cy": {0: 1, 1: 99}}
    rows = [("s", 2021, 1, who, lap, ms) for who, times in laps.items() for lap, ms in times.items()]
    df = spark.createDataFrame(rows * 2, "series string, season int, round int, driver_id string, lap int, millis long")
    df.write.parquet(f"{tmp_path}/lap_times.parquet")
    got = timing.race_lead_history(spark, str(tmp_path)).orderBy("spell").collect()
    assert [(r.spell, r.driver_id, r.first_lap, r.last_lap) for r in got] == [(1, "ada", 1, 1), (2, "bo", 2, 2), (3, "ada", 3, 3)]


def test_tasks_take_a_bounded_number_of_laps(spark, odd, monkeypatch):
    source = spark.read.parquet(f"{odd}/lap_times.parquet")
    monkeypatch.setattr(timing, "TASK_ROWS", source.count() // 40)
    laps = timing.race_laps(spark, odd)
    assert laps.rdd.getNumPartitions() >= 40
    assert sorted(map(tuple, laps.collect())) == sorted(map(tuple, source.select(*laps.columns).distinct().collect()))


def test_pace_does_not_depend_on_the_number_of_tasks(spark, compare, odd, monkeypatch):
    monkeypatch.setattr(timing, "TASK_ROWS", 1000)
    compare(timing.race_pace(spark, odd), odd, timing.RACE_PACE_SQL)


def test_coverage_does_not_depend_on_the_number_of_tasks(spark, compare, odd, monkeypatch):
    monkeypatch.setattr(timing, "TASK_ROWS", 1000)
    compare(coverage.race_feed_coverage(spark, odd), odd, coverage.RACE_FEED_COVERAGE_SQL)


def test_title_is_decided_when_the_gap_exceeds_what_is_left(spark, tmp_path):
    # Made-up seasons: ada is safe after round 2 of 3; in 2022 two drivers end level.
    points = {(2021, 1): {"ada": 25, "bo": 10}, (2021, 2): {"ada": 25}, (2021, 3): {"bo": 25, "cy": 18},
              (2022, 1): {"ada": 25, "bo": 18}, (2022, 2): {"ada": 18, "bo": 25}}
    rows = [("2026-12", "s", season, rnd, i + 1, who, float(n))
            for (season, rnd), scored in points.items() for i, (who, n) in enumerate(scored.items())]
    names = "snapshot_month string, series string, season int, round int, position int, driver_id string, points double"
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_path}/result_snapshots.parquet")
    got = {r.season: (r.driver_id, r.decided_round, r.rounds_left) for r in standings.title_deciders(spark, str(tmp_path)).collect()}
    assert got == {2021: ("ada", 2, 1), 2022: (None, None, None)}


def test_reports_stay_when_the_star_cannot_be_published(spark, odd, tmp_path):
    folders = {"target": str(tmp_path / "star"), "reports": str(tmp_path / "reports")}
    reports.publish_report_tables(spark, odd, **folders)
    before = read_published(spark, folders["reports"], "driver_wins").collect()
    with pytest.raises(ValueError):
        reports.publish_report_tables(spark, odd, month="1999-01", **folders)
    assert before and read_published(spark, folders["reports"], "driver_wins").collect() == before
