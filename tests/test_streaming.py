"""Streaming jobs: final results against DuckDB, restarts, and late retries."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from paddock.streaming import health, pages


def test_stream_standings_matches_sql(spark, compare, odd, tmp_path):
    out = pages.stream_running_standings(
        spark, odd, sink=str(tmp_path / "sink"), checkpoint=str(tmp_path / "ck")
    )
    compare(out, odd, pages.STREAM_RUNNING_STANDINGS_SQL)


def test_health_windows_match_sql(spark, compare, odd, tmp_path):
    out = health.fetch_health_windows(
        spark, odd, sink=str(tmp_path / "sink"), checkpoint=str(tmp_path / "ck")
    )
    compare(out, odd, health.FETCH_HEALTH_WINDOWS_SQL)


def _body(points: str | None) -> str:
    """A page with one result, or without races if ``points`` is None."""
    race = {
        "season": "2021", "round": "1", "raceName": "North Grand Prix", "date": "2021-03-28",
        "Circuit": {"circuitId": "north", "circuitName": "North Ring",
                    "Location": {"lat": "52.5", "long": "-1.25", "locality": "Northam", "country": "Norland"}},
        "Results": [{
            "number": "7", "position": "1", "positionText": "1", "points": points, "grid": "1",
            "laps": "50", "status": "Finished",
            "Driver": {"driverId": "ada", "givenName": "Ada", "familyName": "Stone",
                       "dateOfBirth": "1990-01-01", "nationality": "British"},
            "Constructor": {"constructorId": "arrow", "name": "Arrow", "nationality": "British"},
        }],
    }
    return json.dumps({"MRData": {"series": "t1", "total": "1", "RaceTable": {"Races": [race] if points else []}}})


def _land(spark, folder, rows):
    # Made-up landed responses and one extract try, written as the tables' files.
    df = spark.createDataFrame(
        rows,
        "page_id bigint, run_id bigint, series string, request_url string, request_offset bigint, "
        "page_limit int, attempt int, fetched_at timestamp_ntz, http_status int, content_type string, body string",
    )
    df.coalesce(1).write.mode("append").parquet(f"{folder}/api_pages.parquet")


def _runs(spark, root):
    months = [(1, "2027-01", dt.date(2027, 1, 1)), (2, "2026-12", dt.date(2026, 12, 1))]
    spark.createDataFrame(
        [(run, month, day, 1, dt.datetime(2027, 1, 1), None, "running") for run, month, day in months],
        "run_id bigint, run_month string, logical_date date, try_number int, "
        "started_at timestamp_ntz, ended_at timestamp_ntz, state string",
    ).write.parquet(f"{root}/extract_runs.parquet")


def test_batches_without_pages_of_the_month_and_emptied_series(spark, tmp_path):
    root, sink, ck = str(tmp_path / "landed"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _runs(spark, root)
    t0 = dt.datetime(2027, 1, 1)

    def standings():
        return [(r.series, r.points) for r in pages.stream_running_standings(spark, root, sink=sink, checkpoint=ck).collect()]

    _land(spark, root, [(1, 2, "t1", "u", 0, 1000, 1, t0, 200, "application/json", _body("10"))])
    assert standings() == [] and pages.read_flat_results(spark, sink).count() == 0
    _land(spark, root, [(2, 1, "t1", "u", 0, 1000, 1, t0, 200, "application/json", _body("10"))])
    assert standings() == [("t1", 10.0)]
    _land(spark, root, [(3, 1, "t1", "u", 0, 1000, 2, t0 + dt.timedelta(days=1), 200, "application/json", _body(None))])
    assert standings() == [] and pages.read_flat_results(spark, sink).count() == 0


def test_late_retry_replaces_earlier_rows_and_restart_resumes(spark, tmp_path):
    root = str(tmp_path / "landed")
    _runs(spark, root)
    t0 = dt.datetime(2027, 1, 1)
    _land(spark, root, [(1, 1, "t1", "u", 0, 1000, 1, t0, 200, "application/json", _body("10"))])
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    first = pages.stream_running_standings(spark, root, sink=sink, checkpoint=ck)
    assert [(r.driver_id, r.points) for r in first.collect()] == [("ada", 10.0)]
    # days later a refetch of the same offset lands, plus an older duplicate arriving late
    _land(spark, root, [
        (2, 1, "t1", "u", 0, 1000, 2, t0 + dt.timedelta(days=3), 200, "application/json", _body("25")),
        (3, 1, "t1", "u", 0, 1000, 3, t0 - dt.timedelta(days=1), 200, "application/json", _body("99")),
    ])
    again = pages.stream_running_standings(spark, root, sink=sink, checkpoint=ck)
    assert [(r.driver_id, r.points) for r in again.collect()] == [("ada", 25.0)]
    flat = pages.read_flat_results(spark, sink)
    assert [r.points for r in flat.collect()] == [25.0]
