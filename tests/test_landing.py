"""Finishing an interrupted extract: stops, failing answers and a source that is down."""

from __future__ import annotations

import json

import pytest

from paddock.plans import landing
from paddock.sources.paged_api import fetch_pages


@pytest.fixture
def extract(spark, tmp_path):
    """A made-up extract of two series: one usable page of the first, an error for the second."""
    body = lambda total: json.dumps({"MRData": {"series": "s", "total": str(total), "RaceTable": {"Races": []}}})
    at = "timestamp'2027-01-03 10:00:00'"
    runs = "(7L, '2027-01', 2), (6L, '2027-01', 1), (5L, '2026-12', 9)"
    spark.sql(f"select * from values {runs} t(run_id, run_month, try_number)").write.parquet(str(tmp_path / "extract_runs.parquet"))
    rows = [(10, 7, "a", 0, 1, 200, body(3500)), (11, 7, "b", 0, 1, 503, "<html>"), (12, 7, "b", 0, 2, 503, "<html>"), (13, 5, "a", 1000, 1, 200, body(3500))]
    pages = spark.createDataFrame(rows, "page_id long, run_id long, series string, request_offset long, attempt int, http_status int, body string")
    pages = pages.selectExpr("page_id", "run_id", "series", "'u' request_url", "request_offset", "1000 page_limit", "attempt", f"{at} fetched_at", "http_status", "'t' content_type", "body")
    pages.write.parquet(str(tmp_path / "api_pages.parquet"))

    def answer(asked, fail=lambda series, offset: False):
        def fetch(requests):
            wanted = [(r.series, r.request_offset) for r in requests.collect()]
            asked.extend(wanted)
            answers = [(s, o, 503 if fail(s, o) else 200, body(3500 if s == "a" else 1500)) for s, o in wanted]
            frame = spark.createDataFrame(answers, "series string, request_offset long, http_status int, body string")
            return frame.selectExpr("series", "'u' request_url", "request_offset", "1000 page_limit", "timestamp_ntz'2027-01-04 10:00:00' fetched_at", "http_status", "'t' content_type", "body")

        return fetch

    return str(tmp_path), answer


def test_a_stopped_run_continues(spark, extract, tmp_path):
    root, answer = extract
    folder, asked = str(tmp_path / "landing"), []

    def stopping(requests):
        if len(asked) >= 2:
            raise KeyboardInterrupt
        return answer(asked)(requests)

    with pytest.raises(KeyboardInterrupt):
        landing.finish_extract(spark, root, folder, stopping, wave=1)
    assert asked == [("a", 1000), ("a", 2000)]
    first = {r.page_id: r for r in spark.read.parquet(folder).collect()}
    rows = landing.finish_extract(spark, root, folder, answer(asked)).collect()
    # The second page of b is planned once its first one tells the total.
    assert asked == [("a", 1000), ("a", 2000), ("a", 3000), ("b", 0), ("b", 1000)]
    assert {(r.series, r.request_offset) for r in rows if r.fetched_now} == {("a", 3000), ("b", 0), ("b", 1000)}
    landed = {r.page_id: r for r in spark.read.parquet(folder).collect()}
    assert {k: landed[k] for k in first} == first and len(landed) == 5 and min(landed) > 13
    assert {r.run_id for r in landed.values()} == {7}
    assert {r.attempt for r in landed.values() if (r.series, r.request_offset) == ("b", 0)} == {3}
    landing.finish_extract(spark, root, folder, answer(asked))
    assert len(asked) == 5


def test_a_source_that_is_down_ends_the_run(spark, extract, tmp_path):
    root, answer = extract
    asked = []
    with pytest.raises(landing.SourceUnavailable):
        landing.finish_extract(spark, root, str(tmp_path / "landing"), answer(asked, lambda s, o: True))
    assert spark.read.parquet(str(tmp_path / "landing")).where("http_status = 503").count() == len(asked) == 4 * landing.PATIENCE


def test_pages_are_requested_by_series_and_offset(spark, tmp_path):
    for name in ("a-0", "a-1000", "b-0"):
        (tmp_path / f"{name}.json").write_text(name)
    requests = spark.createDataFrame([("a", 0), ("a", 1000), ("b", 0)], "series string, request_offset long")
    got = fetch_pages(requests, f"file://{tmp_path}/{{series}}-{{offset}}.json", partitions=2, pause_s=0).collect()
    assert sorted((r.series, r.request_offset, r.body) for r in got) == [("a", 0, "a-0"), ("a", 1000, "a-1000"), ("b", 0, "b-0")]
