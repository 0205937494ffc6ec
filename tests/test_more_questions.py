"""Driver versions, spans of seasons, feed coverage and title chances."""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pytest

from paddock.operators.storage import read_published
from paddock.plans import coverage, spans, title_chances, versions
from paddock.sources.tables import month_results, snapshot_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_coverage_matches_sql(spark, compare, request, folder):
    root = request.getfixturevalue(folder)
    compare(coverage.race_feed_coverage(spark, root), root, coverage.RACE_FEED_COVERAGE_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_spans_are_close_to_exact_counts(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = month_results(spark, root, "2026-12", ["driver_id", "constructor_id", "circuit_id"]).collect()
    seasons = defaultdict(list)
    for r in rows:
        seasons[r.season].append(r)
    got = {(r.first_season, r.last_season): r for r in spans.season_span_counts(spark, root).collect()}
    assert set(got) == {(a, b) for a in seasons for b in seasons if a <= b}
    for (a, b), r in got.items():
        inside = [x for s in seasons if a <= s <= b for x in seasons[s]]
        assert r.entries == len(inside)
        for name, column in spans.COUNTED.items():
            exact = len({x[column] for x in inside})
            assert r[name] == exact if exact < 100 else abs(r[name] - exact) <= 0.05 * exact


def test_repeated_results_refer_to_their_driver_version_once(spark, tmp_path):
    # Made-up results of one driver; the first line comes twice.
    line = lambda month, place, code: ("ann", month, "gp", 2020, 1, place, "Ann", "Lee", None, None, None, code)
    rows = [line("2026-11", 1, "ANN"), line("2026-11", 1, "ANN"), line("2026-11", 2, "ANN"), line("2026-12", 1, "LEE")]
    columns = "driver_id string, month string, series string, season int, round int, position int, given_name string, family_name string, "
    columns += "date_of_birth date, driver_nationality string, permanent_number int, code string"
    versions.publish_versions(spark.createDataFrame(rows, columns), str(tmp_path))
    stored = read_published(spark, str(tmp_path), "fact_entry").select("month", "position", "version_key").collect()
    assert sorted(map(tuple, stored)) == [("2026-11", 1, 1), ("2026-11", 2, 1), ("2026-12", 1, 2)]


def test_chances_match_all_ways_to_go_on():
    # Made-up points of four drivers, two of them level.
    points = np.array([[25.0, 18, 18, 0], [10, 25, 25, 1], [0, 18, 18, 25]])
    exact = np.zeros(4)
    for way in itertools.product(range(3), repeat=3):
        end = points.sum(0) + points[list(way)].sum(0)
        exact += (end == end.max()) / (end == end.max()).sum() / 27
    assert np.allclose(title_chances.chances(points, 3, np.random.default_rng(1)), exact, atol=0.02)
    assert title_chances.chances(points, 0, np.random.default_rng(1)).tolist() == [0, 0.5, 0.5, 0]


def test_chances_of_every_round_add_up(spark, odd):
    found, rounds = title_chances.title_chances(spark, odd).collect(), defaultdict(float)
    for r in found:
        rounds[r.series, r.season, r.round] += r.title_chance
    assert all(abs(total - 1) < 1e-3 for total in rounds.values())
    assert set(rounds) == {tuple(r) for r in month_results(spark, odd, "2026-12", ["round"]).select("series", "season", "round").distinct().collect()}
