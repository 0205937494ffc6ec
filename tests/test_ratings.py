"""Driver ratings and car strengths against dense solutions of the same equations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from paddock.plans import ratings
from paddock.sources.tables import month_results


@pytest.fixture(params=["sf001", "odd"])
def entries(spark, request):
    root = request.getfixturevalue(request.param)
    rows = month_results(spark, root, "2026-12", ["constructor_id", "driver_id"]).collect()
    return root, rows


def test_ratings_satisfy_their_equations(spark, entries):
    root, rows = entries
    best, n, ahead = {}, Counter(), Counter()
    for r in rows:
        place = best.setdefault((r.series, r.season, r.round, r.constructor_id), {})
        place[r.driver_id] = min(place.get(r.driver_id, r.position), r.position)
    for places in best.values():
        for i, p in places.items():
            for j, q in places.items():
                if i != j:
                    n[i, j] += 1
                    ahead[i] += p < q
    ids = sorted({i for i, _ in n})
    at = {i: k for k, i in enumerate(ids)}
    matrix = np.zeros((len(ids), len(ids)))
    for (i, j), count in n.items():
        matrix[at[i], at[j]] = count
    wins, r = np.array([ahead[i] for i in ids]), np.ones(len(ids))
    for _ in range(5000):
        r = (wins + 5) / (10 / (r + 1) + (matrix / (r[:, None] + r)).sum(1))
    got = {x.driver_id: x for x in ratings.driver_ratings(spark, root).collect()}
    assert sorted(got) == ids
    assert [got[i].ahead for i in ids] == wins.tolist() and [got[i].comparisons for i in ids] == matrix.sum(1).tolist()
    assert np.allclose([got[i].rating for i in ids], r, rtol=0.01)


def test_cars_and_drivers_match_least_squares(spark, entries):
    root, rows = entries
    races = {}
    for r in rows:
        races.setdefault((r.series, r.season, r.round), []).append(r)
    found = [(r.driver_id, (r.series, r.season, r.constructor_id), sum(x.position > r.position for x in race) / (len(race) - 1)) for race in races.values() if len(race) > 1 for r in race]
    names = sorted({d for d, _, _ in found}) + sorted({c for _, c, _ in found})
    at = {x: k for k, x in enumerate(names)}
    normal, target = 5 * np.eye(len(names)), np.zeros(len(names))
    for d, c, b in found:
        pair = [at[d], at[c]]
        normal[np.ix_(pair, pair)] += 1
        target[pair] += b - 0.5
    x = np.linalg.solve(normal, target)
    cars = {}
    for d, c, b in found:
        cars.setdefault(c, []).append((b, x[at[d]]))
    got = {(r.series, r.season, r.constructor_id): r for r in ratings.car_strengths(spark, root).collect()}
    assert set(got) == set(cars)
    for c, values in cars.items():
        b, d = np.mean(values, axis=0)
        assert got[c].entries == len(values)
        assert np.allclose([got[c].beaten_share, got[c].car_part, got[c].driver_part], [b, x[at[c]], d], atol=1e-3)


def test_nobody_has_a_team_mate(spark):
    # Made-up entries.
    lone = spark.createDataFrame([("s", 2020, 1, "t", "a", 1)], "series string, season int, round int, constructor_id string, driver_id string, position int")
    assert ratings.rate(ratings.teammate_comparisons(lone)).count() == 0
