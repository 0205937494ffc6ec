"""Chains to champions against a plain search, stints against exhaustive search."""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pytest

from paddock.plans import champions, stints
from paddock.plans.standings import season_champions
from paddock.sources.tables import month_results


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_chains_match_a_plain_search(spark, request, folder):
    root = request.getfixturevalue(folder)
    teams, mates = defaultdict(set), defaultdict(set)
    for r in month_results(spark, root, "2026-12", ["constructor_id", "driver_id"]).collect():
        teams[r.series, r.season, r.round, r.constructor_id].add(r.driver_id)
        mates[r.driver_id] |= set()
    for team in teams.values():
        for driver in team:
            mates[driver] |= team - {driver}
    chain = {r.driver_id: [r.driver_id] for r in season_champions(spark, root).select("driver_id").distinct().collect()}
    edge = dict(chain)
    while edge:
        found = {}
        for d in set().union(*(mates[e] for e in edge)) - set(chain):
            found[d] = [d, *edge[min(mates[d] & set(edge))]]
        chain |= found
        edge = found
    got = {r.driver_id: (r.distance, r.chain) for r in champions.champion_distance(spark, root).collect()}
    assert got == {d: (len(chain[d]) - 1, chain[d]) if d in chain else (None, None) for d in mates}


def test_long_chains_and_lone_drivers(spark):
    # A made-up row of team-mates, and a pair apart.
    pairs = [(f"d{i:02d}", f"d{i + 1:02d}") for i in range(12)] + [("x", "y")]
    links = spark.createDataFrame(pairs + [p[::-1] for p in pairs], "driver_id string, other string")
    got = {r.driver_id: r.distance for r in champions.shortest_chains(links, spark.createDataFrame([("d00",)], "driver_id string")).collect()}
    assert got == {f"d{i:02d}": i for i in range(13)}


@pytest.mark.parametrize("seed", range(30))
def test_cuts_match_exhaustive_search(seed):
    draw = np.random.default_rng(seed)
    times = draw.integers(0, 12, draw.integers(1, 10))
    n, options = len(times), []
    for bits in itertools.product([0, 1], repeat=n - 1):
        cuts = [0, *(i + 1 for i, b in enumerate(bits) if b), n]
        sizes = [b - a for a, b in zip(cuts, cuts[1:])]
        spread = sum(np.abs(times[a:b] - np.median(times[a:b])).sum() for a, b in zip(cuts, cuts[1:]))
        options.append((spread + 4 * len(sizes), len(sizes), [-s for s in sizes]))
    assert stints.steady_stretches(times, 4) == [-s for s in min(options)[2]]


def test_a_very_long_race_is_cut(spark, tmp_path):
    # Made up: 4000 laps at three paces, and a short race beside them.
    rows = [("s", 2021, 1, "ada", lap, (90_000, 95_000, 91_000)[lap // 1500]) for lap in range(4000)] + [("s", 2021, 1, "bo", 7, 90_001)]
    spark.createDataFrame(rows * 2, "series string, season int, round int, driver_id string, lap int, millis long").write.parquet(f"{tmp_path}/lap_times.parquet")
    got = stints.race_stints(spark, str(tmp_path)).orderBy("driver_id", "stint").collect()
    assert [tuple(r)[3:] for r in got] == [
        ("ada", 1, 0, 1499, 1500, 90_000.0), ("ada", 2, 1500, 2999, 1500, 95_000.0), ("ada", 3, 3000, 3999, 1000, 91_000.0), ("bo", 1, 7, 7, 1, 90_001.0),
    ]


def test_stints_cover_every_lap(spark, odd):
    laps = spark.read.parquet(f"{odd}/lap_times.parquet").distinct().toPandas()
    times = {k: g.sort_values("lap") for k, g in laps.groupby(["series", "season", "round", "driver_id"])}
    found = defaultdict(list)
    for r in stints.race_stints(spark, odd).orderBy("stint").collect():
        found[r.series, r.season, r.round, r.driver_id].append(r)
    assert set(found) == set(times)
    for k, rows in found.items():
        parts = [times[k][times[k].lap.between(r.first_lap, r.last_lap)] for r in rows]
        assert [r.stint for r in rows] == list(range(1, len(rows) + 1)) and sum(map(len, parts)) == len(times[k])
        assert [(r.laps, r.median_millis) for r in rows] == [(len(p), p.millis.median()) for p in parts]
