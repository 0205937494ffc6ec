"""Ten made-up entries with answers worked out by hand, row order included."""

from __future__ import annotations

import datetime as dt

import pytest

from paddock.plans import analyses
from paddock.sources.snapshots import SNAPSHOT_DDL

# Made-up results for the test: four races, four drivers, three teams.
ENTRIES = """\
2021,1,2021-03-28,North Grand Prix,north,ada,7,arrow,1,1,25,Finished
2021,1,2021-03-28,North Grand Prix,north,rene,9,bolt,2,2,18,Finished
2021,1,2021-03-28,North Grand Prix,north,kim,,arrow,3,3,15,+1 Lap
2021,1,2021-03-28,North Grand Prix,north,lou,12,comet,0,4,0,Engine
2021,2,2021-04-18,South Grand Prix,south,rene,9,bolt,2,1,25,Finished
2021,2,2021-04-18,South Grand Prix,south,ada,7,arrow,1,2,18,Finished
2021,3,2021-05-02,Jubilee Grand Prix,north,ada,7,arrow,2,1,12.5,Finished
2021,3,2021-05-02,Jubilee Grand Prix,north,rene,9,bolt,1,2,9,Finished
2022,1,2022-02-13,South Grand Prix,south,ada,1,arrow,2,1,25,Finished
2022,1,2022-02-13,South Grand Prix,south,rene,9,bolt,1,2,18,Finished"""

DRIVERS = {
    "ada": ("Ada", "Stone", "British"),
    "rene": ("René", "Marsh", "French"),
    "kim": ("Kim", "Vale", "British"),
    "lou": ("Lou", "Penn", "Dutch"),
}
TEAMS = {"arrow": ("Arrow", "British"), "bolt": ("Bolt", "Italian"), "comet": ("Comet", "British")}
CIRCUITS = {
    "north": ("North Ring", 52.5, -1.25, "Northam", "Norland"),
    "south": ("South Ring", -33.5, 18.25, "Southam", "Sudland"),
}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    rows = []
    for line in ENTRIES.splitlines():
        season, rnd, day, race, circ, drv, num, team, grid, pos, pts, status = line.split(",")
        given, family, nat = DRIVERS[drv]
        cname, lat, lon, loc, country = CIRCUITS[circ]
        tname, tnat = TEAMS[team]
        rows.append((
            "2026-12", "gp0000", int(season), int(rnd), race, circ, cname, lat, lon, loc, country,
            dt.date.fromisoformat(day), int(num) if num else None, int(pos), pos, float(pts),
            drv, None, None, given, family, dt.date(1990, 1, 1), nat, team, tname, tnat,
            int(grid), 50, status, None, None, None, None, None, None, None,
        ))
    root = str(tmp_path_factory.mktemp("golden"))
    spark.createDataFrame(rows, SNAPSHOT_DDL).coalesce(1).write.parquet(f"{root}/result_snapshots.parquet")
    return root


def table(df):
    return [tuple(r) for r in df.collect()]


def test_wins_poles_venues(spark, golden):
    assert table(analyses.driver_wins(spark, golden)) == [("Ada Stone", 3), ("René Marsh", 1)]
    assert table(analyses.driver_poles(spark, golden)) == [("Ada Stone", 2), ("René Marsh", 2)]
    venues = [(r.locality, r.races_held) for r in analyses.races_per_venue(spark, golden).collect()]
    assert venues == [("Southam", 2), ("Northam", 2)]


def test_podiums_of_all_teams(spark, golden):
    got = table(analyses.constructor_podiums(spark, golden, constructor_ids=["arrow", "bolt", "comet"]))
    assert got == [("Arrow", 2021, 4), ("Bolt", 2021, 3), ("Comet", 2021, 0),
                   ("Arrow", 2022, 1), ("Bolt", 2022, 1)]


def test_points(spark, golden):
    prog = analyses.points_progression(spark, golden, driver_names=["Ada Stone", "René Marsh"])
    by_name = {}
    for r in prog.orderBy("driver_name", "round").collect():
        by_name.setdefault(r.driver_name, []).append(r.cpoints)
    assert by_name == {"Ada Stone": [25, 43, 55.5], "René Marsh": [18, 43, 52]}
    season = dict((n, p) for p, n in table(analyses.season_points(spark, golden)))
    assert season == {"Ada Stone": 55.5, "René Marsh": 52, "Kim Vale": 15, "Lou Penn": 0}
    text = dict((n, p) for p, n in table(analyses.season_points_by_date_substring(spark, golden)))
    assert text == {"Ada Stone": 80.5, "René Marsh": 70, "Kim Vale": 15, "Lou Penn": 0}


def test_nationalities_and_directory(spark, golden):
    assert table(analyses.drivers_by_nationality(spark, golden)) == [("British", 2), ("Dutch", 1), ("French", 1)]
    assert table(analyses.constructors_by_nationality(spark, golden)) == [("British", 2), ("Italian", 1)]
    assert table(analyses.constructor_directory(spark, golden)) == [
        ("British", "arrow"), ("British", "comet"), ("Italian", "bolt")]
