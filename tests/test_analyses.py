"""The standing questions against their DuckDB statements, on a scale folder and
on the folder of odd rows."""

from __future__ import annotations

import pytest

from comparing import duck
from paddock.plans import analyses as a

CASES = [
    (a.driver_wins, a.DRIVER_WINS_SQL, True),
    (a.driver_poles, a.DRIVER_POLES_SQL, True),
    (a.races_per_venue, a.RACES_PER_VENUE_SQL, True),
    (a.constructor_podiums, a.CONSTRUCTOR_PODIUMS_SQL, True),
    (a.points_progression, a.POINTS_PROGRESSION_SQL, False),
    (a.season_points, a.SEASON_POINTS_SQL, False),
    (a.season_points_by_date_substring, a.SEASON_POINTS_BY_DATE_SUBSTRING_SQL, False),
    (a.drivers_by_nationality, a.DRIVERS_BY_NATIONALITY_SQL, True),
    (a.constructors_by_nationality, a.CONSTRUCTORS_BY_NATIONALITY_SQL, True),
    (a.constructor_directory, a.CONSTRUCTOR_DIRECTORY_SQL, True),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, compare, request, folder, fn, sql, ordered):
    root = request.getfixturevalue(folder)
    compare(fn(spark, root), root, sql, ordered)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_date_text_matches_anywhere_not_only_at_the_start(spark, compare, request, folder):
    root = request.getfixturevalue(folder)
    sql = a.SEASON_POINTS_BY_DATE_SUBSTRING_SQL.replace("'%2021%'", "'%0101%'")
    compare(a.season_points_by_date_substring(spark, root, text="0101"), root, sql)
    prefix_only = a.SEASON_POINTS_BY_DATE_SUBSTRING_SQL.replace("'%2021%'", "'0101%'")
    assert len(duck(root, sql)) > len(duck(root, prefix_only))
