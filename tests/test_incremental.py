"""Loading a month into a published star: keys stay, only differences move."""

from __future__ import annotations

import pytest
from paddock.plans import incremental
from paddock.plans.refresh import DimensionKeyError


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, compare, request, folder):
    root = request.getfixturevalue(folder)
    compare(incremental.incremental_star_load(spark, root), root, incremental.INCREMENTAL_STAR_LOAD_SQL)


def test_month_and_load_date_come_from_the_run_date():
    assert incremental.labels_of_run("2026-12-01") == ("2026-12", "2026-12-01")
