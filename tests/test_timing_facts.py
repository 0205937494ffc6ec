"""Qualifying and lap facts: counts against SQL, and keys that lead back to the source rows."""

from __future__ import annotations

import pytest
from paddock.plans import timing_facts


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, compare, request, folder):
    root = request.getfixturevalue(folder)
    compare(timing_facts.load_qualifying_and_laps(spark, root), root, timing_facts.LOAD_QUALIFYING_AND_LAPS_SQL)
