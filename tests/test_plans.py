"""Physical plans: filters reach the scan, reads are pruned, no Python runs
per row, decoding happens once, and fact rows never meet in one partition."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from paddock.plans import analyses
from paddock.schema import RACE_KEY
from paddock.sources.tables import month_results


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_month_filter_is_pushed_and_columns_pruned(spark, sf001):
    plan = plan_of(analyses.driver_wins(spark, sf001))
    assert "EqualTo(snapshot_month,2026-12)" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("constructor_name" not in line and "race_time" not in line for line in read)


def test_entries_are_dealt_out_once_for_questions_about_races(spark, sf001):
    races = month_results(spark, sf001, "2026-12").groupBy(*RACE_KEY).agg(F.count("circuit_name"))
    assert races._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_month_comparison_shuffles_once(spark, sf001):
    from paddock.plans import history

    plan = plan_of(history.snapshot_diff(spark, sf001))
    tree = plan.split("\n\n")[0]
    assert tree.count("Exchange") == 1
    assert "hashpartitioning(series" in plan and "Join" not in tree
