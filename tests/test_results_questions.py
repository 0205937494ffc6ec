"""Questions over one month of results against their DuckDB statements."""

from __future__ import annotations

import pytest

from paddock.plans import drivers as d
from paddock.plans import races as r
from paddock.plans import standings as s

CASES = [
    (s.driver_standings, s.DRIVER_STANDINGS_SQL),
    (s.constructor_standings, s.CONSTRUCTOR_STANDINGS_SQL),
    (s.season_champions, s.SEASON_CHAMPIONS_SQL),
    (s.points_gap_to_leader, s.POINTS_GAP_TO_LEADER_SQL),
    (s.points_rollup, s.POINTS_ROLLUP_SQL),
    (s.win_streaks, s.WIN_STREAKS_SQL),
    (s.top_winners_per_decade, s.TOP_WINNERS_PER_DECADE_SQL),
    (s.nationality_points_by_season, s.NATIONALITY_POINTS_BY_SEASON_SQL),
    (s.points_per_entry_by_era, s.POINTS_PER_ENTRY_BY_ERA_SQL),
    (r.constructor_reliability, r.CONSTRUCTOR_RELIABILITY_SQL),
    (r.circuit_lap_records, r.CIRCUIT_LAP_RECORDS_SQL),
    (r.circuit_usage, r.CIRCUIT_USAGE_SQL),
    (r.circuit_winners, r.CIRCUIT_WINNERS_SQL),
    (r.entrants_per_race, r.ENTRANTS_PER_RACE_SQL),
    (r.winning_margins, r.WINNING_MARGINS_SQL),
    (r.race_classification, r.RACE_CLASSIFICATION_SQL),
    (r.season_calendar, r.SEASON_CALENDAR_SQL),
    (r.retirement_reasons_by_decade, r.RETIREMENT_REASONS_BY_DECADE_SQL),
    (r.fastest_lap_awards, r.FASTEST_LAP_AWARDS_SQL),
    (r.constructor_podium_pivot, r.CONSTRUCTOR_PODIUM_PIVOT_SQL),
    (r.constructor_name_history, r.CONSTRUCTOR_NAME_HISTORY_SQL),
    (d.driver_career_summary, d.DRIVER_CAREER_SUMMARY_SQL),
    (d.driver_team_moves, d.DRIVER_TEAM_MOVES_SQL),
    (d.teammate_head_to_head, d.TEAMMATE_HEAD_TO_HEAD_SQL),
    (d.namesake_drivers, d.NAMESAKE_DRIVERS_SQL),
    (d.shared_drives, d.SHARED_DRIVES_SQL),
    (d.pole_to_win_conversion, d.POLE_TO_WIN_CONVERSION_SQL),
    (d.positions_gained, d.POSITIONS_GAINED_SQL),
    (d.youngest_winners, d.YOUNGEST_WINNERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, compare, request, folder, fn, sql):
    root = request.getfixturevalue(folder)
    compare(fn(spark, root), root, sql)


def test_race_classification_of_a_chosen_race(spark, odd):
    one = r.race_classification(spark, odd, series="gp0000", season=2000, round=1).collect()
    positions = [row["position"] for row in one]
    assert positions == sorted(positions)
    assert r.race_classification(spark, odd, series="none", season=1, round=1).count() == 0
    # Each part counts by itself: the last round of that season.
    last = spark.read.parquet(f"{odd}/result_snapshots.parquet").where("snapshot_month = '2026-12' and series = 'gp0000' and season = 2000")
    number = last.selectExpr("max(round)").first()[0]
    part = r.race_classification(spark, odd, series="gp0000", season=2000).collect()
    assert part == r.race_classification(spark, odd, series="gp0000", season=2000, round=number).collect() != one


def test_gap_to_leader_with_penalties_matches_sql(spark, compare, odd, tmp_path):
    # Made-up penalties: some entries lose points, so running totals can fall.
    from pyspark.sql import functions as F

    rows = spark.read.parquet(f"{odd}/result_snapshots.parquet").where("snapshot_month = '2026-12'")
    penalised = rows.withColumn(
        "points",
        F.when((F.col("position") == 3) & (F.col("round") % 3 == 0), F.lit(-30.0)).otherwise(F.col("points")),
    )
    root = str(tmp_path / "penalties")
    penalised.write.parquet(f"{root}/result_snapshots.parquet")
    assert penalised.where("points < 0").count() > 0
    compare(s.points_gap_to_leader(spark, root), root, s.POINTS_GAP_TO_LEADER_SQL)
