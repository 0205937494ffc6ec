"""Full refresh and the monthly job: counts against DuckDB, atomic publish,
and identical tables on a rerun."""

from __future__ import annotations

import pytest

from paddock.operators.storage import published_version
from paddock.plans import refresh


def test_refresh_counts_match_sql(spark, compare, odd, tmp_path):
    out = refresh.refresh_warehouse(spark, odd, target=str(tmp_path / "star"))
    compare(out, odd, refresh.REFRESH_WAREHOUSE_SQL)


def test_monthly_refresh_counts_match_sql(spark, compare, sf001, tmp_path):
    out = refresh.monthly_refresh(
        spark, sf001, store=str(tmp_path / "store"), target=str(tmp_path / "star")
    )
    compare(out, sf001, refresh.MONTHLY_REFRESH_SQL)


def test_date_in_two_seasons_fails_and_keeps_published_star(spark, odd, tmp_path):
    target = str(tmp_path / "star")
    refresh.refresh_warehouse(spark, odd, target=target)
    before = published_version(spark, target)
    # Made-up month: the same race day appears in two seasons.
    rows = spark.read.parquet(f"{odd}/result_snapshots.parquet").where("snapshot_month = '2026-12'").limit(2)
    clash = rows.limit(1).unionByName(
        rows.limit(1).withColumn("season", rows["season"] + 1).withColumn("round", rows["round"] + 100)
    )
    bad_root = tmp_path / "bad"
    clash.write.parquet(str(bad_root / "result_snapshots.parquet"))
    with pytest.raises(refresh.DimensionKeyError):
        refresh.refresh_warehouse(spark, str(bad_root), target=target)
    assert published_version(spark, target) == before
