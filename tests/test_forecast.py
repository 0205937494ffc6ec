"""Podium forecasts: better than the base rate, and blind to what the race itself brought."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from paddock.plans.forecast import podium_forecast
from paddock.schema import ENTRY_KEY


def loss(chances):
    return sum(-math.log(p if podium else 1 - p) for podium, p in chances) / len(chances)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_beats_the_share_of_podiums(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{root}/result_snapshots.parquet").where("snapshot_month = '2026-12'").select(*ENTRY_KEY).distinct().collect()
    learned = [r.position <= 3 for r in rows if r.season <= 2016]
    got = podium_forecast(spark, root).collect()
    assert sorted(tuple(r[c] for c in ENTRY_KEY) for r in got) == sorted(tuple(r) for r in rows if r.season > 2016)
    assert all(0 < r.podium_chance < 1 for r in got)
    base = sum(learned) / len(learned)
    assert loss([(r.position <= 3, r.podium_chance) for r in got]) <= 0.9 * loss([(r.position <= 3, base) for r in got])


def test_outcomes_of_the_day_change_nothing(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/result_snapshots.parquet").where("snapshot_month = '2026-12'")
    race = rows.where("season = 2020 and round = 5").select("series").orderBy("series").first()[0]
    here = (F.col("season") == 2020) & (F.col("round") == 5) & (F.col("series") == race)
    # Made-up outcome: the race is finished in reverse, without points.
    last = rows.where(here).agg(F.max("position")).first()[0]
    turned = rows.withColumn("position", F.when(here, last + 1 - F.col("position")).otherwise(F.col("position")).cast("int"))
    turned = turned.withColumn("points", F.when(here, 0.0).otherwise(F.col("points"))).withColumn("laps", F.when(here, 1).otherwise(F.col("laps")))
    turned.write.parquet(str(tmp_path / "result_snapshots.parquet"))
    forecast = lambda root: {(r.driver_id, r.position): r.podium_chance for r in podium_forecast(spark, root).where(here).collect()}
    before, after = forecast(odd), forecast(str(tmp_path))
    assert len(before) > 3
    assert {(d, last + 1 - p): round(c, 9) for (d, p), c in after.items()} == {k: round(c, 9) for k, c in before.items()}
