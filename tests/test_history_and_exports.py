"""Snapshot comparison, upserts, quality rules, approximate answers, and the
export round trips."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from comparing import assert_same, duck, rows_of
from paddock.plans import approx, exports, history

CASES = [
    (history.snapshot_diff, history.SNAPSHOT_DIFF_SQL),
    (history.late_results, history.LATE_RESULTS_SQL),
    (history.merge_month_into_results, history.MERGE_MONTH_INTO_RESULTS_SQL),
    (history.driver_attribute_history, history.DRIVER_ATTRIBUTE_HISTORY_SQL),
    (history.repeated_snapshot_rows, history.REPEATED_SNAPSHOT_ROWS_SQL),
    (history.snapshot_quality_report, history.SNAPSHOT_QUALITY_REPORT_SQL),
    (exports.write_month_snapshot, exports.WRITE_MONTH_SNAPSHOT_SQL),
    (exports.export_snapshot_csv, exports.EXPORT_SNAPSHOT_CSV_SQL),
    (exports.blank_nulls_snapshot, exports.BLANK_NULLS_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, compare, request, folder, fn, sql):
    root = request.getfixturevalue(folder)
    compare(fn(spark, root), root, sql)


def test_merge_is_idempotent(spark, odd, tmp_path):
    store = str(tmp_path / "store")
    first = history.merge_month_into_results(spark, odd, store=store)
    before = sorted(map(tuple, first.collect()), key=repr)
    b = history.month_results(spark, odd, "2026-12")
    assert history.upsert_into_store(spark, store, b, "2026-12") == 0
    after = sorted(map(tuple, history.read_results_store(spark, store).collect()), key=repr)
    assert before == after
    again = history.merge_month_into_results(spark, odd, store=store)
    assert sorted(map(tuple, again.collect()), key=repr) == before


def test_a_stopped_merge_leaves_the_store_whole(spark, odd, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    history.create_results_store(history.month_results(spark, odd, "2026-11"), store, "2026-11")
    stored = lambda: sorted(map(tuple, history.read_results_store(spark, store).collect()), key=repr)
    before, newer = stored(), history.month_results(spark, odd, "2026-12")

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(history, "mark_published", stop)
        with pytest.raises(KeyboardInterrupt):
            history.upsert_into_store(spark, store, newer, "2026-12")
    assert stored() == before
    assert history.upsert_into_store(spark, store, newer, "2026-12") > 0
    whole = history.merge_month_into_results(spark, odd).collect()
    assert stored() == sorted(map(tuple, whole), key=repr) != before


def test_results_store_keeps_ids_as_text(spark, odd, tmp_path):
    rows = history.month_results(spark, odd, "2026-12").limit(3).withColumn("series", F.lit("0012"))
    history.create_results_store(rows, str(tmp_path / "store"), "2026-12")
    stored = history.read_results_store(spark, str(tmp_path / "store"))
    assert {r.series for r in stored.collect()} == {"0012"}


def test_write_month_keeps_other_months(spark, odd, tmp_path):
    store = str(tmp_path / "snap")
    exports.write_month_snapshot(spark, odd, "2026-11", store)
    exports.write_month_snapshot(spark, odd, "2026-12", store)
    again = exports.write_month_snapshot(spark, odd, "2026-12", store)
    n11 = exports.snapshot_rows(spark, odd, "2026-11").count()
    n12 = exports.snapshot_rows(spark, odd, "2026-12").count()
    assert again.count() == n12
    assert spark.read.parquet(store).where("snapshot_month = '2026-11'").count() == n11
    with pytest.raises(ValueError):
        exports.write_month_snapshot(spark, odd, "1999-01", store)
    assert spark.read.parquet(store).count() == n11 + n12


def test_empty_month_into_a_new_store_fails(spark, odd, tmp_path):
    with pytest.raises(ValueError):
        exports.write_month_snapshot(spark, odd, "1999-01", str(tmp_path / "fresh"))


def test_csv_round_trip_of_awkward_text(spark, tmp_path):
    # Made-up rows for the test: accents, commas, quotes, an empty string and nulls.
    rows = [
        ("2026-12", "gp0000", 2021, 1, 'Grand "Prix", Nord', "nord", "Circuit, Nord",
         1.5, -2.25, "Zürich", "Schweiz", None, None, 1, "1", 25.0, "rené", None, None,
         "René", "Müller-Lüdenscheidt y de la Peña", None, "Swiss", "team", "", None,
         1, 50, "Finished", None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, exports.SNAPSHOT_DDL)
    for encoding in ("UTF-8", "ISO-8859-1"):
        path = str(tmp_path / f"csv-{encoding}")
        exports.write_csv(df, path, encoding)
        back = exports.read_csv(spark, path, exports.SNAPSHOT_DDL, encoding)
        assert back.collect() == df.collect()


def _python_repair(v):
    if v is None:
        return None
    if all(ord(ch) <= 0xFF for ch in v) and any(ord(ch) >= 0x80 for ch in v):
        try:
            return v.encode("latin-1").decode("utf-8")
        except UnicodeDecodeError:
            return v
    return v


def test_repair_charset_matches_python(spark, odd):
    raw = exports.snapshot_rows(spark, odd, "2026-11").toPandas()
    got = exports.repair_charset_garbling(spark, odd).toPandas()
    assert len(raw) == len(got)
    raw = raw.sort_values(["series", "season", "round", "position"], kind="stable").reset_index(drop=True)
    got = got.sort_values(["series", "season", "round", "position"], kind="stable").reset_index(drop=True)
    for c in exports.REPAIRED:
        expected = [_python_repair(v) for v in raw[c].tolist()]
        assert got[c].tolist() == expected, c
    changed = sum(got["family_name"].fillna("") != raw["family_name"].fillna(""))
    assert changed > 0


def test_repair_leaves_ascii_and_correct_text(spark):
    df = spark.createDataFrame([("plain",), ("René",), ("RenÃ©",), ("Ã",), (None,)], "v string")
    out = [r[0] for r in df.select(exports.repair_latin1_garbling(F.col("v"))).collect()]
    assert out == ["plain", "René", "René", "Ã", None]


def test_blank_nulls_touches_text_only(spark, odd):
    out = exports.blank_nulls_snapshot(spark, odd)
    strings = [n for n, t in out.dtypes if t == "string"]
    assert out.where(" OR ".join(f"{c} IS NULL" for c in strings)).count() == 0
    assert out.where("driver_number IS NULL").count() == exports.snapshot_rows(
        spark, odd, "2026-12"
    ).where("driver_number IS NULL").count()


def test_infer_csv_types_reads_every_row(spark, odd):
    inferred = exports.infer_csv_types(spark, odd)
    assert inferred.count() == exports.snapshot_rows(spark, odd, "2026-12").count()
    assert dict(inferred.dtypes)["season"] == "int"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_drivers(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {r[0]: (r[1], r[2]) for r in approx.approx_distinct_drivers_by_nationality(spark, root).collect()}
    exp = duck(root, approx.APPROX_DISTINCT_DRIVERS_BY_NATIONALITY_SQL)
    assert len(got) == len(exp)
    for nat, drivers, entries in exp.itertuples(index=False, name=None):
        key = None if nat is None or (isinstance(nat, float) and math.isnan(nat)) else nat
        g_drivers, g_entries = got[key]
        assert g_entries == entries
        if drivers < 100:
            assert g_drivers == drivers
        else:
            assert abs(g_drivers - drivers) <= 0.05 * drivers


def test_approx_distinct_is_exact_for_small_sets(spark):
    df = spark.range(0, 150 * 151 // 2).select(
        F.floor((F.sqrt(F.col("id") * 8 + 1) - 1) / 2).alias("g"), F.col("id").cast("string").alias("v")
    )
    counts = df.groupBy("g").agg(approx.approx_distinct(F.col("v")).alias("a"), F.count("v").alias("n"))
    bad = counts.where("n < 100 AND a <> n").count()
    assert bad == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_races_per_venue(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = approx.approx_races_per_venue(spark, root).toPandas()
    exp = duck(root, approx.APPROX_RACES_PER_VENUE_SQL)
    assert len(got) == len(exp)
    approx_by_venue = {row[:4]: row[4] for row in rows_of(got)}
    exact_by_venue = {row[:4]: row[4] for row in rows_of(exp)}
    assert approx_by_venue.keys() == exact_by_venue.keys()
    for venue, e in exact_by_venue.items():
        a = approx_by_venue[venue]
        assert a == e if e < 100 else abs(a - e) <= 0.05 * e


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_quantiles_within_rank_error(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = approx.approx_lap_time_quantiles(spark, root).toPandas().set_index("circuit_id")
    laps = duck(
        root,
        "WITH r AS (SELECT DISTINCT * FROM result_snapshots WHERE snapshot_month = '2026-12') "
        "SELECT circuit_id, fastest_lap_time FROM r WHERE fastest_lap_time IS NOT NULL",
    )
    ms = {}
    for cid, t in laps.itertuples(index=False, name=None):
        m, rest = t.split(":")
        s, milli = rest.split(".")
        ms.setdefault(cid, []).append(int(m) * 60000 + int(s) * 1000 + int(milli))
    assert set(got.index) == set(ms)
    for cid, values in ms.items():
        values.sort()
        n = len(values)
        assert got.loc[cid, "laps_timed"] == n
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms")):
            v = got.loc[cid, col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_quality_report_has_every_rule(spark, odd):
    rep = history.snapshot_quality_report(spark, odd)
    months = {r[0] for r in exports.snapshot_rows(spark, odd).select("snapshot_month").distinct().collect()}
    assert rep.count() == 3 * len(months)
    assert {r[0] for r in rep.select("rule").distinct().collect()} == set(history.RULES)


def test_diff_of_a_month_with_itself_is_empty(spark, odd):
    assert history.snapshot_diff(spark, odd, "2026-12", "2026-12").count() == 0
    assert_same(history.snapshot_diff(spark, odd, "2026-12", "2026-12"),
                history.snapshot_diff(spark, odd, "2026-12", "2026-12").toPandas())
