"""Property tests of the text helpers against plain-Python versions."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_ms, repair_latin1_garbling


def python_repair(v):
    if v is None:
        return None
    if all(ord(c) <= 0xFF for c in v) and any(ord(c) >= 0x80 for c in v):
        try:
            return v.encode("latin-1").decode("utf-8")
        except UnicodeDecodeError:
            return v
    return v


def python_lap_ms(v):
    m = re.fullmatch(r"(\d+):(\d{2})\.(\d{3})", v or "")
    return None if m is None else int(m[1]) * 60000 + int(m[2]) * 1000 + int(m[3])


# Text built to exercise the repair: names in any script, and their UTF-8
# bytes read back as Latin-1 (the garbling the repair undoes).
names = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
garbled = names.map(lambda s: s.encode("utf-8").decode("latin-1"))
texts = st.lists(st.one_of(names, garbled, st.none()), min_size=1, max_size=40)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(values=texts)
def test_repair_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(repair_latin1_garbling(F.col("v"))).collect()]
    assert got == [python_repair(v) for v in values]


@SETTINGS
@given(values=st.lists(names, min_size=1, max_size=40))
def test_repair_undoes_garbling_exactly(spark, values):
    garbled_values = [v.encode("utf-8").decode("latin-1") for v in values]
    df = spark.createDataFrame([(g,) for g in garbled_values], "v string")
    got = [r[0] for r in df.select(repair_latin1_garbling(F.col("v"))).collect()]
    assert got == values


lap_texts = st.lists(
    st.one_of(
        st.builds(lambda m, s, ms: f"{m}:{s:02d}.{ms:03d}", st.integers(0, 9), st.integers(0, 99),
                  st.integers(0, 999)),
        st.text(alphabet="0123456789:.+ ", max_size=10),
        st.none(),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(values=lap_texts)
def test_lap_time_parse_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "fastest_lap_time string")
    got = [r[0] for r in df.select(lap_time_ms()).collect()]
    assert got == [python_lap_ms(v) for v in values]
