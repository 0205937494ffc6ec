"""Column expressions used across the jobs. All are Spark built-ins, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def driver_name(given: str = "given_name", family: str = "family_name") -> Column:
    """Display name: given name, a space, family name; null if either is null.

    ``concat`` (not ``concat_ws``) so that a missing part gives null.
    """
    return F.concat(F.col(given), F.lit(" "), F.col(family))


def date_key(date_col: str = "race_date") -> Column:
    """A date written as eight digits, e.g. 20210328."""
    return F.date_format(F.col(date_col), "yyyyMMdd")


# A lap time as M:SS.mmm (minutes, two-digit seconds, milliseconds).
LAP_TIME_PATTERN = r"^(\d+):(\d{2})\.(\d{3})\z"


def lap_time_ms(text_col: str = "fastest_lap_time") -> Column:
    """Milliseconds of an 'M:SS.mmm' lap time; null for null or other text."""
    c = F.col(text_col)
    ok = c.rlike(LAP_TIME_PATTERN)
    minutes = F.regexp_extract(c, LAP_TIME_PATTERN, 1).cast("bigint")
    seconds = F.regexp_extract(c, LAP_TIME_PATTERN, 2).cast("bigint")
    millis = F.regexp_extract(c, LAP_TIME_PATTERN, 3).cast("bigint")
    return F.when(ok, minutes * 60000 + seconds * 1000 + millis)


def is_classified(text_col: str = "position_text") -> Column:
    """True when the position text is made only of digits (a classified finish)."""
    return F.coalesce(F.col(text_col).rlike(r"^[0-9]+\z"), F.lit(False))


def decade(season_col: str = "season") -> Column:
    c = F.col(season_col)
    return (c - F.pmod(c, F.lit(10))).cast("int")


def is_win() -> Column:
    return F.col("position") == 1


def is_podium() -> Column:
    return F.col("position").isin(1, 2, 3)


def is_pole() -> Column:
    return F.col("grid") == 1


def count_where(predicate: Column) -> Column:
    """Rows meeting a predicate; 0 (not null) when none do."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def repair_latin1_garbling(text: Column) -> Column:
    """Undo UTF-8 text that was decoded as Latin-1 (e.g. 'Ã©' back to 'é').

    Applied when every character fits in one Latin-1 byte, at least one is
    outside ASCII, and those bytes form valid UTF-8; anything else is returned
    unchanged, so ASCII text and already-correct text never change.
    """
    only_latin1 = text.rlike("^[\\x{00}-\\x{FF}]*\\z")
    has_high = text.rlike("[\\x{80}-\\x{FF}]")
    as_utf8 = F.encode(text, "ISO-8859-1").cast("string")
    candidate = F.when(only_latin1 & has_high, as_utf8)
    return F.when(
        candidate.isNotNull() & F.is_valid_utf8(candidate), candidate
    ).otherwise(text)


GARBLE_MARKERS = ("Ã", "Â")


def looks_garbled(*cols: str) -> Column:
    """True when any of the text columns holds a typical Latin-1 garbling marker
    (U+00C3 or U+00C2)."""
    hits = [F.coalesce(F.col(c).contains(m), F.lit(False)) for c in cols for m in GARBLE_MARKERS]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out
