"""Secrets in texts: known forms, and strings that are too random to be text.

Three known forms are always reported: assignments to names such as
``password``, cloud access keys, and long hexadecimal strings. All other long
strings go through tests of randomness for the encoding their characters
suggest. The null hypothesis is ordinary text; strings are reported so that
within each class of lengths the expected share of false findings, over the
whole corpus, stays below ``FALSE_SHARE``. Strings without digits have classes
of their own, as long words and joined names are among them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.staging import leaves_result, staged
from paddock.llm.words import Piece, byte_class, find_words, pieces
from paddock.operators.dividing import divided
from paddock.sources.tables import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
KINDS = ["assign", "access", "hex", "random"]
#: What a text that holds an assignment or access key must contain, lower-cased.
_NEEDLES = [b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey", b"akia"]

SHORTEST = 20
FALSE_SHARE = 0.001
#: Lower ends of the length classes; the classes of strings without digits follow those of the others.
LENGTHS = np.array([20, 28, 40, 64, 128])
GROUPS = 2 * len(LENGTHS)
#: p-values are kept as steps of a tenth of a decade, up to ``MOST``.
STEPS, MOST = 10, 300
#: Less likely strings than this are candidates.
CANDIDATE = 0.01

_HEX = byte_class((0x30, 0x39), (0x61, 0x66))
_ENCODED = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x2B, 0x2B), (0x2F, 0x2F), (0x2D, 0x2D), (0x5F, 0x5F), (0x3D, 0x3D))
_STARTS = ~byte_class((0x80, 0xBF))
_CASE = np.zeros(256, np.int8)  # 1 lower, 2 upper, 3 digit
_CASE[0x61:0x7B], _CASE[0x41:0x5B], _CASE[0x30:0x3A] = 1, 2, 3
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: How much more concentrated the letters of ordinary text are than even ones, by encoding size.
_TEXT_EXCESS = {16: 0.6, 36: 1.4, 64: 3.2}
#: Chance that the next letter of ordinary text is of another kind (case or digit).
_TEXT_CHANGES = 0.1


def _normal_below(z: np.ndarray) -> np.ndarray:
    """Standard normal distribution function, accurate enough in the far tail for ranking."""
    x = np.abs(z)
    t = 1 / (1 + 0.2316419 * x)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = np.exp(-x * x / 2) / np.sqrt(2 * np.pi) * series
    return np.where(z < 0, tail, 1 - tail)


def randomness(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """p-value of each byte span under the hypothesis that it is ordinary text.

    Small values mean that its characters are too even (chi-squared) and change
    their kind too often (runs) for text, or without digits mix both cases too
    evenly. Strings whose neighbouring characters are correlated, as in counters
    or repeated patterns, get 1.
    """
    if not len(start):
        return np.zeros(0)
    n = end - start
    which = np.repeat(np.arange(len(n)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + start[which]
    byte, case = data[at], _CASE[data[at]]
    of = lambda mask: np.bincount(which[mask], minlength=len(n))
    upper, lower, digits, hexes = of(case == 2), of(case == 1), of(case == 3), of(_HEX[_LOWER[byte]])
    size = np.where((hexes == n) & ((upper == 0) | (lower == 0)), 16, np.where((upper == 0) | (lower == 0), 36, 64))
    pairs, counts = np.unique(which * 256 + byte, return_counts=True)
    squares = np.bincount(pairs // 256, counts.astype(float) ** 2, minlength=len(n))
    even = size / n * squares - n
    excess = n * np.select([size == k for k in _TEXT_EXCESS], list(_TEXT_EXCESS.values()))
    p_even = _normal_below((even - (size - 1 + excess)) / np.sqrt(2 * (size - 1 + 2 * excess)))

    inner = which[1:] == which[:-1]
    changes = np.bincount(which[1:][inner & (case[1:] != case[:-1]) & (case[1:] > 0) & (case[:-1] > 0)], minlength=len(n))
    # Names joined from capitalised words change twice at each word; without digits the letters of the rarer case count.
    changes = np.where(digits > 0, changes, np.minimum(upper, lower))
    expected = (n - 1) * _TEXT_CHANGES
    p_runs = _normal_below((expected - changes + 0.5) / np.sqrt(expected * (1 - _TEXT_CHANGES)))
    log = np.log(np.maximum(p_even, 1e-150)) + np.log(np.maximum(p_runs, 1e-150))
    p = np.exp(log) * (1 - log)  # Fisher's combination of two tests

    value = byte.astype(float)
    mean = np.bincount(which, value, minlength=len(n)) / n
    off = value - mean[which]
    spread = np.bincount(which, off * off, minlength=len(n))
    serial = np.bincount(which[1:][inner], (off[1:] * off[:-1])[inner], minlength=len(n)) / np.maximum(spread, 1e-9)
    random = (np.abs(serial) * np.sqrt(n) < 4) & (spread > 0) & (digits < n)
    return np.where(random, np.minimum(p, 1), 1.0)


def _known(piece: Piece) -> Iterator[tuple[int, int, int, int]]:
    """Text, kind, begin and end (in characters) of the known forms but hexadecimal strings."""
    lowered = _LOWER[piece.data].tobytes()
    found: set[int] = set()
    for needle in _NEEDLES:
        at = lowered.find(needle)
        while at >= 0:
            text = int(np.searchsorted(piece.borders, at, side="right")) - 1
            found.add(text)
            at = lowered.find(needle, int(piece.borders[text + 1]))
    for text in sorted(found):
        whole = piece.data[piece.borders[text] : piece.borders[text + 1]].tobytes().decode("utf-8", "replace")
        for m in ASSIGN.finditer(whole):
            if len(m[2]) >= 8:
                yield text, 0, *m.span()
        for m in ACCESS.finditer(whole):
            if len(m[0]) >= 16:
                yield text, 1, *m.span()


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Known spans of each text, strings that may be random with their class and step, and tests by class."""
    for batch in batches:
        for piece in pieces(batch.column("text")):
            chars = np.concatenate([[0], np.cumsum(_STARTS[piece.data])])
            spans: list[list[dict]] = [[] for _ in range(piece.rows)]

            def add(text, kind, begin, end, group=0, step=0):
                spans[text].append({"begin": begin, "end": end, "kind": kind, "group": group, "step": step})

            for text, kind, begin, end in _known(piece):
                add(text, kind, begin, end)
            runs = find_words(piece, _HEX)
            far = runs.end - runs.start >= 32
            for text, a, b in zip(runs.text[far].tolist(), runs.start[far], runs.end[far]):
                add(text, 2, int(chars[a] - chars[piece.borders[text]]), int(chars[b] - chars[piece.borders[text]]))
            runs = find_words(piece, _ENCODED)
            far = runs.end - runs.start >= SHORTEST
            text, start, end = runs.text[far], runs.start[far], runs.end[far]
            p = randomness(piece.data, start, end)
            digits = np.concatenate([[0], np.cumsum(_CASE[piece.data] == 3)])
            group = np.searchsorted(LENGTHS, end - start, side="right") - 1 + len(LENGTHS) * (digits[start] == digits[end])
            tests = np.zeros((piece.rows, GROUPS), np.int64)
            np.add.at(tests, (text, group), 1)
            for i in np.flatnonzero(p < CANDIDATE).tolist():
                base = chars[piece.borders[text[i]]]
                step = min(int(-np.log10(max(p[i], 1e-300)) * STEPS), MOST)
                add(int(text[i]), 3, int(chars[start[i]] - base), int(chars[end[i]] - base), int(group[i]), step)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(piece.first, piece.rows),
                    pa.array(spans, pa.list_(pa.struct([(k, pa.int32()) for k in ("begin", "end", "kind", "group", "step")]))),
                    pa.array(list(tests), pa.list_(pa.int64())),
                ],
                names=["doc_id", "spans", "tests"],
            )


def _limits(found: DataFrame) -> list[int]:
    """By class the least step that keeps the share of false findings (Benjamini and Hochberg)."""
    tests = found.agg(*(F.coalesce(F.sum(F.col("tests")[g]), F.lit(0)) for g in range(GROUPS))).first()
    steps = found.select(F.explode("spans").alias("s")).where("s.kind = 3").groupBy("s.group", "s.step").count().collect()
    limits = []
    for g, total in enumerate(tests):
        passed, limit = 0, MOST + 1
        for step, n in sorted(((r["step"], r["count"]) for r in steps if r["group"] == g), reverse=True):
            passed += n
            if total * 10 ** (-step / STEPS) <= FALSE_SHARE * passed:
                limit = step
        limits.append(limit)
    return limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` (begin, end, kind; characters, end exclusive) of every row of ``doc_id``, ``text``.

    Kinds are those of ``KINDS`` by number. Random strings that touch a known
    form are not repeated. Null and empty texts have no spans; repeated rows are
    each scanned and each count as tests.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _scan, f"doc_id {kind}, spans array<struct<begin:int,end:int,kind:int,group:int,step:int>>, tests array<long>"
    )
    found = staged(found, "strings")
    limits = F.array(*(F.lit(x) for x in _limits(found)))
    known = F.filter("spans", lambda s: s["kind"] < 3)
    random = F.filter(
        "spans",
        lambda s: (s["kind"] == 3)
        & (s["step"] >= F.get(limits, s["group"]))
        & ~F.exists(known, lambda k: (k["begin"] < s["end"]) & (s["begin"] < k["end"])),
    )
    spans = F.transform(F.concat(known, random), lambda s: F.struct(s["begin"].alias("begin"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", F.array_sort(spans).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as kind:begin:end, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["begin"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document of the ``documents`` table."""
    found = find_secrets(read_table(spark, root, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(of(i).alias(f"n_{KINDS[i]}") for i in range(3)),
        F.sha2(span_text(F.filter("spans", lambda s: s["kind"] < 3)).cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )


@leaves_result
def _places(docs: DataFrame) -> DataFrame:
    """The sorted spans of each id that has any."""
    found = find_secrets(docs).where(F.size("spans") > 0)
    return found.groupBy("doc_id").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("_spans"))


def redact(docs: DataFrame, mark: str = "<secret>") -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` replaced by ``mark``.

    Rows that share an id are cut at the places of each of them.
    """
    spans = _places(docs)
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        between = F.substring("text", done["at"] + 1, F.greatest(F.lit(0), span["begin"] - done["at"]))
        fresh = F.when(span["begin"] >= done["at"], F.concat(between, F.lit(mark))).otherwise(F.lit(""))
        return F.struct(F.concat(done["text"], fresh).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    cut = F.aggregate("_spans", start, step, lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text"))))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut)
    some, others = divided(docs, spans, "doc_id")
    return some.join(spans, "doc_id", "left").withColumn("text", text).select(*docs.columns).union(others)
