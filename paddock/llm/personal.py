"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact patterns report the well-formed cases. A character tagger, trained on
labelled spans whose form is varied, adds cases that the patterns miss. It reads
overlapping windows; every character takes the tag of the window in which it
stands most central. All four kinds hold a digit or an @, and a tagged span
without one is dropped, so windows without either need no decoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tagger import Tagger
from paddock.llm.words import byte_class, pieces
from paddock.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits, so runs are tried once.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TELLING = byte_class((0x30, 0x39), (0x40, 0x40))

WINDOW, STRIDE = 64, 32
#: Documents that training spans are taken from, at most about so many, and rounds of training.
TRAINING_ROWS, ROUNDS = 4_000, 6
#: Least characters of an added span.
SHORTEST = 7


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        if begin < at and (domain := _DOMAIN.match(text, at + 1)):
            yield begin, domain.end()
            done = domain.end()
        at = text.find("@", at + 1)


def _luhn(digits: str) -> bool:
    total = sum(int(c) for c in digits[-1::-2]) + sum(sum(divmod(2 * int(c), 10)) for c in digits[-2::-2])
    return total % 10 == 0


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, begin and end of the well-formed cases, by kind and place."""
    out = [(0, a, b) for a, b in _emails(text)]
    # No part over 255 has more than three digits but for leading zeros.
    out += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            out.append((2, *m.span()))
    out += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return out


def _codes(text: str) -> np.ndarray:
    """ASCII characters as they are, all others as one."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 128).astype(np.int64)


def _windows(codes: np.ndarray) -> np.ndarray:
    """Begins of the windows that hold a digit or an @."""
    telling = np.flatnonzero(((codes >= 0x30) & (codes <= 0x39)) | (codes == 0x40))
    slots = np.unique(np.concatenate([telling // STRIDE - 1, telling // STRIDE]))
    return slots * STRIDE


def _cut(codes: np.ndarray, begins: np.ndarray, fill: int) -> np.ndarray:
    at = begins[:, None] + np.arange(WINDOW)
    return np.where((at >= 0) & (at < len(codes)), codes[np.clip(at, 0, len(codes) - 1)], fill)


def _varied(text: str, spans: list[tuple[int, int, int]], random: np.random.Generator) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with its spans written in other common ways, and their new places."""
    parts, out, at, length = [], [], 0, 0
    for kind, a, b in sorted(spans, key=lambda s: s[1]):
        if a < at:
            continue
        span = text[a:b]
        if random.random() < 0.5:
            span = {0: lambda s: s.replace("@", " @ "), 1: lambda s: s.replace(".", "-"), 2: lambda s: ".".join(re.findall(".{1,4}", re.sub("[ -]", "", s))), 3: lambda s: "00" + s[1:]}[kind](span)
        parts += [text[at:a], span]
        length += a - at
        out.append((kind, length, length + len(span)))
        length += len(span)
        at = b
    return "".join([*parts, text[at:]]), out


def well_formed(kind: int, span: str) -> bool:
    """Whether a span, however it is written, can be of its kind: its digits have to fit."""
    digits = "".join(c for c in span if "0" <= c <= "9")
    if kind == 0:
        name, _, domain = span.partition("@")
        return bool(name.strip()) and "." in domain.strip(" .")
    if kind == 1:
        parts = re.findall("[0-9]+", span)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == 2:
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return span.startswith(("+", "00")) and 9 <= len(digits.removeprefix("00")) <= 15


def train_tagger(texts: list[str]) -> Tagger | None:
    """Learn from the well-formed spans of some texts, half of them rewritten, and from the digits around them.

    None if the texts hold no such span: there is nothing to learn from then.
    """
    random, codes, tags = np.random.default_rng(7), [], []
    for text in texts:
        text, spans = _varied(text, exact_spans(text), random)
        points, marks = _codes(text), np.zeros(len(text), np.int64)
        for kind, a, b in spans:
            marks[a:b] = kind + 1
        begins = _windows(points)[:20]
        if len(begins):
            begins = begins + random.integers(-8, 8, len(begins))
            codes.append(_cut(points, begins, 0x20))
            tags.append(_cut(marks, begins, 0))
    if not any(t.any() for t in tags):
        return None
    tagger = Tagger(129, len(KINDS) + 1)
    tagger.train(np.concatenate(codes)[:6000], np.concatenate(tags)[:6000], ROUNDS)
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger | None) -> list[list[tuple[int, int, int]]]:
    """Kind, begin and end of the spans that the tagger finds in each text and that can be of their kind."""
    if tagger is None:
        return [[] for _ in texts]
    codes = [_codes(t) for t in texts]
    begins = [_windows(c) for c in codes]
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    owner = np.repeat(np.arange(len(texts)), [len(b) for b in begins])
    if not len(owner):
        return out
    cut = np.concatenate([_cut(c, b, 0x20) for c, b in zip(codes, begins) if len(b)])
    tags = np.concatenate([tagger.decode(cut[a : a + 4096]) for a in range(0, len(cut), 4096)])
    first = 0
    for i, own in enumerate(begins):
        mine = tags[first : first + len(own)]
        first += len(own)
        if not mine.any():
            continue
        # The middle half of each window is more central there than in its neighbours.
        slots = dict(zip((own // STRIDE).tolist(), mine))
        whole = np.zeros(len(codes[i]) + 2 * WINDOW, np.int8)
        for slot, row in slots.items():
            at = slot * STRIDE + WINDOW
            low = 0 if slot - 1 not in slots else WINDOW // 4
            high = WINDOW if slot + 1 not in slots else 3 * WINDOW // 4
            whole[at + low : at + high] = row[low:high]
        whole = whole[WINDOW : WINDOW + len(codes[i])]
        edges = np.flatnonzero(np.diff(whole, prepend=0, append=0))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            while a < b and texts[i][a].isspace():
                a += 1
            while a < b and texts[i][b - 1].isspace():
                b -= 1
            if b - a >= SHORTEST and whole[a] and well_formed(int(whole[a]) - 1, texts[i][a:b]):
                out[i].append((int(whole[a]) - 1, a, b))
    return out


def find_personal(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """doc_id and ``spans`` (kind, begin, end, exact; characters, end exclusive) of every row.

    Exact spans always stay; tagged ones are added where they touch no exact one.
    Null and empty texts have none; repeated rows are each read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    fields = [("kind", pa.int32()), ("begin", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                sums = np.concatenate([[0], np.cumsum(_TELLING[piece.data])])
                telling = np.flatnonzero(np.diff(sums[piece.borders]))
                texts = [piece.data[piece.borders[i] : piece.borders[i + 1]].tobytes().decode("utf-8", "replace") for i in telling]
                rows: list[list[dict]] = [[] for _ in range(piece.rows)]
                for i, text, tagged in zip(telling.tolist(), texts, tagged_spans(texts, shared.value)):
                    exact = exact_spans(text)
                    more = [s for s in tagged if not any(a < s[2] and s[1] < b for _, a, b in exact)]
                    rows[i] = [{"kind": k, "begin": a, "end": b, "exact": s is exact} for s in (exact, more) for k, a, b in s]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(piece.first, piece.rows), pa.array(rows, pa.list_(pa.struct(fields)))], names=["doc_id", "spans"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    found = texts.mapInArrow(run, f"doc_id {kind}, spans array<struct<kind:int,begin:int,end:int,exact:boolean>>")
    return found.select("doc_id", F.array_sort("spans").alias("spans"))


def training_texts(docs: DataFrame) -> list[str]:
    """Texts with a digit or @ around their first ones: about ``TRAINING_ROWS``, chosen by the hash of their id."""
    part = min(1.0, TRAINING_ROWS / max(docs.count(), 1))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(part * (1 << 20)))
    place = F.regexp_instr("text", F.lit(r"[0-9@]"))
    rows = chosen.where(place > 0).select("doc_id", F.substring(F.col("text"), F.greatest(F.lit(1), place - 100), F.lit(1000))).collect()
    return [r[1] for r in sorted(rows, key=lambda r: str(r[0]))]


def _joined(spans: Column) -> Column:
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["begin"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: exact cases by kind, their digest, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_personal(docs, train_tagger(training_texts(docs)))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["exact"] & (s["kind"] == kind))).cast("long")
    exact = F.filter("spans", lambda s: s["exact"])
    return found.select(
        "doc_id", *(of(i).alias(f"n_{k}") for i, k in enumerate(KINDS)),
        F.sha2(_joined(exact).cast("binary"), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
    )
