"""Benchmark passages in training documents, found through a positional index.

The corpus is indexed once: each segment of documents stores, per distinct
word, the sorted positions at which it stands. A passage is looked up by its
rarest word in the segment; the position lists of its other words, shifted by
their place in the passage, are intersected from rare to common, so frequent
words only confirm the few places that are left. Segments hold whole documents
and are searched independently, whatever words are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.staging import staged
from paddock.llm.words import CODES_LOWER, LETTERS_DIGITS, find_words, pieces
from paddock.sources.tables import read_table

#: Words in a window; an item with fewer words is one window.
WINDOW = 13
#: Bytes of text in a segment of the index, unless one text is longer.
SEGMENT_BYTES = 2 << 20
#: Bytes of item texts that are searched for at once.
BLOCK_BYTES = 4 << 20

_INDEX = "segment long, docs array<{kind}>, borders binary, terms binary, heads binary, positions binary"
_MATCHES = "segment long, row int, item_id string, exact boolean, first_word int, end_word int"


def build_index(docs: DataFrame, name: str = "positional-index") -> DataFrame:
    """Write the positional index of ``doc_id`` and ``text`` to the shared folder.

    Words are runs of letters and digits with A-Z lower-cased; null and empty
    texts have none but stay in the index. Each row is a segment.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in pieces(batch.column("text"), SEGMENT_BYTES):
                words = find_words(piece, LETTERS_DIGITS, CODES_LOWER)
                order = np.argsort(words.hash, kind="stable")
                terms, heads = np.unique(words.hash[order], return_index=True)
                docs = batch.column("doc_id").slice(piece.first, piece.rows)
                parts = [words.borders(piece.rows).astype(np.int32), terms, np.append(heads, len(order)).astype(np.int32), order.astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number], pa.int64()),
                        pa.ListArray.from_arrays(pa.array([0, piece.rows], pa.int32()), docs),
                        *(pa.array([p.tobytes()], pa.binary()) for p in parts),
                    ],
                    names=["segment", "docs", "borders", "terms", "heads", "positions"],
                )
                number += 1

    return staged(docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, _INDEX.format(kind=kind)), name)


@dataclass
class Windows:
    """Windows of item words: a row of word hashes each, in use up to ``length``."""

    items: list[str | None]
    item: np.ndarray
    length: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[str | None, str | None]], width: int) -> Windows:
        items, lengths, terms = [], [], []
        for piece in pieces(pa.array([t for _, t in rows], pa.string())):
            words = find_words(piece, LETTERS_DIGITS, CODES_LOWER)
            at = words.borders(piece.rows)
            for i in range(piece.rows):
                own = words.hash[at[i] : at[i + 1]]
                n = min(len(own), width)
                for a in range(len(own) - n + 1 if n else 0):
                    items.append(piece.first + i)
                    lengths.append(n)
                    terms.append(np.pad(own[a : a + n], (0, width - n)))
        shape = (len(terms), width)
        return cls([i for i, _ in rows], np.array(items, np.int64), np.array(lengths, np.int64), np.array(terms, np.uint64).reshape(shape))


def _search(windows: Windows, borders, terms, heads, positions, slop: int):
    """Windows that occur in a segment: window, first word, and whether word for word."""
    none = np.zeros(0, np.int64)
    if not len(terms) or not len(windows.item):
        return none, none, none.astype(bool)
    width = windows.terms.shape[1]
    used = np.arange(width) < windows.length[:, None]
    term = np.minimum(np.searchsorted(terms, windows.terms), len(terms) - 1)
    there = np.flatnonzero(((terms[term] == windows.terms) | ~used).all(axis=1))
    term, used = term[there], used[there]
    count = np.where(used, np.diff(heads)[term], np.iinfo(np.int32).max)
    order = np.argsort(count, axis=1, kind="stable")  # rarest first, unused places last
    rarest = order[:, 0]
    rows = np.arange(len(there))
    lists = term[rows, rarest]
    n = (heads[lists + 1] - heads[lists]).astype(np.int64)
    which = np.repeat(rows, n)
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    start = positions[heads[lists][which] + nth].astype(np.int64) - rarest[which]
    keys = (np.repeat(np.arange(len(terms)), np.diff(heads)) << 32) + positions  # sorted by word, then place
    length = windows.length[there]
    doc = np.searchsorted(borders, np.maximum(start, 0), side="right") - 1
    fits = (start >= 0) & (start + length[which] <= borders[np.minimum(doc + 1, len(borders) - 1)])
    which, start = which[fits], start[fits]
    exact = np.ones(len(which), bool)
    for j in range(1, width):
        place = order[which, j]
        wanted = (term[which, place].astype(np.int64) << 32) + start + place
        near = keys[np.minimum(np.searchsorted(keys, wanted - slop), len(keys) - 1)]
        hit = (near >= wanted - slop) & (near <= wanted + slop)
        same = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted if slop else hit
        unused = j >= length[which]
        exact &= same | unused
        keep = hit | unused
        which, start, exact = which[keep], start[keep], exact[keep]
    return there[which], start, exact


def find_items(index: DataFrame, items: DataFrame, width: int = WINDOW, slop: int = 0) -> DataFrame:
    """Places in the indexed documents where windows of ``item_id``, ``text`` occur.

    One row per document, item and unbroken stretch of matching windows:
    segment and row of the document in the index, item_id as text, ``exact``
    (word for word) and the stretch of words. With ``slop``, windows whose words
    all stand within that many words of their place are also returned, as not
    exact. Items are read in blocks of bounded size, each searched for in all
    segments.
    """
    spark = index.sparkSession
    found = None
    for block in _blocks(items):
        shared = spark.sparkContext.broadcast(Windows.of(block, width))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    r = batch.slice(i, 1).to_pylist()[0]
                    borders, heads, positions = (np.frombuffer(r[k], np.int32) for k in ("borders", "heads", "positions"))
                    which, start, exact = _search(shared.value, borders, np.frombuffer(r["terms"], np.uint64), heads, positions, slop)
                    yield _stretches(r["segment"], shared.value, borders, which, start, exact)

        columns = index.select("segment", "borders", "terms", "heads", "positions")
        part = columns.mapInArrow(run, _MATCHES)
        found = part if found is None else found.union(part)
    return spark.createDataFrame([], _MATCHES) if found is None else found


def _blocks(items: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    block, size = [], 0
    for item, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        block.append((item, text))
        size += len(text or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _stretches(segment: int, windows: Windows, borders, which, start, exact) -> pa.RecordBatch:
    """Overlapping or touching windows of one item and document as one row."""
    row = np.searchsorted(borders, start, side="right") - 1
    item, end = windows.item[which], start + windows.length[which]
    order = np.lexsort((start, exact, item, row))
    row, item, exact, start, end = (x[order] for x in (row, item, exact, start, end))
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (exact[1:] != exact[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row))[: len(first)] - 1
    base = borders[row[first]]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(first), segment, np.int64)),
            pa.array(row[first].astype(np.int32)),
            pa.array([windows.items[i] for i in item[first]], pa.string()),
            pa.array(exact[first]),
            pa.array((start[first] - base).astype(np.int32)),
            pa.array((end[last] - base).astype(np.int32)),
        ],
        names=["segment", "row", "item_id", "exact", "first_word", "end_word"],
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Segment, row, doc_id and n_words of every document in the index."""
    kind = index.schema["docs"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, segment in enumerate(batch.column("segment").to_pylist()):
                docs = batch.column("docs")[i].values
                borders = np.frombuffer(batch.column("borders")[i].as_py(), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(docs), segment, np.int64)), pa.array(np.arange(len(docs), dtype=np.int32)), docs, pa.array(np.diff(borders).astype(np.int64))],
                    names=["segment", "row", "doc_id", "n_words"],
                )

    return index.select("segment", "docs", "borders").mapInArrow(run, f"segment long, row int, doc_id {kind}, n_words long")


def contamination(docs: DataFrame, items: DataFrame, width: int = WINDOW, slop: int = 0) -> DataFrame:
    """How much of every document repeats benchmark items.

    One row per document row: doc_id, n_words, n_hit (words inside windows that
    occur), n_items, items_sha256 (of the sorted, comma-joined item ids),
    contaminated (at least a twentieth of the words are hit) and n_near: further items of which
    a window occurs with its words up to ``slop`` places away, as after a word was added or
    left out. Documents and items
    without words match nothing; items without an id count as hits but aren't
    listed; items that share an id count once.
    """
    index = build_index(docs)
    found = find_items(index, items, width, slop)
    # Words covered by stretches: each adds what lies beyond the furthest end before it.
    before = Window.partitionBy("segment", "row").orderBy("first_word", "end_word").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("end_word") - F.greatest("first_word", F.coalesce(F.max("end_word").over(before), F.lit(0))))
    hits = (
        found.where("exact")
        .withColumn("covered", covered)
        .groupBy("segment", "row")
        .agg(F.sum("covered").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    near = found.where("not exact").groupBy("segment", "row").agg(F.collect_set("item_id").alias("near"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    ids, near_ids = (F.coalesce(c, F.array().cast("array<string>")) for c in ("items", "near"))
    return (
        indexed_documents(index)
        .join(hits, ["segment", "row"], "left")
        .join(near, ["segment", "row"], "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.size(ids).cast("long").alias("n_items"),
            F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
            ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
            F.size(F.array_except(near_ids, ids)).cast("long").alias("n_near"),
        )
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """``contamination`` of the ``documents`` table by the ``benchmark`` table, with near matches."""
    return contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), slop=1)
