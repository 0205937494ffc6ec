"""Removal of lines and sentences that an earlier document already has.

Texts are cut into units at line breaks and after sentence ends, so that a
pasted passage is found wherever it stands. Short units repeat by chance, so they
are compared together with their neighbours, as passages of enough words.
Passages are compared by their lower-cased words alone. Of equal passages the one
in the document with the smallest id stays, there at its first place; the units
of all others are cut out, and their places in the original text are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.staging import staged
from paddock.llm.words import CODES_LOWER, LETTERS_DIGITS, NOT_SPACE, Piece, as_long, byte_class, find_words, hash_stretches, pieces
from paddock.sources.tables import read_table

#: Shorter passages are never removed: they repeat by chance.
LEAST_WORDS = 8

_STARTS = ~byte_class((0x80, 0xBF))
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True


def _units(piece: Piece) -> tuple[np.ndarray, ...]:
    """Text, first word, begin and end (characters) of each unit that has words, and the hashes of all words."""
    data, words = piece.data, find_words(piece, LETTERS_DIGITS, CODES_LOWER)
    if not len(words.text):
        return (np.zeros(0, np.int64),) * 4 + (words.hash,)
    cut = data == 10
    cut[1:] |= _ENDS[data[:-1]] & ~NOT_SPACE[data[1:]]
    begins = np.union1d(np.flatnonzero(cut) + 1, piece.borders[:-1])
    begins = begins[begins < len(data)]
    unit = np.searchsorted(begins, words.start, side="right") - 1
    first = np.flatnonzero(np.diff(unit, prepend=-1))
    unit = unit[first]
    ends = np.append(begins[1:], len(data))[unit]
    breaks = ~NOT_SPACE[data[ends - 1]]  # the break itself stays
    text, chars = words.text[first], np.concatenate([[0], np.cumsum(_STARTS[data])])
    base = chars[piece.borders[text]]
    return text, first, chars[begins[unit]] - base, chars[ends - breaks] - base, words.hash


def _passages(text: np.ndarray, borders: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last unit of the shortest passages of ``least`` words from each unit on, and up to each unit.

    Together they cover every unit of any longer passage, without reaching beyond it.
    ``borders`` has the first word of each unit, and the number of words.
    """
    units = np.arange(len(text))
    last = np.searchsorted(borders, borders[:-1] + least) - 1
    first = np.searchsorted(borders, borders[1:] - least, side="right") - 1
    onward = last < len(text)
    onward[onward] = text[last[onward]] == text[onward]
    back = first >= 0
    back[back] = (text[first[back]] == text[back]) & (last[first[back]] != units[back])
    return np.concatenate([units[onward], first[back]]), np.concatenate([last[onward], units[back]])


def repeated_passages(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Passages to remove: doc_id, ``begin`` and ``end`` in characters, ``kept_in`` (the first document that has it)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                text, word, begin, end, words = _units(piece)
                borders = np.append(word, len(words))
                first, last = _passages(text, borders, least)
                passage = hash_stretches(words, borders[first], borders[last + 1])
                text, begin, end = text[first], begin[first].astype(np.int32), end[last].astype(np.int32)
                order = np.lexsort((begin, passage, text))
                again = np.zeros(len(order), bool)
                again[1:] = (text[order][1:] == text[order][:-1]) & (passage[order][1:] == passage[order][:-1])
                earliest = np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))
                after = np.zeros(len(order), np.int32)
                after[order] = np.where(again, end[order][earliest], 0)
                doc = batch.column("doc_id").take(pa.array(piece.first + text))
                yield pa.RecordBatch.from_arrays(
                    [as_long(passage), doc, pa.array(begin), pa.array(end), pa.array(after)],
                    names=["passage", "doc_id", "begin", "end", "after"],
                )

    columns = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("doc_id is not null")
    # ``after`` is where the first equal passage of the same text ends, 0 for that one itself.
    found = staged(columns.mapInArrow(run, f"passage long, doc_id {kind}, begin int, end int, after int"), "passages")
    keepers = found.groupBy("passage").agg(F.min("doc_id").alias("kept_in"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Joined as a stored table, so that Spark can broadcast it if small and split very common passages otherwise.
    keepers = staged(keepers, "keepers")
    # A passage that overlaps its first copy in the same text must leave that copy whole.
    begin = F.expr("if(doc_id > kept_in, begin, greatest(begin, after))").alias("begin")
    return found.join(keepers, "passage").where("after > 0 or doc_id > kept_in").select("doc_id", begin, "end", "kept_in")


def without_repeats(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Every document with the units of its repeated passages cut out.

    Takes ``doc_id`` and ``text`` and returns, per row, doc_id, n_removed (units),
    removed (their begin, end and kept_in, in order), repeats_of (the distinct
    documents that had them first) and the remaining text. Null texts stay null and
    empty ones empty. Rows that share an id count as one document: what only they
    have stays in each, and units at a place removed from one are cut from all;
    rows without an id stay as they are.
    """
    spans = repeated_passages(docs, least).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end", "kept_in")).alias("removed"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column("text").to_pylist(), []
            for piece in pieces(batch.column("text")):
                of, _, begins, ends, _ = _units(piece)
                borders = np.searchsorted(of, np.arange(piece.rows + 1))
                for row in range(piece.rows):
                    found, units = batch.column("removed")[piece.first + row], {}
                    if found.is_valid:
                        begin, end = begins[borders[row] : borders[row + 1]], ends[borders[row] : borders[row + 1]]
                        first = np.searchsorted(begin, found.values.field("begin")).tolist()
                        last = np.searchsorted(end, found.values.field("end"), side="right").tolist()
                        for a, b, kept_in in zip(first, last, found.values.field("kept_in").to_pylist()):
                            for unit in range(a, b):
                                units[unit] = min(units.get(unit, kept_in), kept_in)
                    removed.append([(int(begin[u]), int(end[u]), units[u]) for u in sorted(units)])
                    if units:
                        text, parts, at = texts[piece.first + row], [], 0
                        for a, b, _ in removed[-1]:
                            parts.append(text[at:a])
                            at = b
                        texts[piece.first + row] = "".join([*parts, text[at:]])
            spots = pa.array(removed, batch.column("removed").type)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spots, pa.array(texts, pa.string())], names=["doc_id", "removed", "text"])

    joined = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(spans, "doc_id", "left").select("doc_id", "removed", "text")
    done = joined.mapInArrow(cut, f"doc_id {kind}, removed array<struct<begin:int,end:int,kept_in:{kind}>>, text string")
    return done.select(
        "doc_id", F.size("removed").cast("long").alias("n_removed"), "removed",
        F.array_sort(F.array_distinct(F.transform("removed", lambda x: x["kept_in"]))).alias("repeats_of"), "text",
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table without lines and sentences that earlier documents have."""
    return without_repeats(read_table(spark, root, "documents"))
