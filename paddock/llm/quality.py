"""Quality rules applied as a short-circuit cascade.

The rules run in order of rejections per cost, both measured on a small sample
first: a rule sees only the documents that all earlier rules passed, and counts
are made only for those. The order changes the cost, never the verdict, because
a document is kept only if every rule passes it. ``only_good`` filters a table
this way; ``judge`` reports five exact counts and a verdict for every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.words import CODES_EXACT, NOT_SPACE, Piece, Words, byte_class, find_words, hash_spans, pieces, runs_of_words
from paddock.sources.tables import read_table

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
CONTINUES = byte_class((0x80, 0xBF))
LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
CAPITALS = byte_class((0x41, 0x5A))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Words in a window that must not come back within one text.
WINDOW = 8


@dataclass
class Texts:
    """Some texts with their words; counts are made when a rule first asks for them."""

    piece: Piece
    words: Words
    made: dict[str, np.ndarray] = field(default_factory=dict)
    #: Array elements that counts have gone through so far; sorts count once per halving.
    work: int = 0

    @classmethod
    def of(cls, piece: Piece) -> Texts:
        return cls(piece, find_words(piece, NOT_SPACE))

    def count(self, name: str) -> np.ndarray:
        if name not in self.made:
            self.made[name] = getattr(self, f"_{name}")()
        return self.made[name]

    def only(self, rows: np.ndarray) -> Texts:
        """The same for some of the texts, with the counts made so far."""
        lengths = np.diff(self.piece.borders)[rows]
        borders = np.concatenate([[0], np.cumsum(lengths)])
        keep = np.zeros(self.piece.rows, bool)
        keep[rows] = True
        shift = np.zeros(self.piece.rows, np.int64)
        shift[rows] = borders[:-1] - self.piece.borders[:-1][rows]
        number = np.cumsum(keep) - 1
        of, w = keep[self.words.text], self.words
        moved = shift[w.text[of]]
        data = self.piece.data[np.repeat(keep, np.diff(self.piece.borders))]
        words = Words(number[w.text[of]], w.start[of] + moved, w.end[of] + moved, w.hash[of])
        return Texts(Piece(self.piece.first, data, borders), words, {k: v[rows] for k, v in self.made.items()})

    def bytes_in(self, table: np.ndarray) -> np.ndarray:
        """Bytes of each text that are in the table."""
        self.work += len(self.piece.data)
        sums = np.concatenate([[0], np.cumsum(table[self.piece.data])])
        return np.diff(sums[self.piece.borders])

    def repeats(self, text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Masks of values equal to an earlier one of their text, and of those found twice or more."""
        self.work += len(text) * max(1, len(text).bit_length())
        return _repeats(text, value)

    def _n_words(self) -> np.ndarray:
        self.work += len(self.words.text)
        return np.bincount(self.words.text, minlength=self.piece.rows)

    def _word_chars(self) -> np.ndarray:
        return self.bytes_in(NOT_SPACE & ~CONTINUES)

    def _n_symbols(self) -> np.ndarray:
        return self.bytes_in(SYMBOLS)

    def _n_lines(self) -> np.ndarray:
        return np.bincount(self._lines()[0], minlength=self.piece.rows)

    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of each line that holds a word."""
        breaks = np.zeros(256, bool)
        breaks[10] = True
        self.work += len(self.piece.data)
        lines = find_words(self.piece, ~breaks)
        full = np.searchsorted(self.words.start, lines.end) > np.searchsorted(self.words.start, lines.start)
        return lines.text[full], lines.hash[full]

    def _n_dup_lines(self) -> np.ndarray:
        text, line = self._lines()
        return np.bincount(text[self.repeats(text, line)[0]], minlength=self.piece.rows)

    def _n_repeat_words(self) -> np.ndarray:
        window, at = runs_of_words(self.words.hash, self.words.text, WINDOW)
        twice = at[self.repeats(self.words.text[at], window)[1]]
        marks = np.zeros(len(self.words.text) + 1, np.int64)
        marks[twice] += 1
        np.subtract.at(marks, twice + WINDOW, 1)
        return np.bincount(self.words.text[np.cumsum(marks[:-1]) > 0], minlength=self.piece.rows)


def _repeats(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of values equal to an earlier one of their text, and of those found twice or more."""
    order = np.lexsort((value, text))
    same = (text[order][1:] == text[order][:-1]) & (value[order][1:] == value[order][:-1])
    later, any_ = np.zeros(len(text), bool), np.zeros(len(text), bool)
    later[order[1:][same]] = True  # the sort is stable, so the first of equals is the earliest
    any_[order[1:][same]] = any_[order[:-1][same]] = True
    return later, any_


@dataclass(frozen=True)
class Rule:
    """Rejects the texts for which ``fails`` is true."""

    name: str
    fails: Callable[[Texts], np.ndarray]


def few_words(t: Texts) -> np.ndarray:
    return t.count("n_words") < 20


def repeated_windows(t: Texts) -> np.ndarray:
    return 100 * t.count("n_repeat_words") > 30 * t.count("n_words")


def many_symbols(t: Texts) -> np.ndarray:
    return 10 * t.count("n_symbols") > 3 * t.count("n_words")


def odd_word_length(t: Texts) -> np.ndarray:
    words, chars = t.count("n_words"), t.count("word_chars")
    return (chars < 2 * words) | (chars > 15 * words)


def repeated_lines(t: Texts) -> np.ndarray:
    return 100 * t.count("n_dup_lines") > 30 * np.maximum(t.count("n_lines"), 1)


def few_letters(t: Texts) -> np.ndarray:
    return 2 * t.bytes_in(LETTERS & ~CONTINUES) < t.count("word_chars")


def shouting(t: Texts) -> np.ndarray:
    return 2 * t.bytes_in(CAPITALS) > t.count("word_chars")


BASE_RULES = [Rule("few_words", few_words), Rule("repeated_windows", repeated_windows)]
RULES = [
    *BASE_RULES,
    Rule("many_symbols", many_symbols),
    Rule("odd_word_length", odd_word_length),
    Rule("repeated_lines", repeated_lines),
    Rule("few_letters", few_letters),
    Rule("shouting", shouting),
]


def ordered_rules(sample: Sequence[str | None], rules: Sequence[Rule] = RULES, made: Sequence[str] = ()) -> list[Rule]:
    """The rules by rejections per cost on the sample, most first; ties keep their order.

    Costs are the array elements that a rule goes through, as if it came first but
    the counts ``made`` were there already. Unlike clock time they are the same in
    every run, so reruns name the same rule for a text that breaks several.
    """
    cost, rejected = np.zeros(len(rules)), np.zeros(len(rules))
    for piece in pieces(pa.array(sample, pa.string())):
        known = Texts.of(piece)
        for name in made:
            known.count(name)
        for i, rule in enumerate(rules):
            texts = Texts(piece, known.words, dict(known.made))
            rejected[i] += rule.fails(texts).sum()
            cost[i] += texts.work + piece.rows
    return [rules[i] for i in np.argsort(-rejected / np.maximum(cost, 1), kind="stable")]


def cascade(texts: Texts, rules: Sequence[Rule]) -> np.ndarray:
    """For each text the index of the rule that rejected it, or -1 if all passed."""
    verdict, left = np.full(texts.piece.rows, -1), np.arange(texts.piece.rows)
    for i, rule in enumerate(rules):
        fails = rule.fails(texts)
        if fails.any():
            verdict[left[fails]] = i
            left, texts = left[~fails], texts.only(np.flatnonzero(~fails))
        if not len(left):
            break
    return verdict


def _first_texts(docs: DataFrame, rows: int) -> list[str | None]:
    """Texts to order the rules by. The first ones do: a fair draw would read the whole table once more."""
    return [r[0] for r in docs.select(F.col("text").cast("string")).limit(rows).toLocalIterator()]


def only_good(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500) -> DataFrame:
    """The rows whose ``text`` passes every rule, with all their columns.

    No count is made for a text that a cheaper rule has rejected. Null and empty
    texts have no words and go; repeated rows are judged each; an empty table
    stays empty. Other columns are passed on as they are, whatever their names.
    """
    ranked = ordered_rules(_first_texts(docs, sample_rows), rules)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(place).cast(pa.string())):
                good = np.flatnonzero(cascade(Texts.of(piece), ranked) < 0)
                yield batch.take(pa.array(piece.first + good))

    return docs.mapInArrow(run, docs.schema)


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500) -> DataFrame:
    """Exact counts, the verdict and the rejecting rule of every document.

    Takes ``doc_id`` and ``text`` (others are ignored) and returns one row per
    row: doc_id, the counts, base_failed, kept and rejected_by (null if kept).
    A null or empty text has no words and is rejected; repeated rows are judged
    each; an empty table gives an empty result. Only the order of the rules
    comes from a sample of at most ``sample_rows`` texts. The counts are reported
    for every text, so here the rules save only what they need beyond them.
    """
    ranked = ordered_rules(_first_texts(docs, sample_rows), rules, COUNTS)
    names = [r.name for r in ranked]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                texts = Texts.of(piece)
                counts = [texts.count(c) for c in COUNTS]
                base = np.logical_or.reduce([r.fails(texts) for r in BASE_RULES])
                verdict = cascade(texts, ranked)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(piece.first, piece.rows),
                        *(pa.array(c.astype(np.int64)) for c in counts),
                        pa.array(base),
                        pa.array(~base & (verdict < 0)),
                        pa.array([None if v < 0 else names[v] for v in verdict], pa.string()),
                    ],
                    names=["doc_id", *COUNTS, "base_failed", "kept", "rejected_by"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, {counts}, base_failed boolean, kept boolean, rejected_by string"
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document of the ``documents`` table."""
    return judge(read_table(spark, root, "documents").select("doc_id", F.col("text").cast("string").alias("text")))
