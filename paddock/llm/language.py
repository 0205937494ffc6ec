"""Language identification by cross-parsing.

For each language a suffix automaton is built over a bounded sample of labelled
text. A text is cut greedily into the longest phrases that occur in a
language's sample; the better the sample predicts the text, the fewer phrases
are needed. The language with the lowest cross-parsing entropy (phrases per
character times the bits that name a phrase) wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.words import byte_class, pieces
from paddock.sources.tables import read_table

UNKNOWN = "und"
#: Characters of labelled text per language, and documents they come from.
SAMPLE_CHARS, SAMPLE_DOCS = 30_000, 64
#: Distinct letters that are told apart; rarer ones count as one letter.
ALPHABET = 96
#: Characters that are parsed side by side; a phrase ends where a lane does.
LANE = 512

_BREAK, _RARE, _PAD = 0, 1, 2
_STARTS = ~byte_class((0x80, 0xBF))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


@dataclass
class Parser:
    """Transition tables by language over shared letter codes."""

    languages: list[str]
    codes: np.ndarray  # letter code of each code point below 0x10000
    size: int  # codes in use
    tables: list[np.ndarray]  # 4 * (next state * size) + phrases that end
    bits: np.ndarray

    @classmethod
    def learn(cls, samples: dict[str, str]) -> Parser:
        """From one text per language; languages without letters are left out."""
        seen = Counter(c for text in samples.values() for c in text.lower() if c.isalpha() and ord(c) < 0x10000)
        letters = {c: i + 3 for i, (c, _) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:ALPHABET])}
        codes = np.array([letters.get(c[0], _RARE) if (c := chr(i).lower())[0].isalpha() else _BREAK for i in range(0x10000)], np.uint8)
        parser = cls([], codes, len(letters) + 3, [], np.zeros(0))
        bits = []
        for language, text in sorted(samples.items()):
            coded, _, n = parser.encode(next(pieces(pa.array([text]), len(text) * 4 + 1)))
            if n.sum():
                parser.languages.append(language)
                parser.tables.append(_transitions(_automaton(coded.tolist()), parser.size))
                bits.append(np.log2(len(coded) + 1))
        parser.bits = np.array(bits)
        return parser

    def encode(self, piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Letter codes with runs of other characters as one break, text borders, letters by text."""
        points = np.frombuffer(piece.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        borders = np.concatenate([[0], np.cumsum(_STARTS[piece.data])])[piece.borders]
        coded = self.codes[np.minimum(points, 0xFFFF)]
        if len(high := np.flatnonzero(points > 0xFFFF)):
            kinds, which = np.unique(points[high], return_inverse=True)
            coded[high] = np.array([_RARE if chr(c).isalpha() else _BREAK for c in kinds.tolist()], coded.dtype)[which]
        keep = coded != _BREAK
        letters = np.diff(np.concatenate([[0], np.cumsum(keep)])[borders])
        keep[1:] |= coded[:-1] != _BREAK
        return coded[keep], np.concatenate([[0], np.cumsum(keep)])[borders], letters

    def phrases(self, coded: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Phrases by language and text."""
        lanes = -(-np.diff(borders) // LANE)
        text = np.repeat(np.arange(len(lanes)), lanes)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        start = borders[text] + nth * LANE
        length = np.minimum(borders[text + 1] - start, LANE)
        order = np.argsort(-length, kind="stable")
        text, start, length = text[order], start[order], length[order]
        live = np.searchsorted(-length, -np.arange(LANE), side="left")  # lanes longer than each step
        steps = [coded[start[: live[k]] + k].astype(np.int64) for k in range(LANE) if live[k]]
        out = np.zeros((len(self.tables), len(lanes)), np.int64)
        for i, table in enumerate(self.tables):
            state, ended = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
            for code in steps:
                n = len(code)
                code = table[state[:n] + code]
                ended[:n] += code & 3
                state[:n] = code >> 2
            out[i] = np.bincount(text, ended + (state > 0), minlength=len(lanes))
        return out

    def predict(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """By piece: first row, rows, index of the best language (-1: none), its lead, phrases per character."""
        for piece in pieces(column):
            coded, borders, letters = self.encode(piece)
            n = np.maximum(np.diff(borders), 1)
            if not self.languages:
                yield piece.first, piece.rows, np.full(piece.rows, -1), np.zeros(piece.rows), np.ones(piece.rows)
                continue
            phrases = self.phrases(coded, borders)
            entropy = phrases * self.bits[:, None] / n
            best = np.argmin(entropy, axis=0)
            first = entropy[best, np.arange(piece.rows)]
            second = np.partition(entropy, 1, axis=0)[1] if len(self.languages) > 1 else np.full(piece.rows, np.log2(SAMPLE_CHARS))
            lead = second / np.maximum(first + second, 1e-12)
            none = letters == 0
            yield piece.first, piece.rows, np.where(none, -1, best), np.where(none, 0.0, np.clip(lead, 0, 1)), phrases[best, np.arange(piece.rows)] / n


def _automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the minimal automaton that reads exactly the substrings of ``text``."""
    moves, link, longest, last = [{}], [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if longest[q] != longest[p] + 1:
                copy = len(moves)
                moves.append(dict(moves[q]))
                longest.append(longest[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    return moves


def _transitions(moves: list[dict[int, int]], size: int) -> np.ndarray:
    """The automaton as a flat table; where no phrase goes on, the next one begins with that letter."""
    table = np.full((len(moves), size), -1, np.int64)
    for state, own in enumerate(moves):
        if own:
            table[state, list(own)] = list(own.values())
    begins = np.where(table[0] < 0, 0, table[0])
    ended = 1 + (table[0] < 0)  # a letter that the sample lacks is a phrase of its own
    out = np.where(table >= 0, table * size * 4, begins * size * 4 + ended)
    out[0] = np.where(table[0] >= 0, table[0] * size * 4, 1)
    return out.astype(np.int32 if out.max() < 1 << 31 else np.int64).ravel()


def labelled_samples(docs: DataFrame) -> dict[str, str]:
    """Up to ``SAMPLE_CHARS`` characters of labelled text per language.

    They come from up to ``SAMPLE_DOCS`` documents per language with the lowest
    hashes of their ids, never from held-out ones.
    """
    labelled = docs.where(~held_out() & F.col("lang").isNotNull())
    mark = F.xxhash64("doc_id")
    chosen = (
        labelled.groupBy("lang", F.pmod(F.hash("doc_id"), F.lit(SAMPLE_DOCS)).alias("slot"))
        .agg(F.min(mark).alias("mark"))
        .select("mark")
        .toPandas()["mark"]
    )
    share = SAMPLE_CHARS // SAMPLE_DOCS * 4
    rows = labelled.where(mark.isin([int(m) for m in chosen])).select("lang", mark.alias("mark"), F.substring("text", 1, SAMPLE_CHARS)).collect()
    texts: dict[str, dict[str, int]] = {}
    for lang, order, text in rows:
        if text:  # copies of a text are one
            found = texts.setdefault(str(lang), {})
            found[text] = min(order, found.get(text, order))
    return {lang: _equal_parts(sorted(found, key=found.get)) for lang, found in sorted(texts.items())}


def _equal_parts(texts: list[str]) -> str:
    """The beginnings of all texts, ``SAMPLE_CHARS`` together; room that short ones leave goes to the others."""
    left, sizes = SAMPLE_CHARS, {}
    for k, i in enumerate(sorted(range(len(texts)), key=lambda i: len(texts[i]))):
        sizes[i] = min(len(texts[i]) + 1, left // (len(texts) - k))
        left -= sizes[i]
    return "".join(("\n" + text)[: sizes[i]] for i, text in enumerate(texts))


def identify(docs: DataFrame, parser: Parser) -> DataFrame:
    """The rows of ``docs`` with lang_pred, score and phrases_per_char.

    ``score`` is the share of the runner-up in the entropies of the two best
    languages: 0.5 is a tie (the first name wins), towards 1 a clear lead. Texts
    that are null or have no letter are ``und`` with score 0.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(parser)
    added = ["lang_pred", "score", "phrases_per_char"]
    own = [c for c in docs.columns if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            for first, rows, best, lead, rate in shared.value.predict(batch.column("text")):
                kept = batch.slice(first, rows)
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(names[best], pa.string()), pa.array(lead), pa.array(rate)], names=[*own, *added]
                )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*own).schema)
    return docs.select(*own).mapInArrow(run, f"{schema}, lang_pred string, score double, phrases_per_char double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled four fifths."""
    docs = read_table(spark, root, "documents")
    found = identify(docs.select("doc_id", "text"), Parser.learn(labelled_samples(docs)))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "phrases_per_char")
