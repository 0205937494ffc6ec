"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

Each word is cut into as few pieces as possible and, among those ways, where the
sum of the scores is highest (Viterbi). Vocabularies made by merging pairs have
their own cutting order, so their own encoder can cut a word differently; both
ways decode to the same text. Distinct words of a batch are encoded once. Their
substrings are looked up by hash in the sorted piece keys, and words of like
length advance together: one vectorised maximum per step finds the best last
piece of every prefix.
Characters without a piece become byte pieces, so every text can be restored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.words import CODES_EXACT, Piece, hash_spans, mix, pieces, _powers
from paddock.sources.tables import read_table

#: Bytes of text encoded at once.
BATCH_BYTES = 4 << 20
#: Words of up to so many bytes advance together, byte by byte; longer ones one at a time.
_GROUPS = (12, 24, 64, 256)
_FILTER_BITS = 20
_SPACE, _LINE = 0x20, 0x0A
#: Taken off for every piece: fewer pieces win, and among equally many the scores decide.
PIECE_COST = 1e5
#: A byte piece costs more than any chain of others.
_BYTE_SCORE = -1e8
_MARK = "▁"
_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_FORWARD, _BACK = _powers(_BASE, 1 << 16), _powers(pow(_BASE, -1, 1 << 64), 1 << 16)


@dataclass
class Vocabulary:
    """Pieces sorted by the hash of their bytes, a leading space standing for the word mark."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    lengths: np.ndarray  # byte lengths that occur
    bytes_: np.ndarray  # id of each byte piece
    text: list[bytes]  # by id
    filter: np.ndarray  # whether any key begins with these bits

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """From a SentencePiece model file."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        text, single, usable = [b""] * n, np.full(256, model.unk_id(), np.int32), []
        for i in range(n):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                text[i] = bytes([int(name[3:5], 16)])
                single[text[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                text[i] = name.replace(_MARK, " ").encode()
                if _MARK not in name[1:]:
                    usable.append(i)
        data = np.frombuffer(b"".join(text[i] for i in usable), np.uint8)
        length = np.array([len(text[i]) for i in usable])
        end = np.cumsum(length)
        keys = hash_spans(data, end - length, end, CODES_EXACT)
        order = np.argsort(keys)
        ids = np.array(usable, np.int32)
        scores = np.array([model.get_score(i) - PIECE_COST for i in usable])
        begins = np.zeros(1 << _FILTER_BITS, bool)
        begins[keys >> _U64(64 - _FILTER_BITS)] = True
        return cls(keys[order], ids[order], scores[order], np.unique(length), single, text, begins)

    def encode(self, piece: Piece) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a piece, and where each text begins among them."""
        sizes = np.diff(piece.borders)
        full = sizes > 0
        # Every text that isn't empty gets a leading space, as words in its middle have.
        borders = np.concatenate([[0], np.cumsum(sizes + full)])
        data = np.full(borders[-1], _SPACE, np.uint8)
        data[np.arange(len(piece.data)) + np.repeat(np.cumsum(full), sizes)] = piece.data
        begins = (data == _SPACE) | (data == _LINE)
        begins[1:] |= data[:-1] == _LINE
        begins[borders[:-1][full]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))[: len(start)]
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(piece.rows + 1, np.int64)
        _, first, which = np.unique(hash_spans(data, start, end, CODES_EXACT), return_index=True, return_inverse=True)
        tokens, heads = self._words(data, start[first], end[first])
        count = np.diff(heads)[which]
        after = np.cumsum(count)
        at = np.arange(after[-1]) - np.repeat(after - count, count) + np.repeat(heads[which], count)
        words = np.searchsorted(start, borders)
        return tokens[at], np.append(0, after)[words]

    def _words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words one after the other, and where each word begins."""
        length = end - start
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for low, high in zip((0, *_GROUPS), _GROUPS):
            mine = np.flatnonzero((length > low) & (length <= high))
            if not len(mine):
                continue
            mine = mine[np.argsort(-length[mine], kind="stable")]
            size = length[mine]
            n = int(size[0])
            live = np.searchsorted(-size, -np.arange(n + 1), side="right")  # words of at least so many bytes
            text = data[np.minimum(start[mine][:, None] + np.arange(n), len(data) - 1)].T
            sums = np.zeros((n + 1, len(mine)), _U64)
            np.cumsum(CODES_EXACT[text] * _FORWARD[:n, None], axis=0, dtype=_U64, out=sums[1:])
            best = np.zeros((n + 1, len(mine)))
            back, chosen = np.ones((n + 1, len(mine)), np.int32), np.zeros((n + 1, len(mine)), np.int32)
            for e in range(1, n + 1):
                m = live[e]
                top, far, token = best[e - 1, :m] + _BYTE_SCORE, back[e, :m], self.bytes_[text[e - 1, :m]]
                for k in self.lengths[self.lengths <= e].tolist():
                    key = mix((sums[e, :m] - sums[e - k, :m]) * _BACK[e - k] + _U64(k))
                    maybe = np.flatnonzero(self.filter[key >> _U64(64 - _FILTER_BITS)])
                    at = np.minimum(np.searchsorted(self.keys, key[maybe]), len(self.keys) - 1)
                    known = self.keys[at] == key[maybe]
                    at, maybe = at[known], maybe[known]
                    total = best[e - k, maybe] + self.scores[at]
                    better = total > top[maybe]
                    maybe, at = maybe[better], at[better]
                    top[maybe], far[maybe], token[maybe] = total[better], k, self.ids[at]
                best[e, :m], chosen[e, :m] = top, token
            place, row = size.copy(), np.arange(len(mine))
            while len(row):
                out.append((mine[row], place, chosen[place, row]))
                place = place - back[place, row]
                row, place = row[place > 0], place[place > 0]
        for i in np.flatnonzero(length > _GROUPS[-1]):
            place, token = self._long_word(data[start[i] : end[i]])
            out.append((np.full(len(place), i), place, token))
        word, place, token = (np.concatenate(x) for x in zip(*out))
        order = np.lexsort((place, word))
        return token[order], np.searchsorted(word[order], np.arange(len(start) + 1))

    def _long_word(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece of one word ends, last first, and its id.

        All pieces inside the word are looked up at once, so that only the
        choice between them goes from byte to byte.
        """
        n, found = len(text), []
        for k in self.lengths[self.lengths <= n].tolist():
            first = np.arange(n - k + 1)
            key = hash_spans(text, first, first + k, CODES_EXACT)
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = np.flatnonzero(self.keys[at] == key)
            found.append((known + k, np.full(len(known), k), at[known]))
        end, size, at = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((size, end))
        heads = np.searchsorted(end[order], np.arange(n + 2)).tolist()
        size, ids, scores = size[order].tolist(), self.ids[at[order]].tolist(), self.scores[at[order]].tolist()
        best, back, chosen = [0.0] * (n + 1), [1] * (n + 1), [0, *self.bytes_[text].tolist()]
        for e in range(1, n + 1):
            top = best[e - 1] + _BYTE_SCORE
            for i in range(heads[e], heads[e + 1]):
                total = best[e - size[i]] + scores[i]
                if total > top:
                    top, back[e], chosen[e] = total, size[i], ids[i]
            best[e] = top
        places, e = [], n
        while e:
            places.append(e)
            e -= back[e]
        return np.array(places), np.array([chosen[e] for e in places], np.int32)

    def decode(self, tokens: list[int]) -> str:
        """The text that was encoded."""
        return b"".join([self.text[t] for t in tokens])[1:].decode("utf-8", "replace")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, n_tokens, tokens, and whether decoding them gives back the text, of every row.

    Takes ``doc_id`` and ``text``. Null and empty texts have no tokens. Spaces are
    kept one by one, and no character is changed or dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array(shared.value.text, object)
        for batch in batches:
            for piece in pieces(batch.column("text"), BATCH_BYTES):
                tokens, borders = shared.value.encode(piece)
                parts, whole = table[tokens], piece.data.tobytes()
                restored = [
                    b"".join(parts[a:b].tolist())[1:] == whole[c:d]
                    for a, b, c, d in zip(borders[:-1], borders[1:], piece.borders[:-1], piece.borders[1:])
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(piece.first, piece.rows),
                        pa.array(np.diff(borders).astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(tokens)),
                        pa.array(restored, pa.bool_()),
                    ],
                    names=["doc_id", "n_tokens", "tokens", "restored"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id {kind}, n_tokens long, tokens array<int>, restored boolean")


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Tokens of every document of the ``documents`` table."""
    return encode(read_table(spark, root, "documents"), Vocabulary.load(model or default_model()))
