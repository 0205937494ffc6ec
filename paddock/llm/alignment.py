"""How the tokens of two tokenizers correspond, measured over a corpus.

Both tokenizers cut the same bytes; where both have a border, the tokens before it
are linked. Most tokens have a twin of the same bytes in the other vocabulary, and
most groups between two common borders are such a pair. These are known from an array
made of the vocabularies alone and counted in vectors as long as a vocabulary. Only
links of other groups are counted as pairs.

Of two tokens that end together, the shorter one's bytes end the longer one. So there are no
more different pairs than the vocabularies have bytes, however large the corpus: the counted
pairs are sent to every task.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.staging import staged
from paddock.llm.words import pieces
from paddock.sources.tables import read_table

#: Bytes of text encoded at once.
BATCH_BYTES = 1 << 20
#: Rows whose links are rated at once.
RATED_ROWS = 500
#: How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones
    stand for themselves, the others for the letters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass(frozen=True)
class Tokenizers:
    """A byte-level tokenizer (``first``) and a SentencePiece one (``second``) as the contents of their files."""

    first: str
    second: bytes

    @classmethod
    def load(cls, first: str, second: str) -> Tokenizers:
        with open(first, encoding="utf-8") as a, open(second, "rb") as b:
            return cls(a.read(), b.read())

    @functools.lru_cache(1)
    def open(self) -> Encoders:
        """Both as encoders, kept for a process's later tasks. The first vocabulary's ids must be in the order of its merges, which makes them ranks."""
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        letters, names = _byte_letters(), json.loads(self.first)["model"]["vocab"]
        ranks = {bytes(letters[c] for c in name): i for name, i in names.items()}
        a, b = Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), SentencePieceProcessor(model_proto=self.second)
        in_a, in_b = [b""] * (max(ranks.values()) + 1), []
        for text, i in ranks.items():
            in_a[i] = text
        for i in range(b.get_piece_size()):
            name = b.id_to_piece(i)
            in_b.append(bytes([int(name[3:5], 16)]) if b.is_byte(i) else name.replace("▁", " ").encode())
        return Encoders(a, b, in_a, in_b)


class Encoders:
    """Both tokenizers, the bytes of their tokens, and ``twin``: the second one's id for each of the first one's, -1 without."""

    def __init__(self, a, b, in_a: list[bytes], in_b: list[bytes]):
        self.encoders = a, b
        self.bytes_ = np.array(in_a, object), np.array(in_b, object)
        self.lengths = tuple(np.array([len(x) for x in names]) for names in (in_a, in_b))
        ids = {text: i for i, text in reversed(list(enumerate(in_b)))}
        self.twin = np.array([ids.get(text, -1) for text in in_a])
        # Every id as it stands in a written group, followed by what comes next.
        self.written = np.array([b"%d%s" % (i, end) for names, ends in ((in_a, b",|"), (in_b, b",;")) for end in (ends[:1], ends[1:]) for i in range(len(names))], object)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per tokenizer: ids of all texts, and where each text begins among them. Each text gets a leading space."""
        a, b = self.encoders
        out = []
        for ids in ([a.encode_ordinary(" " + t) for t in texts], b.encode(texts, num_threads=1)):
            borders = np.cumsum([0, *map(len, ids)])
            out.append((np.fromiter(chain.from_iterable(ids), np.int64, borders[-1]), borders))
        return out

    def restores(self, side: int, ids: np.ndarray, borders: np.ndarray, texts: list[bytes]) -> np.ndarray:
        """Whether the tokens of each text have its bytes."""
        parts = self.bytes_[side][ids]
        if b"".join(parts.tolist()) == b"".join(texts):
            return np.ones(len(texts), bool)
        return np.array([b"".join(parts[a:b].tolist()) == t for a, b, t in zip(borders[:-1], borders[1:], texts)])


@dataclass
class Links:
    """Aligned texts: ``borders`` has each text's first link; ``plain`` tells links between twins that stand alone."""

    a: np.ndarray
    b: np.ndarray
    plain: np.ndarray
    borders: np.ndarray
    digests: list[str]


def link(encoders: Encoders, tokens: list[tuple[np.ndarray, np.ndarray]]) -> Links:
    """Groups between common borders, of texts whose tokens have the same bytes on both sides."""
    (a, in_a), (b, in_b) = tokens
    ends = [np.cumsum(n[ids]) for n, ids in zip(encoders.lengths, (a, b))]
    last = []
    for mine, other in (ends, ends[::-1]):
        there = np.zeros((ends[0][-1] if len(a) else 0) + 1, bool)
        there[other] = True
        last.append(there[mine])
    at_a, at_b = (np.flatnonzero(x) for x in last)
    alone = (np.diff(at_a, prepend=-1) == 1) & (np.diff(at_b, prepend=-1) == 1)
    # Each group is written with its tokens of both sides in a row.
    order = np.zeros(len(a) + len(b), np.int64)
    group_a, group_b = (np.cumsum(x) - x for x in last)
    n_a, n_b = (len(x) for x in encoders.bytes_)
    order[np.arange(len(a)) + np.append(0, at_b + 1)[group_a]] = a + n_a * last[0]
    order[np.arange(len(b)) + (at_a + 1)[group_b]] = 2 * n_a + b + n_b * last[1]
    written, texts = encoders.written[order], in_a + in_b
    digests = [hashlib.sha256(b"".join(written[x:y].tolist())[:-1]).hexdigest() for x, y in zip(texts[:-1], texts[1:])]
    return Links(a[at_a], b[at_b], alone & (encoders.twin[a[at_a]] == b[at_b]), np.searchsorted(at_a, in_a), digests)


def aligned(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """The links of every row, stored: those between twins that stand alone as ``plain`` (ids of the first tokenizer),
    the others as ``a`` and ``b``; with the numbers of tokens and groups, and a digest of the groups."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = shared.value.open()
        for batch in batches:
            column = batch.column("text")
            for piece in pieces(column, BATCH_BYTES):
                texts = [t or "" for t in column.slice(piece.first, piece.rows).to_pylist()]
                full = np.array([bool(t) for t in texts])
                whole = [b" " + t.encode() for t in texts if t]
                tokens = encoders.encode([t for t in texts if t])
                same = np.ones(len(whole), bool)
                for side, (ids, borders) in enumerate(tokens):
                    same &= encoders.restores(side, ids, borders, whole)
                full[full] = same
                if not same.all():  # a text that a tokenizer changes has no tokens
                    sizes = [np.diff(borders) for _, borders in tokens]
                    tokens = [(ids[np.repeat(same, n)], np.cumsum([0, *n[same]])) for (ids, _), n in zip(tokens, sizes)]
                links = link(encoders, tokens)
                counts = np.zeros((3, piece.rows), np.int64)
                counts[:, full] = [np.diff(tokens[0][1]), np.diff(tokens[1][1]), np.diff(links.borders)]
                digests = iter(links.digests)
                lists = []
                for ids, here in ((links.a, links.plain), (links.a, ~links.plain), (links.b, ~links.plain)):
                    sizes = np.zeros(piece.rows + 1, np.int64)
                    sizes[1:][full] = np.diff(np.append(0, np.cumsum(here))[links.borders])
                    lists.append(pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), pa.array(ids[here].astype(np.int32))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(piece.first, piece.rows), *map(pa.array, counts), pa.array([next(digests) if x else "" for x in full], pa.string()), *lists],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "plain", "a", "b"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, plain array<int>, a array<int>, b array<int>"
    return staged(docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema), "alignment")


def count_pairs(links: DataFrame, twin: np.ndarray) -> DataFrame:
    """How often each pair of ids (a, b) is linked in the whole corpus, as ``n``."""

    def plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(twin), np.int64)
        for batch in batches:
            counts += np.bincount(batch.column("plain").flatten(), minlength=len(twin))
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, twin[ids], counts[ids])], names=["a", "b", "n"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(x).flatten().to_numpy().astype(np.int64) for x in "ab")
            keys, n = np.unique(a << 32 | b, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys >> 32, keys & 0xFFFFFFFF, n)], names=["a", "b", "n"])

    schema = "a long, b long, n long"
    found = links.select("plain").mapInArrow(plain, schema).unionByName(links.select("a", "b").mapInArrow(others, schema))
    return found.groupBy("a", "b").agg(F.sum("n").alias("n"))


def align(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """How well the tokens of each row's text correspond.

    Takes ``doc_id`` and ``text`` and returns per row doc_id, n_a, n_b (tokens of
    either tokenizer), n_groups, n_links, n_best (links to the first tokenizer's id that
    the second one's id is linked with most often in the corpus, ties included), count_sum
    (how often each link's pair is linked in the corpus, added up) and groups_sha256 (of
    the ids by group). Null and empty texts, and those that a tokenizer doesn't give back
    byte by byte, have no tokens: zeros and an empty digest. Rows that share an id, or
    have none, are treated one by one; an empty table gives an empty result, and further
    columns don't matter.
    """
    links, twin = aligned(docs, tokenizers), tokenizers.open().twin
    pairs = count_pairs(links, twin).toArrow().sort_by([("a", "ascending"), ("b", "ascending")])
    a, b, n = (pairs[x].to_numpy() for x in "abn")
    most = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(most, b, n)
    keys, best = a << 32 | b, (n == most[b]).astype(np.int64)
    # What a link between twins adds, by the first tokenizer's id.
    at = np.minimum(np.searchsorted(keys, np.arange(len(twin)) << 32 | twin), max(len(keys) - 1, 0))
    shared = docs.sparkSession.sparkContext.broadcast((keys, (best, n), (best[at], n[at]) if len(keys) else None))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, of_pairs, of_twins = shared.value
        for whole in batches:
            for first in range(0, len(whole), RATED_ROWS):
                batch = whole.slice(first, RATED_ROWS)
                plain, others = batch.column("plain"), batch.column("a")
                pairs = others.flatten().to_numpy().astype(np.int64) << 32 | batch.column("b").flatten().to_numpy()
                sums = np.zeros((3, len(batch)), np.int64)
                for column, at, values in ((plain, plain.flatten().to_numpy(), of_twins), (others, np.searchsorted(keys, pairs), of_pairs)):
                    borders = column.offsets.to_numpy() - column.offsets[0].as_py()
                    sums[0] += np.diff(borders)
                    for row in (0, 1) if len(at) else ():
                        sums[row + 1] += np.diff(np.append(0, np.cumsum(values[row][at]))[borders])
                yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in kept), *map(pa.array, sums)], names=[*kept, "n_links", "n_best", "count_sum"])

    kept = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    schema = ", ".join(f"{x} {links.schema[x].dataType.simpleString()}" for x in kept) + ", n_links long, n_best long, count_sum long"
    return links.mapInArrow(rate, schema).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How two public tokenizers correspond on the ``documents`` table; their files are in the folder
    ``tokenizers``, by default the one that TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align(read_table(spark, root, "documents"), Tokenizers.load(*files))
