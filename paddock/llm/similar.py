"""Near-duplicate documents by an exact Jaccard join on word shingles.

Shingles have one global order, rare ones first. Two documents that are similar
enough must share tokens near the front of their ordered sets: at least ``l``
within the first ``n - required + l``. Each document picks its own ``l`` by
estimated cost: a longer prefix posts more tokens, but asks for more shared
ones and so leaves fewer candidates to verify. A pair has to share the smaller
of its two numbers.

Pairs inside a group of copies are not expanded. Documents with equal sets are
one node; every posting list is first linked to two of its documents, and only
documents that are still in different components are then paired, with the
tokens ordered by how many of these documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.staging import leaves_result, staged
from paddock.llm.words import CODES_LOWER, NOT_SPACE, Piece, as_long, find_words, mix, pieces, runs_of_words
from paddock.operators.dividing import divided
from paddock.sources.tables import read_table

SHINGLE = 5
#: Least similarity, in hundredths.
SIMILAR = 75
#: A token is counted as frequent if this share of the documents has it.
FREQUENT = 0.001
#: A document must share at least one in so many of its tokens within the prefix.
LEAST_PART = 16
#: Documents that are expected to share a token that isn't frequent.
BACKGROUND = 0.05
#: Cost of comparing one token while verifying, in postings met.
VERIFY = 1 / 16


class Sets:
    """Distinct shingles of the texts of a piece, sorted within each text."""

    def __init__(self, piece: Piece):
        words = find_words(piece, NOT_SPACE, CODES_LOWER)
        tokens, at = runs_of_words(words.hash, words.text, SHINGLE)
        text = words.text[at]
        count = np.bincount(words.text, minlength=piece.rows)
        if (short := (count > 0) & (count < SHINGLE)).any():
            more = [(tokens, text)]
            for k in range(1, SHINGLE):
                few = short[words.text] & (count[words.text] == k)
                token, at = runs_of_words(words.hash[few], words.text[few], k)
                more.append((token, words.text[few][at]))
            tokens, text = (np.concatenate(x) for x in zip(*more))
            order = np.argsort(text, kind="stable")
            tokens, text = tokens[order], text[order]
        borders = np.searchsorted(text, np.arange(piece.rows + 1))
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
            tokens[a:b].sort()
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (text[1:] != text[:-1])
        self.tokens, self.text = tokens[new], text[new]
        self.borders = np.searchsorted(self.text, np.arange(piece.rows + 1))
        self.sizes = np.diff(self.borders)
        sums = np.zeros(len(self.tokens) + 1, np.uint64)
        np.cumsum(mix(self.tokens ^ np.uint64(SHINGLE)), out=sums[1:])
        self.digests = mix(sums[self.borders[1:]] - sums[self.borders[:-1]] + self.sizes.astype(np.uint64))

    def of(self, texts: np.ndarray) -> np.ndarray:
        """Mask of the tokens of the given texts."""
        keep = np.zeros(len(self.sizes), bool)
        keep[texts] = True
        return keep[self.text]


def _required(n):
    """Tokens that a set of ``n`` must share with any set similar to it."""
    return -(-SIMILAR * n // 100)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digest of each document's set, and the tokens that several of a piece share."""
    for batch in batches:
        for piece in pieces(batch.column("text")):
            sets = Sets(piece)
            once = np.unique(sets.digests, return_index=True)[1]
            tokens, counts = np.unique(sets.tokens[sets.of(once)], return_counts=True)
            often = counts >= max(3, FREQUENT * len(once))
            tokens, counts = tokens[often], counts[often]
            n, m = piece.rows, len(tokens)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([batch.column("doc_id").slice(piece.first, n), pa.nulls(m, batch.column("doc_id").type)]),
                    pa.array(np.append(sets.sizes, counts)),
                    as_long(np.append(sets.digests, tokens)),
                    pa.array(np.arange(n + m) >= n),
                ],
                names=["doc_id", "n", "hash", "is_token"],
            )


class Frequent:
    """Documents by frequent token."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        order = np.argsort(tokens)
        self.tokens, self.counts = tokens[order], counts[order]

    def expected(self, tokens: np.ndarray) -> np.ndarray:
        if not len(self.tokens):
            return np.full(len(tokens), BACKGROUND)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return np.where(self.tokens[at] == tokens, self.counts[at], BACKGROUND)


def _prefixes(sets: Sets, frequent: Frequent) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the tokens to post, and by text how many a partner must share."""
    cost = frequent.expected(sets.tokens)
    order = np.arange(len(cost))
    for t in np.unique(sets.text[cost != BACKGROUND]).tolist():
        a, b = sets.borders[t], sets.borders[t + 1]
        order[a:b] = a + np.argsort(cost[a:b], kind="stable")
    sums = np.concatenate([[0.0], np.cumsum(cost[order])])
    n, start = sets.sizes, sets.borders[:-1]
    required = _required(n)
    best, best_cost = np.zeros(len(n), np.int64), np.full(len(n), np.inf)
    for part in (LEAST_PART, LEAST_PART // 2, LEAST_PART // 4):
        shared = np.minimum(n // part + 1, required)
        length = n - required + shared
        met = sums[start + length] - sums[start]
        # At most met / shared documents can share that many of these tokens; each is then verified.
        total = length + met * (1 + n * VERIFY / np.maximum(shared, 1))
        best = np.where(total < best_cost, shared, best)
        best_cost = np.minimum(total, best_cost)
    place = np.arange(len(order)) - start[sets.text]
    posted = place < (n - required + best)[sets.text]
    return order[posted], best


def _postings(docs: DataFrame, frequent: Frequent) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task are posted once
        for batch in batches:
            for piece in pieces(batch.column("text")):
                sets = Sets(piece)
                post, least = _prefixes(sets, shared.value)
                fresh = np.zeros(piece.rows, bool)
                for i, digest in enumerate(sets.digests.tolist()):
                    fresh[i] = digest not in seen
                    seen.add(digest)
                post = post[fresh[sets.text[post]]]
                text = sets.text[post]
                yield pa.RecordBatch.from_arrays(
                    [as_long(sets.tokens[post]), as_long(sets.digests[text]), pa.array(sets.sizes[text].astype(np.int32)), pa.array(least[text].astype(np.int32))],
                    names=["token", "doc", "n", "least"],
                )

    return docs.select("text").mapInArrow(run, "token long, doc long, n int, least int")


def _token_sets(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                sets = Sets(piece)
                yield pa.RecordBatch.from_arrays(
                    [as_long(sets.digests), pa.ListArray.from_arrays(pa.array(sets.borders.astype(np.int32)), as_long(sets.tokens))],
                    names=["doc", "tokens"],
                )

    return docs.select("text").mapInArrow(run, "doc long, tokens array<long>")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough."""
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - shared
    return (
        pairs.join(sets.select(F.col("doc").alias("a"), F.col("tokens").alias("left")), "a")
        .join(sets.select(F.col("doc").alias("b"), F.col("tokens").alias("right")), "b")
        .where(100 * shared >= SIMILAR * union)
        .select("a", "b")
    )


def _least_shared() -> Column:
    """Tokens that a document shares within its prefix with any similar partner, at least."""
    return F.floor(F.ceil(F.col("n") * SIMILAR / 100) / LEAST_PART) + 1


@leaves_result
def _shared_postings(docs: DataFrame, frequent: Frequent) -> DataFrame:
    """The postings of documents that share enough of them with others."""
    of_token = Window.partitionBy("token")
    posted = _postings(docs, frequent).withColumns({"low": F.min("doc").over(of_token), "high": F.max("doc").over(of_token)})
    postings = staged(posted.where("low != high").drop("low", "high").distinct(), "postings")
    # Of a group of copies, the one with fewest tokens of its own is closest to all others.
    central = (F.col("shared") / F.col("n")).alias("central")
    shared = F.count("*").over(Window.partitionBy("doc")).alias("shared")
    return postings.select("*", shared).where(F.col("shared") >= _least_shared()).select("token", "doc", "n", "least", central)


def _between_components(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of documents in different components that can be similar.

    Takes ``doc``, ``n`` and ``component``. Variants of one text differ in few tokens and have all others in common.
    Tokens are therefore ordered anew by how many of these documents have them: what variants share then stands
    behind their own changes, and two of them only meet if they also share some of those.
    """
    of_token, of_doc = Window.partitionBy("token"), Window.partitionBy("doc")
    mixed = F.min("component").over(of_token) != F.max("component").over(of_token)
    tokens = docs.join(sets, "doc").select("doc", "n", "component", F.explode("tokens").alias("token"))
    counted = tokens.select("doc", "token", F.count("*").over(of_token).alias("docs"), F.min("n").over(of_token).alias("least_n"), mixed.alias("mixed"))
    # Tokens of a single component lead to no other one. Of the rest, ``left`` are this one and those behind it.
    behind = F.row_number().over(of_doc.orderBy(F.desc("docs"), F.desc("token"))).alias("left")
    ranked = counted.where("mixed").select("doc", "token", "least_n", behind).join(docs, "doc")
    # Behind the first token that two similar sets share are all others that they share, in either.
    needed = f"ceil({SIMILAR} * ({{}} + {{}}) / {100 + SIMILAR})"
    first = ranked.where(f"left >= {needed.format('n', 'least_n')} and left >= ceil({SIMILAR} * n / 100)")
    posted = staged(first.select("doc", "n", "component", "token", "left", mixed.alias("mixed")).where("mixed").drop("mixed"), "postings")
    similar = f"a.token = b.token and a.doc < b.doc and a.component != b.component and least(a.left, b.left) >= {needed.format('a.n', 'b.n')}"
    return posted.alias("a").join(posted.alias("b"), F.expr(similar)).select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b")).distinct()


@leaves_result
def near_duplicates(docs: DataFrame) -> DataFrame:
    """Set size and similarity component of every document.

    Takes ``doc_id`` and ``text``; returns doc_id, n_shingles and component_id, the
    smallest doc_id reachable over links of similar documents. Sets hold the
    distinct runs of five lower-cased words; a shorter text is one shingle. Null
    texts and those without words have empty sets and are linked with nothing.
    Repeated rows are copies of each other. Sets are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    profile = staged(docs.mapInArrow(_profile, f"doc_id {kind}, n long, hash long, is_token boolean"), "profile")
    sized = profile.where("not is_token").select("doc_id", F.col("n").alias("n_shingles"), F.col("hash").alias("doc"))
    total = sized.count()
    often = (
        profile.where("is_token").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= max(3, FREQUENT * total)).toPandas()
    )
    frequent = Frequent(often["hash"].to_numpy(np.int64).view(np.uint64), often["n"].to_numpy(np.float64))

    postings = _shared_postings(docs, frequent)

    firsts = sized.groupBy("doc").agg(F.min("doc_id").alias("doc_id"))
    nodes = postings.select("doc").distinct()
    wanted = staged(firsts.where("doc_id is not null").join(nodes, "doc", "left_semi").select("doc_id"), "wanted")
    some, _ = divided(docs.where("doc_id is not null"), wanted, "doc_id")
    sets = staged(_token_sets(some).dropDuplicates(["doc"]).join(nodes, "doc", "left_semi"), "token-sets", by="doc")

    ends = postings.groupBy("token").agg(F.min("doc").alias("low"), F.max_by("doc", "central").alias("centre"))
    stars = (
        postings.join(ends, "token").select("doc", "least", F.explode(F.array("low", "centre")).alias("end")).where("doc != end")
        .groupBy(F.least("doc", "end").alias("a"), F.greatest("doc", "end").alias("b"))
        .agg(F.count("*").alias("shared"), F.min("least").alias("least")).where("2 * shared >= least")
    )
    links = staged(_verified(stars.select("a", "b"), sets), "links")
    labels = components(links)

    left = postings.drop("central").join(labels.select(F.col("node").alias("doc"), "component"), "doc", "left")
    left = left.withColumn("component", F.coalesce("component", "doc"))
    mixed = left.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("token")
    left = left.join(mixed, "token")
    sharing = left.groupBy("doc", "n", "component").agg(F.count("*").alias("shared")).where(F.col("shared") >= _least_shared())
    unsettled = staged(sharing.drop("shared"), "unsettled")
    more = staged(_verified(_between_components(unsettled, sets), sets), "links")
    if not more.isEmpty():
        labels = components(links.union(more))

    known = sized.join(labels.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    known = known.where("n_shingles > 0")
    # Stored, so that Spark can broadcast it if small and split very large components otherwise.
    smallest = staged(known.groupBy("component").agg(F.min("doc_id").alias("component_id")), "smallest")
    return (
        known.join(smallest, "component").select("doc_id", "n_shingles", "component_id")
        .union(sized.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    )


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document of the ``documents`` table."""
    return near_duplicates(read_table(spark, root, "documents"))
