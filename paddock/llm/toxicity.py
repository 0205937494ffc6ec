"""Toxicity scores from class-conditional Kneser-Ney models.

Texts are read as units: words, cut into parts of ``UNIT`` bytes, so that the
inflected and compounded forms of an insult share their first unit. Pairs of
neighbouring units are counted in toxic and in ordinary labelled texts. Each
class gets an interpolated Kneser-Ney model: a pair's count, discounted, backs
off to the number of different units its second one follows, and that to the same
number over both classes. The shared numbers keep rare expressions from telling
the classes apart.

A toxic text is mostly ordinary, so each unit of it is taken to come from the
toxic model with probability ``TOXIC_PART`` and otherwise from the ordinary one.
A text's score compares its log-likelihoods under this mixture and under the
ordinary model, normalised by length.

All counts are tables that grow with the corpus. Of the resulting weights, the
most frequent ones, a fixed number at most, are sent to all tasks; the others are
joined. Which way a weight takes doesn't change any score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.language import held_out
from paddock.llm.staging import staged
from paddock.llm.words import CODES_LOWER, LETTERS_DIGITS, Piece, as_long, find_words, hash_spans, pieces
from paddock.sources.tables import read_table

#: Bytes of a unit.
UNIT = 5
#: Taken off every count and given to the level below.
DISCOUNT = 0.75
#: Units that follow fewer different ones, and pairs with fewer occurrences, are too rare to weigh.
LEAST_CONTEXTS, LEAST_PAIRS = 10, 5
#: Part of a toxic text that isn't ordinary.
TOXIC_PART = 0.03
#: Weights up to this are left out: units at most 2.7 times likelier in toxic texts.
FAINT = 0.05
#: Weights sent to every task at most; 16 bytes each.
SENT_WEIGHTS = 1_000_000
#: Bits (as a power of 2) that tell before a join which rows may have a partner. The more rows
#: there are on the other side, the fewer are sorted out; what remains is joined exactly.
FILTER_BITS = 26
#: Labelled texts that the final scale is fitted on, at most about so many.
CALIBRATION_ROWS = 20_000

#: The models: from all learning texts, and from either half (for scoring the other one).
MODELS = ("all", "first", "second")
_START = np.uint64(0)
_INNER = np.uint64(0x5BD1E995)


def _pairs(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Row of each unit of a piece, and its pair: 32 bits for the unit before it (0 at the start), 32 for itself."""
    words = find_words(piece, LETTERS_DIGITS, CODES_LOWER)
    parts = -(-(words.end - words.start) // UNIT)
    word = np.repeat(np.arange(len(parts)), parts)
    nth = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = words.start[word] + nth * UNIT
    unit = hash_spans(piece.data, start, np.minimum(start + UNIT, words.end[word]), CODES_LOWER)
    unit = np.maximum((unit ^ np.where(nth > 0, _INNER, _START)) & np.uint64(0xFFFFFFFF), np.uint64(1))
    text = words.text[word]
    before = np.zeros(len(unit), np.uint64)
    before[1:] = np.where(text[1:] == text[:-1], unit[:-1], _START)
    return text, before << np.uint64(32) | unit


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each pair by class and half."""
    for batch in batches:
        group = 2 * np.asarray(batch.column("toxic")) + np.asarray(batch.column("half"))
        for piece in pieces(batch.column("text")):
            text, pair = _pairs(piece)
            of = group[piece.first + text]
            for g in np.unique(of):
                found, n = np.unique(pair[of == g], return_counts=True)
                yield pa.RecordBatch.from_arrays([as_long(found), pa.array(np.full(len(found), g, np.int32)), pa.array(n)], names=["pair", "group", "n"])


def count_pairs(learning: DataFrame) -> DataFrame:
    """A row per pair: ``before``, ``unit``, and occurrences by class (o, t) and model."""
    counted = learning.select("toxic", "half", "text").mapInArrow(_class_counts, "pair long, group int, n long")
    sums = staged(counted.groupBy("pair").agg(*(F.expr(f"sum(if(group = {g}, n, 0)) as n{g}") for g in range(4))), "toxicity-pairs")
    by_model = [
        f"{' + '.join(f'n{first + half}' for half in halves)} as {kind}_{model}"
        for model, halves in zip(MODELS, ((0, 1), (0,), (1,)))
        for kind, first in (("o", 0), ("t", 2))
    ]
    return sums.selectExpr("pair", "shiftrightunsigned(pair, 32) as before", "pair & 4294967295 as unit", *by_model)


def weigh(pairs: DataFrame) -> DataFrame:
    """``key``, ``n`` and a weight per model, of units (keys below 2^32) and pairs.

    A text's log-likelihood ratio is the sum of the weights of its units and of
    its pairs; those without a row weigh nothing.
    """
    classes = [f"{kind}_{model}" for model in MODELS for kind in "ot"]
    left = lambda x: f"greatest({x} - {DISCOUNT}, 0)"
    units = pairs.groupBy("unit").agg(
        F.expr(f"sum(o_{MODELS[0]} + t_{MODELS[0]}) as n"),
        *(F.expr(f"count_if({x} > 0) as follows_{x}") for x in classes),
        *(F.expr(f"count_if(o_{m} + t_{m} > 0) as follows_{m}") for m in MODELS),
    )
    units = staged(units, "toxicity-units")
    total = units.selectExpr(
        *(f"coalesce(sum(follows_{x}), 0) as {x}" for x in (*classes, *MODELS)), *(f"coalesce(sum({left(f'follows_{x}')}), 0) as left_{x}" for x in classes)
    ).first()

    def continued(x: str) -> str:
        """Probability of a unit in class and model ``x`` whatever comes before it."""
        n = max(total[x], 1)
        shared = f"follows_{x[2:]} / {max(total[x[2:]], 1)}D"
        return f"({left(f'follows_{x}')} / {n}D + {1 - float(total[f'left_{x}']) / n!r}D * {shared}) as p_{x}"

    def mixture(toxic: str, ordinary: str, where: str) -> str:
        value = f"ln({1 - TOXIC_PART}D + {TOXIC_PART}D * {toxic} / {ordinary})"
        return f"if({where} and abs({value}) > {FAINT}, {value}, 0D)"

    units = units.selectExpr("*", *(continued(x) for x in classes))
    weights = [f"{mixture(f'p_t_{m}', f'p_o_{m}', f'follows_{m} >= {LEAST_CONTEXTS}')} as {m}" for m in MODELS]
    units = units.selectExpr("unit", "n", *(f"p_{x}" for x in classes), *weights)

    before = pairs.groupBy("before").agg(*(F.expr(f"sum({x}) as n_{x}") for x in classes), *(F.expr(f"sum({left(x)}) as left_{x}") for x in classes))
    # Rare pairs never weigh in any model: each model's counts are part of the first one's.
    known = pairs.where(f"o_{MODELS[0]} + t_{MODELS[0]} >= {LEAST_PAIRS}").join(before, "before").join(units.drop("n"), "unit")
    chance = lambda x: f"({left(x)} / greatest(n_{x}, 1) + if(n_{x} > 0, 1 - left_{x} / n_{x}, 1) * p_{x})"
    own = [f"if(o_{m} + t_{m} >= {LEAST_PAIRS}, {mixture(chance(f't_{m}'), chance(f'o_{m}'), 'true')} - {m}, 0D) as {m}" for m in MODELS]
    known = known.selectExpr("pair as key", f"o_{MODELS[0]} + t_{MODELS[0]} as n", *own)
    # A pair at a text's start has no unit before it; its key must differ from the unit's own.
    known = known.withColumn("key", F.expr("if(key between 0 and 4294967295, -1 - key, key)"))
    return units.selectExpr("unit as key", "n", *MODELS).unionByName(known).where(" or ".join(f"{m} <> 0" for m in MODELS))


@dataclass
class Model:
    """Weights of units and pairs, and the scale that turns sums of them into scores."""

    joined: DataFrame | None  # weights that aren't sent to the tasks
    keys: np.ndarray  # sorted, of those that are
    weights: np.ndarray  # a row per model
    maybe: np.ndarray  # by the top bits of a mixed key: whether it may be joined
    slope: float = 1.0
    offset: float = 0.0


def _slot(keys: np.ndarray) -> np.ndarray:
    """The filter bit of each key."""
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


def _may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = _slot(keys)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _filter(keys: DataFrame) -> np.ndarray:
    """Bits set for each value of the column ``key``; their number is fixed."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = _slot(np.asarray(batch.column("key")).view(np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(slot >> 6), pa.array(np.int64(1) << (slot & 63))], names=["part", "bits"])

    found = keys.mapInArrow(slots, "part long, bits long").groupBy("part").agg(F.bit_or("bits").alias("bits")).toPandas()
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[found["part"].to_numpy(np.int64)] = found["bits"]
    return bits.view(np.uint8)


def _split(weights: DataFrame, sent: int) -> Model:
    """Send the most frequent weights, at most ``sent``, and leave the others to a join."""
    sizes = weights.groupBy(F.expr("cast(log2(n) * 4 as int) as size")).count().orderBy(F.desc("size")).collect()
    room, least = sent, None
    for size, count in sizes:  # a few hundred rows at most
        if count > room:
            break
        room, least = room - count, size
    often = F.lit(False) if least is None else F.expr(f"cast(log2(n) * 4 as int) >= {least}")
    top = weights.where(often).select("key", *MODELS).toPandas()
    keys = top["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    model = Model(None, keys[order], top[list(MODELS)].to_numpy(np.float32)[order].T, np.zeros(0, np.uint8))
    if sum(count for _, count in sizes) > len(keys):
        model.joined = weights.where(~often)
        model.maybe = _filter(model.joined.select("key"))
    return model


def compare(docs: DataFrame, model: Model) -> DataFrame:
    """Replace ``text`` by ``x``, the log-likelihood ratio per unit; ``model`` (0 to 2) names the weights to use."""
    shared = docs.sparkSession.sparkContext.broadcast((model.keys, model.weights, model.maybe))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, weights, maybe = shared.value
        for batch in batches:
            which = np.asarray(batch.column("model"))
            for piece in pieces(batch.column("text")):
                text, pair = _pairs(piece)
                mine, x = which[piece.first : piece.first + piece.rows], np.zeros(piece.rows)
                unit = pair & np.uint64(0xFFFFFFFF)
                open_ = []
                for key in (unit, np.where(pair == unit, ~pair, pair)):
                    if len(keys):
                        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                        hit = np.flatnonzero(keys[at] == key)
                        x += np.bincount(text[hit], weights[mine[text[hit]], at[hit]], minlength=piece.rows)
                    if len(maybe):
                        hit = np.flatnonzero(_may_hold(maybe, key))
                        open_.append((text[hit], key[hit]))
                rows, left = (np.concatenate(c) for c in zip(*open_)) if open_ else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
                order = np.argsort(rows, kind="stable")
                heads = np.searchsorted(rows[order], np.arange(piece.rows + 1)).astype(np.int32)
                columns = [batch.column(c).slice(piece.first, piece.rows) for c in names]
                units = np.bincount(text, minlength=piece.rows)
                columns += [pa.array(x), pa.array(units), pa.ListArray.from_arrays(pa.array(heads), as_long(left[order]))]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "x", "units", "open"])

    names = [c for c in docs.columns if c != "text"]
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names)
    found = docs.select(*names, "text").mapInArrow(run, f"{kinds}, x double, units long, open array<long>")
    if model.joined is not None:
        # Row numbers must survive the loss of an executor, so they are written down.
        found = staged(found.withColumn("row", F.monotonically_increasing_id()), "toxicity-texts")
        weight = F.expr(f"element_at(array({', '.join(MODELS)}), model + 1)")
        keys = found.select("row", "model", F.explode("open").alias("key")).groupBy("row", "model", "key").count()
        more = keys.join(model.joined, "key").groupBy("row").agg(F.sum(F.col("count") * weight).alias("more"))
        found = found.join(more, "row", "left").withColumn("x", F.col("x") + F.coalesce("more", F.lit(0.0)))
    return found.select(*names, (F.col("x") / F.greatest("units", F.lit(1))).alias("x"))


def learn(docs: DataFrame, labels: DataFrame, sent: int = SENT_WEIGHTS) -> Model:
    """Fit the model on ``labels.toxic``; held-out documents and null labels are left out.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; a document
    labelled twice is toxic if either says so). Without any toxic text all scores are
    near 0, without any ordinary one near 1, and near 0 without labels. Other
    columns are ignored.
    """
    marks = labels.where("toxic is not null").where(~held_out())
    marks = staged(marks.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic")), "toxicity-labels")
    key = F.xxhash64(F.col("doc_id").cast("string"))
    bits = docs.sparkSession.sparkContext.broadcast(_filter(marks.select(key.alias("key"))))

    @F.pandas_udf("boolean")
    def labelled(keys: pd.Series) -> pd.Series:
        return pd.Series(_may_hold(bits.value, keys.to_numpy(np.int64).view(np.uint64)))

    # Labels grow with the documents, so they are never broadcast.
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half")
    own = docs.select("doc_id", "text").where(~held_out()).where(labelled(key))
    learning = own.join(marks.hint("merge"), "doc_id").select("doc_id", "toxic", half, "text")
    model = _split(staged(weigh(count_pairs(learning)), "toxicity-weights"), sent)
    part = min(CALIBRATION_ROWS / max(marks.count(), 1), 1)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < int(part * (1 << 20))
    _calibrate(model, learning.where(drawn))
    return model


def _calibrate(model: Model, sample: DataFrame) -> None:
    """Set the score of 0.5 where precision and recall are best balanced.

    The texts for this are scored by the other half's counts, as new texts would be.
    """
    rows = compare(sample.select("toxic", (2 - F.col("half")).alias("model"), "text"), model).toPandas()
    x, y = rows["x"].to_numpy(float), rows["toxic"].to_numpy(float)
    order = np.argsort(-x, kind="stable")
    x, hits = x[order], np.cumsum(y[order])
    if not len(y) or not 0 < hits[-1] < len(y):
        model.slope, model.offset = 0.0, 50.0 if len(y) and hits[-1] else -50.0
        return
    balance = 2 * hits / (np.arange(1, len(x) + 1) + hits[-1])
    balance[:-1][x[:-1] == x[1:]] = 0  # equal values can't be told apart
    last = int(np.argmax(balance))
    cut = (x[last] + x[min(last + 1, len(x) - 1)]) / 2
    model.slope = 1 / max(float(np.std(x[last + 1 :])) if last + 1 < len(x) else 0.0, 1e-3)
    model.offset = -model.slope * float(cut)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher: toxic is likelier) of every row; null texts score as empty ones."""
    found = compare(docs.select("doc_id", F.lit(0).alias("model"), "text"), model)
    z = F.lit(model.slope) * F.col("x") + F.lit(model.offset)
    return found.select("doc_id", (1 / (1 + F.exp(-F.greatest(F.least(z, F.lit(50.0)), F.lit(-50.0))))).alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled four fifths."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score(docs, learn(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
