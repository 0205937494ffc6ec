"""Toxicity models against a plain Kneser-Ney model on invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.llm import toxicity
from paddock.llm.language import held_out


def units(text):
    out = []
    for word in re.findall("[0-9a-z]+", text.lower()):
        out += [(a > 0, word[a : a + toxicity.UNIT]) for a in range(0, len(word), toxicity.UNIT)]
    return out


def plain_model(texts):
    """Probability of a unit after another, and of a unit alone, from (text, class) rows."""
    pairs = {c: Counter() for c in (0, 1)}
    for text, c in texts:
        u = units(text)
        pairs[c].update(zip([None, *u], u))
    follows = {c: Counter(w for _, w in pairs[c]) for c in (0, 1)}
    both = pairs[0] + pairs[1]
    shared = Counter(w for _, w in both)
    d = toxicity.DISCOUNT

    def alone(c, w):
        total = sum(follows[c].values())
        kept = sum(max(n - d, 0) for n in follows[c].values())
        return max(follows[c][w] - d, 0) / total + (1 - kept / total) * shared[w] / sum(shared.values())

    def after(c, v, w):
        counts = [n for (a, _), n in pairs[c].items() if a == v]
        if not counts:
            return alone(c, w)
        return max(pairs[c][v, w] - d, 0) / sum(counts) + (1 - sum(max(n - d, 0) for n in counts) / sum(counts)) * alone(c, w)

    def ratio(text):
        u, total = units(text), 0.0
        for v, w in zip([None, *u], u):
            seen, known = both[v, w] >= toxicity.LEAST_PAIRS, shared[w] >= toxicity.LEAST_CONTEXTS
            odds = after(1, v, w) / after(0, v, w) if seen else alone(1, w) / alone(0, w) if known else 1
            value = math.log(1 - toxicity.TOXIC_PART + toxicity.TOXIC_PART * odds)
            total += value if abs(value) > toxicity.FAINT else 0
        return total / max(len(u), 1)

    return ratio


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts of the same words; toxic ones hold two of them as a phrase."""
    draw = random.Random(11)
    words = "go home you old river stone wandering bridge green".split()
    rows = []
    for i in range(500):
        text = [draw.choice(words) for _ in range(25)]
        if i % 4 == 0:
            for at in (3, 9, 15):
                text[at : at + 2] = ["go", "home"]
        elif i % 4 == 1:
            text = [w for a, w in enumerate(text) if (text[a - 1 : a] + [w]) != ["go", "home"]]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return frame.select("doc_id", "text"), frame.select("doc_id", "toxic")


@pytest.mark.parametrize("sent", [0, 5, 1000])
def test_ratios_match_a_plain_model(spark, corpus, monkeypatch, sent):
    monkeypatch.setattr(toxicity, "FAINT", 0.001)
    docs, labels = corpus
    learned = [(r.text, r.toxic) for r in docs.join(labels, "doc_id").where(~held_out()).collect()]
    ratio = plain_model(learned)
    new = ["go home you old river", "home go old you river", "Wandering stones", "unknown words only", "", None, "go", "go home " * 3000]
    frame = spark.createDataFrame(list(enumerate(new)), "doc_id long, text string").withColumn("model", F.lit(0))
    got = {r.doc_id: r.x for r in toxicity.compare(frame, toxicity.learn(docs, labels, sent=sent)).collect()}
    assert got == {i: pytest.approx(ratio(t or ""), abs=1e-6) for i, t in enumerate(new)}


def test_word_order_counts(spark, corpus):
    texts = ["old go home river you go home stone", "home old go river home you stone go"]
    new = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score(new, toxicity.learn(*corpus)).collect()}
    assert got[0] > 0.5 > got[1]


def test_one_class_or_no_labels(spark, corpus):
    docs, labels = corpus
    for kept, low, high in (("toxic = 1", 0.9, 1), ("toxic = 0", 0, 0.1), ("toxic = 2", 0, 0.1)):
        scores = [r.score for r in toxicity.score(docs, toxicity.learn(docs, labels.where(kept))).collect()]
        assert len(scores) == 500 and all(low <= s <= high for s in scores)
