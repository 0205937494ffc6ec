"""Every corpus operator on null ids and texts, repeated rows, a very long text,
extra columns named like its own, and an empty table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from paddock.llm import alignment, decontaminate, language, lines, passages, personal, quality, secrets, similar, tokens, toxicity

TEXT = "the river runs past nine old mills and a stone bridge where herons wait for small fish " * 3
ROWS = [
    (1, TEXT, "en"), (1, TEXT, "en"), (2, None, None), (None, TEXT, "de"), (None, None, None),
    (3, "", "en"), (4, TEXT + " x" * 100_000, "de"), (5, TEXT.upper(), "de"),
]
TOKENIZERS = alignment.Tokenizers.load(*(os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")))


def scored(docs):
    labels = docs.sparkSession.createDataFrame([(1, 1), (1, 1), (5, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    return toxicity.score(docs, toxicity.learn(docs, labels))


def contaminated(docs):
    items = docs.sparkSession.createDataFrame([(1, TEXT), (1, TEXT), (None, "word"), (2, None)], "item_id long, text string")
    return decontaminate.contamination(docs, items)


OPERATORS = {
    "toxicity": scored,
    "personal data": lambda docs: personal.find_personal(docs, personal.train_tagger([])),
    "tokens": lambda docs: tokens.encode(docs, tokens.Vocabulary.load(tokens.default_model())),
    "secrets": secrets.find_secrets,
    "redaction": secrets.redact,
    "contamination": contaminated,
    "quality": quality.judge,
    "near duplicates": similar.near_duplicates,
    "language": lambda docs: language.identify(docs, language.Parser.learn(language.labelled_samples(docs))),
    "repeats": passages.without_repeats,
    "lines": lambda docs: lines.apply_bitmaps(docs, lines.keep_bitmaps(docs)),
    "alignment": lambda docs: alignment.align(docs, TOKENIZERS),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(spark, name):
    run = OPERATORS[name]
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string")
    found = run(docs)
    assert sorted(str(r.doc_id) for r in found.collect()) == sorted(str(r[0]) for r in ROWS)
    clashing = docs.select("*", *(F.lit("old").alias(c) for c in found.columns if c not in docs.columns))
    assert run(clashing).count() == len(ROWS)
    assert run(docs.limit(0)).count() == 0


def test_inflected_rare_words_share_their_beginning(spark):
    # Made-up words: those that begin with "grumbo" mark toxic texts, each form is rare.
    docs, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        plain = " ".join(f"w{(i * 7 + k * k) % 50} filler{(i + k) % 9}" for k in range(20))
        docs.append((i, plain + (f" grumbo{i}a w{i % 31} grumbo{i}b" if toxic else f" talk{i}a w{i % 31} talk{i}b")))
        labels.append((i, int(toxic)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    model = toxicity.learn(frame, spark.createDataFrame(labels, "doc_id long, toxic int"))
    new = spark.createDataFrame([(1, "w1 filler2 grumbonew w3"), (2, "w1 filler2 talknew w3")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(new, model).collect()}
    assert scores[1] >= 0.5 > scores[2]
