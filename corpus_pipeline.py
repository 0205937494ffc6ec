"""From raw documents to training tokens, in five stages.

Each stage is a function of (spark, docs, root) that works on all documents its
predecessor kept. All but the last return the columns of ``documents``.
Documents without an id can't be followed through the stages and are left out
at the start; an empty table passes through as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import decontaminate, language, secrets, similar, tokens
from paddock.llm.staging import leaves_result, staged
from paddock.operators.dividing import divided
from paddock.sources.tables import read_table

#: Text in an unknown language needs nearly a phrase for each character; known ones need about a quarter.
MOST_PHRASES = 0.6


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the labelled languages; a missing ``lang`` is filled in."""
    docs = docs.where("doc_id is not null")
    found = language.identify(docs, language.Parser.learn(language.labelled_samples(docs)))
    kept = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("phrases_per_char") <= MOST_PHRASES))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    found = similar.near_duplicates(docs)
    is_first = F.col("doc_id") == F.col("component_id")
    ids = found.groupBy("doc_id").agg(F.count("*").alias("n"), F.max(is_first).alias("first"))
    some, others = divided(docs.where("doc_id is not null"), staged(ids.where("n > 1 or not first"), "repeated"), "doc_id")
    kept = some.join(found.where(is_first).select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).union(others)


@leaves_result
def _contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    return decontaminate.contamination(docs, items).where("contaminated").select("doc_id")


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that don't repeat benchmark items to any notable part."""
    found = _contaminated(docs, read_table(spark, root, "benchmark"))
    some, others = divided(docs, found, "doc_id")
    return some.join(found, "doc_id", "left_anti").select(*docs.columns).union(others)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenized(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The tokens of every document."""
    return tokens.encode(docs, tokens.Vocabulary.load(tokens.default_model()))


STAGES = [
    ("known language", known_language),
    ("one of similar", one_of_similar),
    ("without benchmark", without_benchmark),
    ("without secrets", without_secrets),
    ("tokens", tokenized),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written to the shared folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
