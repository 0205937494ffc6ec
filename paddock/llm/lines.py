"""Removal of lines that an earlier document already has, with Spark's own functions only.

Lines are compared trimmed and with A-Z lower-cased, by 128-bit hashes. The hashes are
range-partitioned and sorted by document and place, so that each group of equal lines
passes by once, its first document in front. A line found in a large share of all
documents would still fill one task: such lines are found by a frequency sketch, their
first document by a plain aggregation, and both are sent to every task instead.

The result is a bitmap of the lines to keep per document, not text: 64 lines a word,
without the words that keep every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.staging import staged
from paddock.sources.tables import read_table

#: Shorter lines are never removed: they repeat by chance.
LEAST_CHARS = 10
#: So many of the most frequent lines are handled apart. The sketch finds every line that makes up more than about 1/4000 of all.
FREQUENT = 1000
#: Entries in a sketch; it decides how rows travel, never what is removed.
TRACKED = 10_000
#: Sketches are merged in this many groups first.
SKETCH_GROUPS = 64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SPACES = " \t\n\x0b\f\r"


def lines_of(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What equal lines have in common: no outer white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_SPACES)), _UPPER, _LOWER)


def _frequent(lines: DataFrame) -> DataFrame:
    """First halves of the hashes of the most frequent lines, ``FREQUENT`` rows at most."""
    sketches = lines.groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("g")).agg(F.expr(f"approx_top_k_accumulate(high, {TRACKED}) as s"))
    # Grouped, since Spark can't merge the sketch of a partition without rows.
    top = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(s, {TRACKED}), {FREQUENT}) as top"))
    return top.select(F.explode("top.item").alias("high"))


def repeated_lines(docs: DataFrame, least: int = LEAST_CHARS) -> DataFrame:
    """doc_id, ``body`` (hash of the text) and number (from 0) of every line that a document with a smaller id has."""
    each = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("body"), F.posexplode(lines_of(F.col("text"))).alias("line", "words"))
    keys = each.select("doc_id", "body", "line", line_key(F.col("words")).alias("key")).where(F.length("key") >= least)
    lines = staged(keys.select(F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"), "doc_id", "body", "line"), "lines")

    frequent = staged(_frequent(lines), "frequent-lines")
    first = lines.join(F.broadcast(frequent), "high").groupBy("high", "low").agg(F.min("doc_id").alias("first"))
    common = lines.join(F.broadcast(first), ["high", "low"])

    others = lines.join(F.broadcast(frequent), "high", "left_anti").repartitionByRange("high", "low")
    in_order = Window.partitionBy("high", "low").orderBy("doc_id", "line")
    others = others.withColumn("first", F.first("doc_id").over(in_order))
    return common.unionByName(others).where("doc_id > first").select("doc_id", "body", "line")


def keep_bitmaps(docs: DataFrame, least: int = LEAST_CHARS) -> DataFrame:
    """Which lines to keep of each document that loses any.

    Takes ``doc_id`` and ``text``. Lines of ``least`` characters or more that several
    documents have stay in the one with the smallest id only, there as often as it has
    them. Returns doc_id, ``body`` (hash of the text), n_dropped and ``keep``: for words
    of 64 lines, the word's number and its bits, lowest first, 1 for a line that stays.
    Words that keep all their lines are left out, documents that keep all lines too.

    Rows that share an id count as one document, each with its own bitmap; rows without
    an id keep their lines and don't count. An empty table gives an empty result, and
    further columns don't matter.
    """
    word = (F.col("line") / 64).cast("int").alias("word")
    gone = repeated_lines(docs, least).groupBy("doc_id", "body", word).agg(F.expr("bit_or(shiftleft(1L, line % 64))").alias("gone"))
    bits = F.struct("word", F.bitwise_not("gone").alias("bits"))
    return gone.groupBy("doc_id", "body").agg(F.sum(F.bit_count("gone")).alias("n_dropped"), F.sort_array(F.collect_list(bits)).alias("keep"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_lines (before), n_dropped, and the text of the lines that stay (null becomes empty)."""
    # One word for each 64 lines up to the last that loses any, so that a line's bit is found by its number.
    gap = lambda x, i: x["word"] - F.when(i == 0, 0).otherwise(F.get("keep", i - 1)["word"] + 1)
    dense = F.flatten(F.transform("keep", lambda x, i: F.concat(F.array_repeat(F.lit(-1).cast("long"), gap(x, i)), F.array(x["bits"]))))
    masks = bitmaps.select("doc_id", "body", "n_dropped", dense.alias("mask"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("body"))
    stays = lambda _, i: F.coalesce(F.getbit(F.get("mask", (i / 64).cast("int")), i % 64) == 1, F.lit(True))
    lines = texts.join(masks, ["doc_id", "body"], "left").select("doc_id", "n_dropped", "mask", lines_of(F.col("text")).alias("lines"))
    kept = F.when(F.col("mask").isNull(), F.col("lines")).otherwise(F.filter("lines", stays))
    return lines.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(kept, "\n").alias("text"),
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table without lines that earlier documents have, each text given by its SHA-256."""
    docs = read_table(spark, root, "documents")
    kept = apply_bitmaps(docs, keep_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
