"""Telling the rows that some keys may concern from all others, so that only those are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each key: about one in so many of the other rows is taken for a match.
BITS = 32
#: Most bits in all, 32 MB. With more keys than fit, more of the other rows are taken for matches.
MOST_BITS = 1 << 28


def divided(df: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` may be in ``keys``, and those whose isn't.

    All tasks get a bitmap of the hashed keys, so no row moves. A few rows
    without a match are among the first; an exact join has to follow for them.
    ``keys`` is read twice and should be stored. Rows with equal keys stay together.
    """
    bits = min(MOST_BITS, 1 << max(15, (BITS * keys.count()).bit_length()))
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    part, at = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = keys.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.call_function("getbit", byte, (at % 8).cast("int"))
    marked = df.join(F.broadcast(bitmaps), part == F.col("_part"), "left").withColumn("_may", F.coalesce(bit == 1, F.lit(False)))
    return marked.where("_may").select(*df.columns), marked.where("not _may").select(*df.columns)
