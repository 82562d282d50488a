"""Bloom filters made of Spark's bitmap functions: built, broadcast and tested inside the JVM.

A filter is a table of (bucket, bitmap) rows with 4 KB of bits each. Its size is
a power of two chosen from the number of keys and never above ``MAX_BITS``, so a
broadcast filter takes 128 MB at most. Past that size it answers "maybe" more
often; callers treat "maybe" exactly, so results do not depend on the size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 32
MAX_BITS = 1 << 30
HASHES = 2


def filter_bits(keys: int) -> int:
    """Bits of a filter for that many keys: a power of two, 2**15 to ``MAX_BITS``."""
    return min(MAX_BITS, 1 << max(15, (keys * BITS_PER_KEY - 1).bit_length()))


def positions(key: Column, bits: int) -> list[Column]:
    """The bit positions (from 1) that a key sets, one per hash function."""
    return [F.pmod(F.xxhash64(F.lit(i), key), F.lit(bits)) + 1 for i in range(HASHES)]


def membership_filter(keys: DataFrame, key: str, bits: int) -> DataFrame:
    """Bits set by at least one key."""
    at = keys.select(F.explode(F.array(*positions(keys[key], bits))).alias("position"))
    return _bitmaps(at)


def repetition_filter(keys: DataFrame, key: str, bits: int) -> DataFrame:
    """Bits set by more than one row: a key seen twice finds all of its bits here.

    Counts are combined before the shuffle, which moves bit positions, not rows.
    """
    at = keys.select(F.explode(F.array(*positions(keys[key], bits))).alias("position"))
    return _bitmaps(at.groupBy("position").count().filter("count > 1"))


def _bitmaps(at: DataFrame) -> DataFrame:
    return at.groupBy(F.bitmap_bucket_number("position").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bitmap"))


def mark(df: DataFrame, key: Column, bloom: DataFrame, bits: int) -> DataFrame:
    """Columns ``row`` (all of ``df``) and ``maybe`` (may the key be in the filter?), without a shuffle.

    A null key is in no filter.
    """
    spots = positions(key, bits)
    out = df.select(F.struct("*").alias("row"), key.isNotNull().alias("maybe"),
                    *(p.alias(f"p{i}") for i, p in enumerate(spots)))
    for i in range(len(spots)):
        side = F.broadcast(bloom.select(F.col("bucket").alias("b"), F.col("bitmap").alias("m")))
        out = out.join(side, F.bitmap_bucket_number(f"p{i}") == F.col("b"), "left")
        bit = F.bitmap_bit_position(f"p{i}")
        byte = F.conv(F.hex(F.substring("m", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
        out = out.withColumn("maybe", F.col("maybe") & F.coalesce(is_set, F.lit(False))).drop("b", "m")
    return out.select("row", "maybe")


def split(df: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``key`` may be among ``keys`` (same column name), and the rest, which surely is not.

    ``keys`` should be a stored table: it is counted, then read once to build the filter.
    """
    bits = filter_bits(keys.count())
    marked = mark(df, df[key], membership_filter(keys, key, bits), bits)
    return marked.filter("maybe").select("row.*"), marked.filter("NOT maybe").select("row.*")
