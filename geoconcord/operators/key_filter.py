"""Leave rows out before a join that would move them in vain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 18


def possibly_named(df: DataFrame, key: str, names: DataFrame) -> DataFrame:
    """The rows whose ``key`` may be among ``names`` (a column of the same name), and hardly any others.

    A bit per hash tells which names there are. All bits together are at most
    FILTER_WORDS longs, however many names there are, so every task can have them.
    """
    hashed = F.xxhash64(key)
    word, bit = F.pmod(hashed, F.lit(FILTER_WORDS)), F.shiftrightunsigned(hashed, 58).cast("int")
    bits = names.select(word.alias("_word"), bit.alias("_bit")).distinct() \
        .groupBy("_word").agg(F.sum(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    return df.withColumn("_word", word).join(F.broadcast(bits), "_word") \
        .where(F.getbit("_bits", bit) == 1).drop("_word", "_bits")
