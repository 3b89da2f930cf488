"""Deal rows to shards in a reproducible random order that can be computed for any row.

Rows are numbered from 0 without gaps. A Feistel network permutes the numbers:
it is a bijection on the next larger power of four, and numbers that land
outside the row range walk on through it until they land inside. Row ``p`` of
the shuffled order lies in shard ``p mod shards`` at slot ``p div shards``, so
shard sizes differ by one row at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoconcord.llm.prefix import hashed_key, running_total
from geoconcord.llm.wordhash import mix

ROUNDS = 6


def permute(numbers: np.ndarray, rows: int, seed: int, inverse: bool = False) -> np.ndarray:
    """The places of row ``numbers`` in the shuffled order of ``rows`` rows, or back from places."""
    half = np.uint64(max(1, ((rows - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(ROUNDS + 1))
    out = numbers.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & mask
        for key in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (mix(left ^ key) & mask), left
            else:
                left, right = right, left ^ (mix(right ^ key) & mask)
        out[outside] = (left << half) | right
        outside = out >= np.uint64(rows)
    return out.astype(np.int64)


def shard_rows(df: DataFrame, id_column: str = "doc_id", shards: int = 8, seed: int = 29) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; both depend on the ids, the row count and the seed alone.

    Rows that share an id, null included, take neighbouring row numbers in
    either order. An empty table stays empty. Other columns are kept.
    """
    rows = df.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), rows, seed))

    numbered = running_total(df.withColumn("_key", hashed_key(seed, F.col(id_column))).withColumn("_one", F.lit(1)),
                             "_one", "_key", rows, "_number", ties=(id_column,))
    placed = numbered.withColumn("_place", place("_number"))
    return placed.withColumn("shard", (F.col("_place") % shards).cast("int")) \
        .withColumn("slot", F.floor(F.col("_place") / shards)).drop("_key", "_one", "_number", "_place")
