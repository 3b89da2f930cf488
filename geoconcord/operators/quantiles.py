"""Exact order statistics per group without gathering a group in one task.

``lower_quantile`` returns, per group, the value of rank ``ceil(q * n)`` among
the group's non-null values (the lower median for q = 0.5). It runs in two
passes over the data:

1. ``percentile_approx`` with accuracy ``A`` gives, per group, two values whose
   ranks are guaranteed to lie below and above the wanted rank (its rank error
   is at most n / A, and the bounds are taken 2 / A away from q);
2. per group, the rows below the lower bound are counted, and the values inside
   the band are counted per distinct value; a running sum over those few
   distinct values locates the wanted rank exactly.

The band holds about 4 n / A rows, compressed by value, so no task ever holds a
whole group, and repeated values cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000


def group_id(keys: Sequence[str]):
    """A non-null text id per distinct key combination; null keys are values too."""
    return F.to_json(F.struct(*[F.col(k) for k in keys]), {"ignoreNullFields": "false"})


def lower_quantile(df: DataFrame, keys: Sequence[str], value: str, q: float = 0.5,
                   out: str | None = None, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per group of ``keys``, the exact value of rank ceil(q * n) among non-null values.

    Returns the key columns and ``out``; groups without values are absent.
    """
    out = out or f"{value}_q"
    keys = list(keys)
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(value)).select(
        group_id(keys).alias("_g"), *keys, F.col(value).cast("double").alias("_v"))
    delta = 2.0 / accuracy
    lo_q, hi_q = max(q - delta, 0.0), min(q + delta, 1.0)
    bounds = vals.groupBy("_g").agg(
        *[F.first(k).alias(k) for k in keys],
        F.count("*").alias("_n"),
        F.percentile_approx("_v", [lo_q, hi_q], accuracy).alias("_b"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"),
    ).select(
        "_g", *keys,
        F.greatest(F.ceil(F.lit(q) * F.col("_n")).cast("long"), F.lit(1)).alias("_k"),
        (F.col("_min") if lo_q == 0.0 else F.col("_b")[0]).alias("_lo"),
        (F.col("_max") if hi_q == 1.0 else F.col("_b")[1]).alias("_hi"),
    )
    # Rows below the band collapse into one count (value null); band rows are counted per value.
    tagged = vals.select("_g", "_v").join(bounds.select("_g", "_lo", "_hi"), "_g", "inner") \
        .where(F.col("_v") <= F.col("_hi"))
    counts = tagged.groupBy("_g", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_bv")) \
        .agg(F.count("*").alias("_c"))
    w = Window.partitionBy("_g").orderBy(F.col("_bv").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_cum", F.sum("_c").over(w)).join(bounds.select("_g", *keys, "_k"), "_g", "inner")
    picked = ranked.where(F.col("_bv").isNotNull() & (F.col("_cum") >= F.col("_k"))) \
        .groupBy("_g").agg(*[F.first(k).alias(k) for k in keys], F.min("_bv").alias(out))
    return picked.select(*keys, out)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating null keys as equal (null groups are groups too)."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
