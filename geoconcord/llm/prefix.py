"""Running totals over any number of rows without a sort in one task.

Rows are ordered by a uniform 64-bit key. Its leading bits cut each group into
ranges of a few thousand rows; the ranges' sums are added up in order, and each
range is then summed on its own from where the one before it ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 8192


def hashed_key(seed: int, *columns: Column) -> Column:
    """A reproducible pseudo-random long for the row that the columns name."""
    return F.xxhash64(F.lit(seed), *columns)


def range_of(key: Column, rows: int) -> Column:
    """The range of ``key`` when ``rows`` rows are cut into ranges of about ROWS_PER_RANGE."""
    bits = max(0, (rows // ROWS_PER_RANGE).bit_length())
    return F.shiftright(key, 64 - bits) if bits else F.lit(0).cast("long")


def running_total(df: DataFrame, value: str, key: str, rows: int, name: str, group: str | None = None,
                  ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group, by ``key``.

    A null group is a group of its own. Rows equal in ``key`` follow ``ties``;
    rows equal in these as well take either order. ``rows`` is the row count.
    """
    grouping = F.struct(F.col(group)) if group else F.struct(F.lit(0))
    ranged = df.withColumn("_group", grouping).withColumn("_range", range_of(F.col(key), rows))
    sums = ranged.groupBy("_group", "_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_group", "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_group", "_range").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(starts, ["_group", "_range"]) \
        .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0))) \
        .drop("_group", "_range", "_start")
