"""Mix document sources to target weights, measured in words.

Each source gets a share of the wanted total by its weight, but never more than
``max_epochs`` times its own words; what it cannot take goes to the others by
weight. Within a source, documents follow a hash-random key and are taken until
the source's budget is used up, going round again where the budget exceeds the
source. The same input always gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoconcord.llm.prefix import hashed_key, running_total

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   max_epochs: int = 2) -> DataFrame:
    """One row per source: ``source_size`` and ``target``, both in words, and ``epochs`` taken whole.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null
    last, take the weights in turn. The targets fill up like connected vessels:
    sources ordered by how soon they are full are full up to the first one that
    the remaining total cannot fill.
    """
    everything = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = everything.rowsBetween(Window.unboundedPreceding, -1)
    onward = everything.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)) \
        .withColumn("_most", F.col("source_size") * F.lit(float(max_epochs))) \
        .withColumn("_full_at", F.col("_most") / F.col("_weight"))
    left = F.lit(share) * F.sum("source_size").over(whole) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    levels = totals.withColumn("_level", left / F.sum("_weight").over(onward)) \
        .withColumn("_level", F.min(F.when(F.col("_full_at") > F.col("_level"), F.struct("_full_at", "_level")))
                    .over(whole)["_level"])
    target = F.least(F.col("_most"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_most")))
    return levels.withColumn("target", target).select(
        "source", "source_size", "target",
        F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).alias("epochs"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source",
                seed: int = 17, **targets) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns one row per input row: the id, ``source``, ``size``, ``source_size``,
    ``target``, ``key`` (the document's place in its source's order), ``epochs``
    and ``taken``. The document at the cut is taken in part, so a source's sum
    equals its target rounded to a word. Null and empty texts have size 0 and
    are never taken. An empty table gives an empty result. Other columns are
    ignored.
    """
    sized = docs.select(F.col(id_column), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                        hashed_key(seed, F.col(id_column)).alias("key")).checkpoint()
    plan = source_targets(sized, **targets)
    placed = running_total(sized, "size", "key", sized.count(), "before", group="source", ties=(id_column, "size"))
    rest = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long") - F.col("before")
    same = placed["source"].eqNullSafe(plan["source"])
    return placed.join(plan, same).drop(plan["source"]).withColumn(
        "taken", F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))).drop("before")


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source",
                    seed: int = 17, **options) -> DataFrame:
    """The documents of the mix with their own columns, each as often as it is taken.

    Only the place of each source's cut is carried back to the documents, so
    their texts are not shuffled. The document at the cut is taken whole.
    """
    cuts = mix_sources(docs, id_column, text, source, seed, **options).groupBy("source").agg(
        F.max("epochs").alias("_epochs"),
        F.max(F.when(F.col("taken") > F.col("epochs") * F.col("size"), F.col("key"))).alias("_cut"))
    cuts = cuts.withColumnRenamed("source", "_source")
    copies = F.col("_epochs") + F.coalesce(hashed_key(seed, F.col(id_column)) <= F.col("_cut"), F.lit(False)).cast("int")
    return docs.join(cuts, docs[source].eqNullSafe(cuts["_source"])) \
        .withColumn("_copies", copies).where(F.col("_copies") > 0) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(docs.columns)
