"""Jobs that apply each operator to its whole table with production settings.

Every job takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoconcord.llm import (decontamination, fill_in_middle, html_text, jaccard_join, language_id, mixing, nearest_vectors,
                            pivot_clusters, repeats, sharding, url_reputation, warc)
from geoconcord.session import work_root

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark's items with their last sentence taken as the answer."""
    question, answer = decontamination.split_answer(F.col("text"))
    return _table(spark, tables, "benchmark").select("item_id", question.alias("question"), answer.alias("answer"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the items."""
    return decontamination.find_leaks(_table(spark, tables, "documents"), benchmark_items(spark, tables))


def shingle_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 85 % or more."""
    return jaccard_join.jaccard_groups(_table(spark, tables, "documents"), width=4, percent=85)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC archives that hold each payload once, and list the records read back."""
    pages = _table(spark, tables, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    path = f"{work_root(spark)}/archives"
    warc.write_archives(warc.resolve_revisits(pages), path, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.read_archives(spark, path, with_payload=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by rule or by its host's reputation.

    A page's outcome is the label of the document whose text it carries: bad if toxic or of low quality.
    """
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    keys = _table(spark, tables, "documents").select("doc_id", url_reputation.text_key(F.col("text")).alias("text_key"))
    labelled = _table(spark, tables, "labels").select("doc_id", bad.alias("bad")).join(keys, "doc_id")
    pages = _table(spark, tables, "pages")
    texts = pages.select("page_id", html_text.extract_main_text(F.col("html")).alias("text"))
    # Reputations read the outcomes several times; the pages should be parsed once.
    outcomes = url_reputation.outcomes_by_text(texts, labelled).checkpoint()
    return url_reputation.judge_urls(pages, outcomes, URL_RULES)


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    vectors = _table(spark, tables, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document a mix of the sources to weights 3, 1 and 2 takes."""
    return mixing.mix_sources(_table(spark, tables, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur elsewhere too, and the spans to cut."""
    return repeats.remove_repeats(_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans")


def shard_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Deal all documents to eight shards in a reproducible random order, with equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = _table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shard_rows(sized).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                             F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _table(spark, tables, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = language_id.fit_language_model(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_id.identify_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    text = html_text.extract_main_text(F.col("html"))
    return _table(spark, tables, "pages").select("page_id", "url", text.alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def middles_to_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with digests of the output and of the text restored from it."""
    cut = fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id"))
    docs = _table(spark, tables, "documents").select("doc_id", cut.alias("cut"))
    restored = fill_in_middle.restored_text(F.col("cut.output"), F.col("cut.form"))
    return docs.select("doc_id", "cut.n", "cut.form", "cut.prefix_chars", "cut.middle_chars",
                       F.sha2("cut.output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings in 40 clusters, with each cluster's inertia and a digest of its centroid."""
    found = pivot_clusters.cluster_vectors(_table(spark, tables, "embeddings"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
