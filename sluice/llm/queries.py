"""Each operator applied to the tables of a folder: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (alignment, archive, audit, decontaminate, forest, language_model, licenses,
                        mixing, nearest, quality, repeats, simhash)
from sluice.tables import read_table


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning, by the checksum of its id; null ids are not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part,
                      F.lit(False))


def _each(n: str) -> Column:
    """Repeat a row that stands for ``n`` equal ones."""
    return F.explode(F.sequence(F.lit(1), F.col(n).cast("int"))).alias("_nth")


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def capture_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, and list the archived captures in order of URL and time."""
    found = archive.capture_histories(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured_at", "archive")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest.nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0", 5)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that stand elsewhere too."""
    return repeats.remove_repeats(_texts(spark, tables_dir), 35).select(
        "_row.doc_id", "n_words", "n_removed", "kept_sha256")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from three quarters of the labels."""
    docs, labels = _texts(spark, tables_dir), read_table(spark, tables_dir, "labels")
    model = quality.fit(docs, labels.where(~held_out(4, 2)))
    return quality.score(docs, model).select("_row.doc_id", "score", "predicted").select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(_texts(spark, tables_dir)).select(
        F.col("_id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs, keep=["doc_id"]).select("_row.doc_id", "size", "source_size", "target",
                                   (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items they come from."""
    found = decontaminate.find_benchmark(_texts(spark, tables_dir),
                                         read_table(spark, tables_dir, "benchmark"))
    return found.select(
        F.col("_id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"),
        F.size("hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"), _each("n")).drop("_nth")


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of each document by a model of four fifths of them."""
    docs = _texts(spark, tables_dir).withColumn("train", ~held_out(5, 1))
    model = language_model.fit(docs)
    return language_model.score(docs, model).select(
        "_row.doc_id", (~F.col("_row.train")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document names by phrase or by notice."""
    start, label = F.col("places.at").cast("array<long>"), F.col("places.label")
    return licenses.scan_licenses(_texts(spark, tables_dir)).select(
        F.col("_id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"),
        F.size("places").cast("long").alias("n_base"), F.array_min(start).alias("first_word"),
        F.array_max(start).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(label)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(label, "notices")), ",").alias("labels"),
        "score", _each("n")).drop("_nth")


def token_alignment(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer group and link in each document.

    ``tokenizers`` is the folder of both vocabulary files; by default TOKENIZER_DIR names it.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = alignment.align(_texts(spark, tables_dir), f"{folder}/byte_bpe_50k.json",
                              f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return alignment.count_links(aligned.withColumn("groups", digest)).withColumnRenamed(
        "groups", "groups_sha256")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order."""
    return audit.audit_filters(read_table(spark, tables_dir, "documents"),
                               read_table(spark, tables_dir, "labels"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of the same label with a cosine of 0.93 or more, and the groups they form."""
    return forest.near_vectors(read_table(spark, tables_dir, "embeddings"), 0.93)
