"""Prepares a training corpus from the table ``documents`` in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps.
``run`` writes each stage's result to the shared checkpoint folder and reads it
back for the next one, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontaminate, mixing, quality, repeats, simhash
from sluice.llm.queries import held_out
from sluice.llm.tables import stored
from sluice.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null texts are scored as empty ones.  Rows that repeat are judged alike.
    """
    labels = read_table(spark, tables_dir, "labels").where(~held_out(4, 2))
    return quality.score(docs, quality.fit(docs, labels)).where("predicted = 1").select("_row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Null and empty texts form one group.  Unlike texts that share an id all stay.
    """
    return simhash.one_of_each(docs, shingle=3, max_bits=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of 35 words and more that stand in several places.

    Documents stay, also if nothing of their text is left; null texts stay null.
    """
    cut = repeats.remove_repeats(docs, 35)
    columns = [F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns]
    return _measured(cut.select(*columns))


def cut_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of benchmark items.

    Documents stay, also if nothing of their text is left; null texts stay null.
    """
    return _measured(decontaminate.remove_benchmark(docs, read_table(spark, tables_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that sources come near their target weights.

    Adds ``copies``, the number of times a document is to be read, and its
    source's ``target`` in words.  Documents that are not taken are left out, and
    columns of the documents with the names of the new ones are replaced.
    """
    new = ["size", "target", "copies"]
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c not in new]
    return mixing.mix(docs).where("copies > 0").select(*kept, *new)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each),
    ("repeated passage removal", cut_repeats),
    ("benchmark decontamination", cut_benchmark),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
