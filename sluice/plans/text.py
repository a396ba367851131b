"""Segmentation jobs over a folder of input tables (``seg_requests``, ``word_freqs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import text
from sluice.operators.new_words import new_words
from sluice.session import apply_job_settings, fresh_folder
from sluice.tables import read_table, written


def dictionary_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.load_dictionary(read_table(spark, tables_dir, "word_freqs"))


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return text.validate_requests(read_table(spark, tables_dir, "seg_requests"))


def segment_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _validated(spark, tables_dir).select("req_id", "valid", "raw")


def segment_rejects(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write request bodies that hold no text to a quarantine table, with the reason."""
    rejects = _validated(spark, tables_dir).where("NOT valid").select("req_id", "body", "reason")
    return written(rejects, "segment-rejects", path)


def segment_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = _validated(spark, tables_dir).where("valid").select("req_id", "raw")
    return text.segment_texts(valid, dictionary_load(spark, tables_dir))


def segmentation_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Answer every request, and write the answers as JSON lines."""
    apply_job_settings(spark)
    results = text.segmentation_results(read_table(spark, tables_dir, "seg_requests"),
                                        dictionary_load(spark, tables_dir))
    return written(results, "segmentation", path, "json")


def texts_with_words(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """raw and words of every text row (req_id, raw).

    The words of a text add up to it, so the texts themselves are never shuffled.
    """
    return text.segment_texts(texts, dictionary).select(F.array_join("words", "").alias("raw"), "words")


def segment_to_folder(requests: DataFrame, word_freqs: DataFrame, out: str) -> DataFrame:
    """Segment all texts of ``requests`` into the new folder ``out`` and return the word counts.

    ``out/texts`` gets a JSON object with raw and words per valid request and line,
    ``out/rejects`` the other bodies with a reason, and ``out/words`` the counts.
    """
    apply_job_settings(requests.sparkSession)
    checked = text.validate_requests(requests)
    written(checked.where("NOT valid").select("req_id", "body", "reason"), "rejects", f"{out}/rejects")
    valid = checked.where("valid").select("req_id", "raw")
    texts = written(texts_with_words(valid, text.load_dictionary(word_freqs)), "texts", f"{out}/texts", "json")
    return written(text.word_uses(texts), "words", f"{out}/words")


def corpus_words_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Segment the whole corpus of request texts and count how often each word is used."""
    return segment_to_folder(read_table(spark, tables_dir, "seg_requests"),
                             read_table(spark, tables_dir, "word_freqs"), path or fresh_folder(spark, "corpus-words"))


def text_keywords(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The words that best tell each request text from the others."""
    return text.keywords(written(segment_corpus(spark, tables_dir), "segmented-texts"), top)


def new_words_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Find words that the dictionary lacks, and write the dictionary extended by them.

    The new folder ``path`` gets ``words``, the words found, and ``dictionary`` with
    word, freq and tag, which ``segment_texts`` takes.
    """
    path = path or fresh_folder(spark, "new-words")
    dictionary = dictionary_load(spark, tables_dir)
    found = written(new_words(_validated(spark, tables_dir).where("valid"), dictionary), "words", f"{path}/words")
    added = found.selectExpr("word", "uses AS freq", "CAST(NULL AS string) AS tag")
    written(dictionary.unionByName(added), "dictionary", f"{path}/dictionary")
    return found
