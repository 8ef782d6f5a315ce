"""Jobs that apply the corpus operators to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import decontaminate, exact_dedup, language_id, lexical_search, line_dedup, lm_score, near_dedup, ngram_join, packing, quality, secrets, toxicity
from reviewlens.llm.labelled import fold


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _predicted(score: str) -> Column:
    return F.when(F.col(score) >= 0.5, 1).otherwise(0).alias("predicted")


def identify_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page."""
    return language_id.page_languages(_table(spark, data_dir, "pages"), _table(spark, data_dir, "documents"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and model scores of every document; the fold of remainder 1 of 5 is held out."""
    return lm_score.score_texts(_table(spark, data_dir, "documents"), fold("doc_id", 5) != 1)


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document repeats of the benchmark items."""
    return decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; the fold of remainder 1 of 3 is held out of training."""
    held_out = fold("doc_id", 3) == 1
    scored = quality.quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), _predicted("quality"))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document, with a digest of those in known forms."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    return found.withColumn("base_sha256", F.sha2("known", 256)).drop("known")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), words=2, similarity=80)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; the fold of remainder 0 of 5 is held out of training."""
    held_out = fold("doc_id", 5) == 0
    scored = toxicity.toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), _predicted("toxicity"))


def remove_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that are found on many sites."""
    return line_dedup.remove_boilerplate(_table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents tokenized and packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share four fifths of their five-word shingles, by the group that their links make."""
    return ngram_join.similar_documents(_table(spark, data_dir, "documents"))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
