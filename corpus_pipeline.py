"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), with the columns of the documents table in ``docs``, and returns what it keeps
in the same columns; the last one returns the packed pieces. A stage's result is written before the next one starts, so
a lost executor costs no more than a part of one stage. Null and empty texts pass every stage, and an empty table gives
an empty result. Rows that share an id count as one document: they stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.decontaminate import SPAN, contamination, word_list
from reviewlens.llm.line_dedup import remove_boilerplate
from reviewlens.llm.native import scratch, stored
from reviewlens.llm.near_dedup import near_duplicates
from reviewlens.llm.packing import pack_documents
from reviewlens.llm.toxicity import toxicity


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    scored = toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.where("toxicity < 0.5").select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that many sites repeat; near duplicates count as one document."""
    cleaned = remove_boilerplate(docs, groups=near_duplicates(docs, in_sql=True))
    length = F.when(F.col("n_lines_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark. Items too short for one are left out: a few common words would
    remove nearly every document."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    passages = benchmark.where(F.size(word_list(F.coalesce("text", F.lit("")))) >= SPAN)
    return _without(docs, contamination(docs, passages).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as pieces of token sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        with scratch(spark):
            docs = stored(stage(spark, docs, data_dir), f"pipeline_{name.replace(' ', '_')}", result=True)
    return docs
