"""All analyses over one dataset of exported collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.stats import FEATURES
from reviewlens.plans import delivery, reports, segments, stats, text
from reviewlens.sources import stored, tables


def analyse_dataset(spark: SparkSession, exports: str, dataset: str, words_dir: str, out_dir: str) -> DataFrame:
    """Load the collections ``<exports>/<dataset>/reviews`` and ``.../meta`` (JSON lines) and analyse them.

    ``words_dir`` holds the tables ``lexicon`` and ``stop_words``. ``out_dir`` gets the loaded tables with their
    quarantined lines (``loaded``), the ten rankings as CSV reports (``reports``), the segment table (``segments``),
    the keywords of one segment (``segment_keywords``), and the feature terms and complaint phrases of the most-reviewed
    product (``feature_terms``, ``complaint_phrases``).

    Returns the rankings (``report``, ``position``, ``item``, ``value_1``, ``value_2``) and both correlation matrices
    (``item`` and ``other_item`` are the features, ``value_1`` their correlation).
    """
    loaded = f"{out_dir}/loaded"
    delivery.load_review_collection(spark, f"{exports}/{dataset}/reviews", loaded, f"{out_dir}/quarantine/reviews")
    delivery.load_catalogue_collection(spark, f"{exports}/{dataset}/meta", loaded, f"{out_dir}/quarantine/meta")
    for name in ("lexicon", "stop_words"):
        stored.write_parquet(tables.read_table(spark, words_dir, name), tables.table_path(loaded, name))

    rankings = reports.run_rankings(spark, loaded, f"{out_dir}/reports")
    members = segments.product_segmentation(spark, loaded, out_dir).where(F.col("cluster") == segments.DEFAULT_SEGMENT)
    stored.write_parquet(text.keywords_of(spark, loaded, members), f"{out_dir}/segment_keywords")
    stored.write_parquet(text.product_feature_terms(spark, loaded), f"{out_dir}/feature_terms")
    stored.write_parquet(text.complaint_phrases(spark, loaded), f"{out_dir}/complaint_phrases")

    place = lambda c: F.array_position(F.array(*(F.lit(f) for f in FEATURES)), F.col(c))
    matrices = stats.correlation_study(spark, loaded).select(
        F.col("method").alias("report"),
        ((place("col_a") - 1) * len(FEATURES) + place("col_b")).cast("int").alias("position"),
        F.col("col_a").alias("item"),
        F.col("col_b").alias("other_item"),
        F.col("corr").alias("value_1"),
        F.lit(None).cast("double").alias("value_2"),
    )
    ranked = rankings.withColumn("other_item", F.lit(None).cast("string")).select(matrices.columns)
    return ranked.unionByName(matrices)
