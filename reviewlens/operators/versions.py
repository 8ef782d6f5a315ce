"""Keep the latest version of each review and of each catalogue record.

Both reductions are aggregations (``max_by`` over a version key), which Spark
combines map-side, so a key with many copies never gathers its rows in one
task. They are idempotent and order-free: applying a batch twice, or batches
in any order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.schemas import META, REVIEWS

REVIEW_KEY = ["reviewerID", "asin"]


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """One row per (reviewerID, asin): the row with the greatest unixReviewTime.

    Rows equal in reviewerID, asin and unixReviewTime are identical, so the
    winner is unique.
    """
    cols = [f.name for f in REVIEWS.fields]
    latest = reviews.groupBy(*REVIEW_KEY).agg(
        F.max_by(F.struct(*cols), F.col("unixReviewTime")).alias("row")
    )
    return latest.select("row.*")


def reviewers_per_product(reviews: DataFrame) -> DataFrame:
    """Per asin, the number of distinct reviewers: its review count after merging versions."""
    pairs = reviews.groupBy("asin", "reviewerID").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("asin").agg(F.count(F.lit(1)).alias("reviews_count_product"))


def latest_records(records: DataFrame) -> DataFrame:
    """One catalogue record per asin: the one with the greatest (source_file, line_no)."""
    cols = [f.name for f in META.fields]
    latest = records.groupBy("asin").agg(
        F.max_by(F.struct(*cols), F.struct("source_file", "line_no")).alias("row")
    )
    return latest.select("row.*")
