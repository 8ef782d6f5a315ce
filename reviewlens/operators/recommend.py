"""Product recommendations from the catalogue's links between products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.joins import is_small, lookup_join, skew_join
from reviewlens.operators.versions import REVIEW_KEY

CANDIDATES_PER_TASK = 500_000  # suggestions that one task counts, about
REVIEWED = -1  # in place of a candidate's number of reviews: the reviewer knows it


def latest_ratings(reviews: DataFrame) -> DataFrame:
    """(reviewerID, asin, overall) of each review's latest version."""
    return reviews.groupBy(*REVIEW_KEY).agg(F.max_by("overall", "unixReviewTime").alias("overall"))


def suggestions(meta: DataFrame, ratings: DataFrame) -> DataFrame:
    """(asin, suggested): per product, the catalogue products its links name, each with its ``reviews``.

    ``ratings`` has one row per review. A product is named once however many of its lists hold it; null maps, lists and
    entries name nothing.
    """
    popularity = ratings.groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"))
    products = meta.select("asin").distinct().join(popularity, "asin", "left").select(
        F.col("asin").alias("candidate"), F.coalesce("reviews", F.lit(0)).alias("reviews")
    )
    lists = meta.select("asin", F.explode(F.map_values("related")).alias("linked"))
    links = lists.select("asin", F.explode("linked").alias("candidate")).where("candidate is not null").distinct()
    return lookup_join(links, products, "candidate").groupBy("asin").agg(F.collect_list(F.struct("candidate", "reviews")).alias("suggested"))


def recommend(ratings: DataFrame, suggested: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` catalogue products per reviewer that the products they rated above 3 link to.

    ``ratings`` has one row per reviewer and product, ``suggested`` is what :func:`suggestions` gives. Candidates that the
    reviewer has reviewed are left out; the rest are ordered by the number of liked products that suggest them, then by
    their number of reviews, then by asin.

    Suggestions travel as one list per product. They are unfolded only where a reviewer's ratings are together, in so
    many tasks that each holds a bounded number of them.
    """
    links = suggested.select("asin", F.size("suggested").alias("links"))
    counts = ratings.groupBy("asin").agg(F.count(F.lit(1)).alias("count"))
    total = counts.join(links, "asin", "left").agg(F.sum(F.col("count") * (1 + F.coalesce("links", F.lit(0))))).first()[0] or 0
    tasks = max(ratings.sparkSession.sparkContext.defaultParallelism, -(-total // CANDIDATES_PER_TASK))
    if is_small(suggested):
        rows = ratings.repartition(tasks, "reviewerID").join(F.broadcast(suggested), "asin", "left")
    else:
        rows = skew_join(ratings, suggested, "asin", "left", counts).repartition(tasks, "reviewerID")
    reviewed = F.array(F.struct(F.col("asin").alias("candidate"), F.lit(REVIEWED).alias("reviews")))
    named = F.when(F.col("overall") > 3, F.col("suggested"))
    found = rows.select("reviewerID", F.explode(F.coalesce(F.concat(reviewed, named), reviewed)).alias("s"))
    scored = found.groupBy("reviewerID", F.col("s.candidate").alias("asin")).agg(
        F.count(F.lit(1)).alias("score"), F.min("s.reviews").alias("reviews")
    )
    new = scored.where(F.col("reviews") != REVIEWED)
    order = Window.partitionBy("reviewerID").orderBy(F.desc("score"), F.desc("reviews"), F.asc("asin"))
    return new.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select("reviewerID", "position", "asin", "score")
