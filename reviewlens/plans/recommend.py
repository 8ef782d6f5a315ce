"""Recommendation job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import recommend
from reviewlens.session import job_dir
from reviewlens.sources import stored, tables


def recommend_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Up to ten catalogue products for each reviewer, linked from products they rated well and new to them.

    The latest ratings are stored once: popularity, likes and the products already reviewed all come from them. So are
    the suggestions, which are measured before they are joined.
    """
    ratings = stored.write_parquet(recommend.latest_ratings(tables.reviews(spark, data_dir)), job_dir(spark, "latest_ratings", data_dir))
    suggested = stored.write_parquet(recommend.suggestions(tables.meta(spark, data_dir), ratings), job_dir(spark, "suggestions", data_dir))
    return recommend.recommend(ratings, suggested, k)


# Oracle SQL (DuckDB dialect).
RECOMMEND_PRODUCTS_SQL = """
WITH latest AS (
  SELECT reviewerID, asin, overall FROM reviews
  QUALIFY row_number() OVER (PARTITION BY reviewerID, asin ORDER BY unixReviewTime DESC) = 1
),
links AS (
  SELECT DISTINCT asin, candidate
  FROM (SELECT asin, unnest(flatten(map_values(related))) AS candidate FROM meta)
  WHERE candidate IN (SELECT asin FROM meta)
),
scored AS (
  SELECT l.reviewerID, k.candidate AS asin, count(*) AS score
  FROM latest l JOIN links k USING (asin) WHERE l.overall > 3 GROUP BY ALL
),
popularity AS (SELECT asin, count(*) AS reviews FROM latest GROUP BY asin),
placed AS (
  SELECT s.reviewerID, s.asin, s.score, CAST(row_number() OVER (
           PARTITION BY s.reviewerID ORDER BY s.score DESC, coalesce(p.reviews, 0) DESC, s.asin) AS INTEGER) AS position
  FROM scored s ANTI JOIN latest l ON s.reviewerID = l.reviewerID AND s.asin = l.asin
  LEFT JOIN popularity p ON p.asin = s.asin
)
SELECT reviewerID, position, asin, score FROM placed WHERE position <= 10
"""
