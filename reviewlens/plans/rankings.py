"""Ranking jobs: the ten popularity, price, rating, helpfulness and sales rankings.

Each ranking exists under the ``impute`` policy (missing values filled) and,
where it differs, under the ``drop`` policy (rows with missing values left out).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import prepare, rankings
from reviewlens.operators.prepare import DROP, IMPUTE
from reviewlens.plans.preparation import CATALOGUE_PRODUCTS_SQL, PREPARED_CATALOGUE_SQL
from reviewlens.sources import tables


def _brand_inputs(spark: SparkSession, data_dir: str, missing: str) -> tuple[DataFrame, DataFrame]:
    reviews = tables.reviews(spark, data_dir)
    catalogue = prepare.prepared_catalogue(tables.meta(spark, data_dir), missing, text=False)
    return rankings.product_review_stats(reviews), catalogue


def most_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 products with the most review rows."""
    return rankings.most_reviewed_products(tables.reviews(spark, data_dir))


def most_active_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 reviewers with the most review rows."""
    return rankings.most_active_reviewers(tables.reviews(spark, data_dir))


def most_reviewed_brands(spark: SparkSession, data_dir: str, missing: str = IMPUTE) -> DataFrame:
    """The 50 brands whose products received the most reviews."""
    return rankings.most_reviewed_brands(*_brand_inputs(spark, data_dir, missing), missing=missing)


def most_reviewed_brands_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-reviewed brands under the drop policy."""
    return most_reviewed_brands(spark, data_dir, DROP)


def priciest_brands(spark: SparkSession, data_dir: str, missing: str = IMPUTE) -> DataFrame:
    """The 50 brands with the highest review-weighted mean price."""
    return rankings.priciest_brands(*_brand_inputs(spark, data_dir, missing), missing=missing)


def priciest_brands_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The priciest brands under the drop policy."""
    return priciest_brands(spark, data_dir, DROP)


def best_rated_products(spark: SparkSession, data_dir: str, missing: str = IMPUTE) -> DataFrame:
    """The 100 products with the best mean rating, review count breaking ties."""
    stats = rankings.product_review_stats(tables.reviews(spark, data_dir))
    return rankings.best_rated_products(stats, missing=missing)


def best_rated_products_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-rated products under the drop policy."""
    return best_rated_products(spark, data_dir, DROP)


def best_rated_brands(spark: SparkSession, data_dir: str, missing: str = IMPUTE) -> DataFrame:
    """The 100 brands with the best mean rating over their reviews."""
    return rankings.best_rated_brands(*_brand_inputs(spark, data_dir, missing), missing=missing)


def best_rated_brands_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-rated brands under the drop policy."""
    return best_rated_brands(spark, data_dir, DROP)


def most_helpful_reviewers(spark: SparkSession, data_dir: str, missing: str = IMPUTE) -> DataFrame:
    """The 100 voted reviewers with the highest mean helpfulness."""
    return rankings.most_helpful_reviewers(tables.reviews(spark, data_dir), missing=missing)


def most_helpful_reviewers_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most helpful reviewers under the drop policy."""
    return most_helpful_reviewers(spark, data_dir, DROP)


def least_helpful_reviewers(spark: SparkSession, data_dir: str, missing: str = IMPUTE) -> DataFrame:
    """The 100 voted reviewers with the lowest mean helpfulness."""
    return rankings.least_helpful_reviewers(tables.reviews(spark, data_dir), missing=missing)


def least_helpful_reviewers_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least helpful reviewers under the drop policy."""
    return least_helpful_reviewers(spark, data_dir, DROP)


def best_selling_products(spark: SparkSession, data_dir: str, missing: str = IMPUTE) -> DataFrame:
    """The 100 products with the best sports sales rank."""
    catalogue = prepare.prepared_catalogue(tables.meta(spark, data_dir), missing, text=False)
    return rankings.best_selling_products(catalogue, missing=missing)


def best_selling_products_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-selling products under the drop policy."""
    return best_selling_products(spark, data_dir, DROP)


def best_selling_brands(spark: SparkSession, data_dir: str, missing: str = IMPUTE) -> DataFrame:
    """The 50 brands with the best mean sports sales rank over their products."""
    catalogue = prepare.prepared_catalogue(tables.meta(spark, data_dir), missing, text=False)
    return rankings.best_selling_brands(catalogue, missing=missing)


def best_selling_brands_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-selling brands under the drop policy."""
    return best_selling_brands(spark, data_dir, DROP)


def helpful_votes_by_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total helpful votes of every reviewer who received any."""
    return rankings.helpful_votes_by_reviewer(tables.reviews(spark, data_dir))


def rating_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative review counts per product."""
    return rankings.rating_polarity(tables.reviews(spark, data_dir))


# Oracle SQL (DuckDB dialect) stating what each ranking returns, over the
# tables registered as views under their own names. Tests compare the jobs with it.

MOST_REVIEWED_PRODUCTS_SQL = """
SELECT asin, count(*) AS reviews_count_product FROM reviews
GROUP BY asin ORDER BY reviews_count_product DESC, asin LIMIT 100
"""

MOST_ACTIVE_REVIEWERS_SQL = """
SELECT reviewerID, count(*) AS reviews_count_reviewer FROM reviews
GROUP BY reviewerID ORDER BY reviews_count_reviewer DESC, reviewerID LIMIT 100
"""

MOST_REVIEWED_BRANDS_SQL = "WITH" + PREPARED_CATALOGUE_SQL + """
SELECT c.brand, count(*) AS reviews_count_brand
FROM reviews r JOIN catalogue c USING (asin) WHERE c.brand <> 'No Brand'
GROUP BY c.brand ORDER BY reviews_count_brand DESC, c.brand LIMIT 50
"""

MOST_REVIEWED_BRANDS_DROP_SQL = "WITH" + CATALOGUE_PRODUCTS_SQL + """
SELECT p.brand, count(*) AS reviews_count_brand
FROM reviews r JOIN products p USING (asin) WHERE p.brand IS NOT NULL AND p.brand <> ''
GROUP BY p.brand ORDER BY reviews_count_brand DESC, p.brand LIMIT 50
"""

PRICIEST_BRANDS_SQL = "WITH" + PREPARED_CATALOGUE_SQL + """
SELECT c.brand, avg(c.price) AS price_mean
FROM reviews r JOIN catalogue c USING (asin) WHERE c.brand <> 'No Brand'
GROUP BY c.brand ORDER BY round(price_mean, 6) DESC, c.brand LIMIT 50
"""

PRICIEST_BRANDS_DROP_SQL = "WITH" + CATALOGUE_PRODUCTS_SQL + """
SELECT brand, round(mean_price, 2) AS price_mean FROM (
  SELECT p.brand, avg(CAST(p.price AS DECIMAL(30, 8))) AS mean_price
  FROM reviews r JOIN products p USING (asin)
  WHERE p.brand IS NOT NULL AND p.brand <> '' AND p.price IS NOT NULL AND NOT isnan(p.price)
  GROUP BY p.brand
) ORDER BY round(mean_price, 6) DESC, brand LIMIT 50
"""

BEST_RATED_PRODUCTS_SQL = """
SELECT asin, avg(overall) AS overall_mean_product, count(*) AS reviews_count_product FROM reviews
GROUP BY asin ORDER BY round(overall_mean_product, 6) DESC, reviews_count_product DESC, asin LIMIT 100
"""

BEST_RATED_PRODUCTS_DROP_SQL = """
SELECT asin, round(avg(overall), 2) AS overall_mean_product, count(*) AS reviews_count_product FROM reviews
GROUP BY asin ORDER BY overall_mean_product DESC, reviews_count_product DESC, asin LIMIT 100
"""

BEST_RATED_BRANDS_SQL = "WITH" + PREPARED_CATALOGUE_SQL + """
SELECT c.brand, avg(r.overall) AS overall_mean_brand, count(*) AS reviews_count_brand
FROM reviews r JOIN catalogue c USING (asin) WHERE c.brand <> 'No Brand'
GROUP BY c.brand ORDER BY round(overall_mean_brand, 6) DESC, reviews_count_brand DESC, c.brand LIMIT 100
"""

BEST_RATED_BRANDS_DROP_SQL = "WITH" + CATALOGUE_PRODUCTS_SQL + """
SELECT p.brand, round(avg(r.overall), 2) AS overall_mean_brand, count(*) AS reviews_count_brand
FROM reviews r JOIN products p USING (asin) WHERE p.brand IS NOT NULL AND p.brand <> ''
GROUP BY p.brand ORDER BY overall_mean_brand DESC, reviews_count_brand DESC, p.brand LIMIT 100
"""

# Per-review helpfulness: votes and rate from the helpful pair, 0 where missing.
HELPFULNESS_SQL = """
helpfulness AS (
  SELECT reviewerID,
         coalesce(helpful[1], 0) AS pos,
         CASE WHEN coalesce(helpful[2], 0) <> 0 THEN 100 * coalesce(helpful[1], 0) / helpful[2] ELSE 0.0 END AS rate
  FROM reviews
)"""


def _helpful_reviewers_sql(rate: str, direction: str) -> str:
    return "WITH" + HELPFULNESS_SQL + f"""
SELECT reviewerID, avg({rate}) AS helpful_rate_mean, sum(pos) AS helpful_pos_sum
FROM helpfulness GROUP BY reviewerID HAVING count(*) FILTER (WHERE pos <> 0) > 0
ORDER BY round(helpful_rate_mean, 6) {direction}, helpful_pos_sum {direction}, reviewerID LIMIT 100
"""


MOST_HELPFUL_REVIEWERS_SQL = _helpful_reviewers_sql("rate", "DESC")
LEAST_HELPFUL_REVIEWERS_SQL = _helpful_reviewers_sql("rate", "ASC")
MOST_HELPFUL_REVIEWERS_DROP_SQL = _helpful_reviewers_sql("round(rate, 2)", "DESC")
LEAST_HELPFUL_REVIEWERS_DROP_SQL = _helpful_reviewers_sql("round(rate, 2)", "ASC")

HELPFUL_VOTES_BY_REVIEWER_SQL = "WITH" + HELPFULNESS_SQL + """
SELECT reviewerID, sum(pos) AS helpful_pos_sum FROM helpfulness
GROUP BY reviewerID HAVING count(*) FILTER (WHERE pos > 0) > 0
"""

RATING_POLARITY_SQL = """
SELECT asin, count(*) FILTER (WHERE overall > 3) AS good_reviews, count(*) FILTER (WHERE overall < 3) AS bad_reviews
FROM reviews GROUP BY asin
"""

BEST_SELLING_PRODUCTS_SQL = "WITH" + PREPARED_CATALOGUE_SQL + """
SELECT asin, sales_rank FROM catalogue ORDER BY sales_rank, asin LIMIT 100
"""

BEST_SELLING_PRODUCTS_DROP_SQL = "WITH" + CATALOGUE_PRODUCTS_SQL + """
SELECT asin, sales_rank AS sales_rank_sports_etc FROM products WHERE sales_rank IS NOT NULL
ORDER BY sales_rank, asin LIMIT 100
"""

BEST_SELLING_BRANDS_SQL = "WITH" + PREPARED_CATALOGUE_SQL + """
SELECT brand, avg(sales_rank) AS sales_rank_mean FROM catalogue WHERE brand <> 'No Brand'
GROUP BY brand ORDER BY round(sales_rank_mean, 6), brand LIMIT 50
"""

BEST_SELLING_BRANDS_DROP_SQL = "WITH" + CATALOGUE_PRODUCTS_SQL + """
SELECT brand, round(mean_rank, 2) AS sales_rank_sports_etc_mean FROM (
  SELECT brand, avg(sales_rank) AS mean_rank FROM products
  WHERE brand IS NOT NULL AND brand <> '' AND sales_rank IS NOT NULL
  GROUP BY brand
) ORDER BY round(mean_rank, 6), brand LIMIT 50
"""
