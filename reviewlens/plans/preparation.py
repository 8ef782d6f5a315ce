"""Preparation jobs: cleaned review and catalogue tables and their quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import prepare
from reviewlens.operators.rankings import product_review_stats
from reviewlens.session import job_dir
from reviewlens.sources import stored, tables


def prepare_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the prepared review table (helpfulness derived, unused fields dropped) and return it."""
    out = out_dir or job_dir(spark, "prepare_reviews", data_dir)
    prepared = prepare.prepare_reviews(tables.reviews(spark, data_dir))
    return stored.write_parquet(prepared, f"{out}/reviews")


def prepare_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the prepared catalogue and its before/after null profile; return the catalogue."""
    out = out_dir or job_dir(spark, "prepare_catalogue", data_dir)
    meta = tables.meta(spark, data_dir)
    catalogue = stored.write_parquet(prepare.prepare_catalogue(meta), f"{out}/catalogue")
    before = prepare.null_profile(prepare.catalogue_products(meta), prepare.PROFILED_COLUMNS, "before")
    after = prepare.null_profile(catalogue, prepare.PROFILED_COLUMNS, "after")
    stored.write_parquet(before.unionByName(after), f"{out}/null_profile")
    return catalogue


def catalogue_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per catalogue column before and after cleaning (12 rows)."""
    return prepare.catalogue_null_profile(tables.meta(spark, data_dir))


def catalogue_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean price and floored mean rank used to fill missing catalogue values."""
    products = prepare.catalogue_products(tables.meta(spark, data_dir))
    return prepare.catalogue_fill_values(products)


def brand_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense brand codes in the order of each brand's smallest asin."""
    products = prepare.fill_texts(prepare.catalogue_products(tables.meta(spark, data_dir), text=False))
    return prepare.brand_codes(products).select("brand", "brand_cat")


def reviews_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared reviews of catalogue products with the cleaned catalogue columns."""
    reviews = tables.reviews(spark, data_dir)
    catalogue = prepare.prepare_catalogue(tables.meta(spark, data_dir))
    counts = product_review_stats(reviews).select("asin", "reviews_count_product")
    joined = prepare.reviews_with_products(reviews, catalogue, counts)
    return joined.select(*prepare.PREPARED_REVIEW_COLUMNS, *[c for c in prepare.PREPARED_CATALOGUE_COLUMNS if c != "asin"])


# Oracle SQL (DuckDB dialect) over the tables registered as views under
# their own names. Tests compare the jobs with it.

# Distinct catalogue products with the sports rank lifted out of salesRank.
CATALOGUE_PRODUCTS_SQL = """
products AS (
  SELECT asin, title, description, price, brand, salesRank['Sports &amp; Outdoors'] AS sales_rank
  FROM (SELECT *, row_number() OVER (PARTITION BY asin) AS copy_no FROM meta) WHERE copy_no = 1
)"""

# The catalogue under imputation, brand codes included.
PREPARED_CATALOGUE_SQL = CATALOGUE_PRODUCTS_SQL + """,
fills AS (
  SELECT avg(price) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS price_fill,
         CAST(floor(avg(sales_rank)) AS BIGINT) AS sales_rank_fill
  FROM products
),
filled AS (
  SELECT p.asin,
         CASE WHEN title IS NULL OR title = '' THEN 'No Title' ELSE title END AS title,
         CASE WHEN description IS NULL OR description = '' THEN 'No Description' ELSE description END AS description,
         CASE WHEN price IS NULL OR isnan(price) THEN f.price_fill ELSE price END AS price,
         CASE WHEN brand IS NULL OR brand = '' THEN 'No Brand' ELSE brand END AS brand,
         coalesce(sales_rank, f.sales_rank_fill) AS sales_rank
  FROM products p CROSS JOIN fills f
),
codes AS (
  SELECT brand, row_number() OVER (ORDER BY min(asin)) AS brand_cat FROM filled GROUP BY brand
),
catalogue AS (
  SELECT f.asin, f.title, f.description, f.price, f.brand, f.sales_rank, c.brand_cat
  FROM filled f JOIN codes c USING (brand)
)"""

# Per-review helpfulness columns from the helpful pair, 0 where missing.
PREPARED_REVIEWS_SQL = """
prepared_reviews AS (
  SELECT reviewerID, asin, overall, unixReviewTime, summary, reviewText,
         CAST(coalesce(helpful[1], 0) AS BIGINT) AS helpful_pos,
         CASE WHEN coalesce(helpful[2], 0) <> 0 THEN 100 * coalesce(helpful[1], 0) / helpful[2] ELSE 0.0 END AS helpful_rate
  FROM reviews
)"""

PREPARE_REVIEWS_SQL = "WITH" + PREPARED_REVIEWS_SQL + """
SELECT * FROM prepared_reviews
"""

PREPARE_CATALOGUE_SQL = "WITH" + PREPARED_CATALOGUE_SQL + """
SELECT asin, title, description, price, brand, sales_rank, brand_cat FROM catalogue
"""

CATALOGUE_FILL_VALUES_SQL = "WITH" + PREPARED_CATALOGUE_SQL + """
SELECT price_fill, sales_rank_fill FROM fills
"""

BRAND_CODES_SQL = "WITH" + PREPARED_CATALOGUE_SQL + """
SELECT brand, brand_cat FROM codes
"""

CATALOGUE_NULL_PROFILE_SQL = "WITH" + PREPARED_CATALOGUE_SQL + """
SELECT 'before' AS stage, column_name, null_count FROM (
  SELECT count(*) FILTER (WHERE asin IS NULL) AS asin, count(*) FILTER (WHERE title IS NULL) AS title,
         count(*) FILTER (WHERE description IS NULL) AS description, count(*) FILTER (WHERE price IS NULL) AS price,
         count(*) FILTER (WHERE brand IS NULL) AS brand, count(*) FILTER (WHERE sales_rank IS NULL) AS sales_rank
  FROM products
) UNPIVOT (null_count FOR column_name IN (asin, title, description, price, brand, sales_rank))
UNION ALL
SELECT 'after' AS stage, column_name, null_count FROM (
  SELECT count(*) FILTER (WHERE asin IS NULL) AS asin, count(*) FILTER (WHERE title IS NULL) AS title,
         count(*) FILTER (WHERE description IS NULL) AS description, count(*) FILTER (WHERE price IS NULL) AS price,
         count(*) FILTER (WHERE brand IS NULL) AS brand, count(*) FILTER (WHERE sales_rank IS NULL) AS sales_rank
  FROM catalogue
) UNPIVOT (null_count FOR column_name IN (asin, title, description, price, brand, sales_rank))
"""

REVIEWS_WITH_PRODUCTS_SQL = "WITH" + PREPARED_CATALOGUE_SQL + "," + PREPARED_REVIEWS_SQL + """
SELECT r.reviewerID, r.asin, r.overall, r.unixReviewTime, r.summary, r.reviewText, r.helpful_pos, r.helpful_rate,
       c.title, c.description, c.price, c.brand, c.sales_rank, c.brand_cat
FROM prepared_reviews r JOIN catalogue c USING (asin)
"""
