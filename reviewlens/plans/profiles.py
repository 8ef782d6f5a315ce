"""Jobs for unlimited scorecards and data-quality reports on reviews and catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import prepare, profiles, rankings, versions
from reviewlens.plans.preparation import PREPARED_CATALOGUE_SQL, PREPARED_REVIEWS_SQL
from reviewlens.sources import tables


def brand_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known brand: products, reviews, review-weighted price, mean rating, mean rank."""
    catalogue = prepare.prepare_catalogue(tables.meta(spark, data_dir), text=False)
    return profiles.brand_scorecard(tables.reviews(spark, data_dir), catalogue)


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue product: price, rank and review measures."""
    catalogue = prepare.prepare_catalogue(tables.meta(spark, data_dir), text=False)
    return profiles.product_scorecard(tables.reviews(spark, data_dir), catalogue)


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: activity, rating and helpfulness."""
    return profiles.reviewer_profiles(tables.reviews(spark, data_dir))


def brand_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows per known brand and star rating."""
    catalogue = prepare.prepare_catalogue(tables.meta(spark, data_dir), text=False)
    return profiles.brand_rating_distribution(tables.reviews(spark, data_dir), catalogue)


def orphan_review_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed products missing from the catalogue."""
    return profiles.orphan_review_products(tables.reviews(spark, data_dir), tables.meta(spark, data_dir))


def review_version_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer-product pairs with repeated rows or several versions."""
    return profiles.review_version_report(tables.reviews(spark, data_dir))


def most_reviewed_products_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most-reviewed products once repeats and edits are merged (one review per reviewer)."""
    counts = versions.reviewers_per_product(tables.reviews(spark, data_dir))
    return rankings.top_k(counts, [F.desc("reviews_count_product"), F.asc("asin")], 100)


def brand_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating per known brand and price band, to compare brands at like prices."""
    catalogue = prepare.prepare_catalogue(tables.meta(spark, data_dir), text=False)
    return profiles.brand_price_bands(tables.reviews(spark, data_dir), catalogue)


def rating_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, mean rating, positive share and mean helpfulness per year of review."""
    return profiles.rating_trend_by_year(tables.reviews(spark, data_dir))


def reviewer_brand_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: how concentrated their reviews are on one brand."""
    catalogue = prepare.prepare_catalogue(tables.meta(spark, data_dir), text=False)
    return profiles.reviewer_brand_loyalty(tables.reviews(spark, data_dir), catalogue)


def product_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: whether edited reviews raised or lowered their ratings."""
    return profiles.product_rating_changes(tables.reviews(spark, data_dir))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue category (every level of every path): products, reviews, rating and price."""
    meta = tables.meta(spark, data_dir)
    catalogue = prepare.prepare_catalogue(meta, text=False)
    return profiles.category_scorecard(tables.reviews(spark, data_dir), meta, catalogue)


def related_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and link kind: linked products, those in the catalogue, and their review rows."""
    return profiles.related_product_reach(tables.reviews(spark, data_dir), tables.meta(spark, data_dir))


# Oracle SQL (DuckDB dialect).

BRAND_SCORECARD_SQL = "WITH" + PREPARED_CATALOGUE_SQL + """,
stats AS (SELECT asin, count(*) AS n, sum(overall) AS overall_sum FROM reviews GROUP BY asin)
SELECT c.brand, count(*) AS product_count, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS reviews_count_brand,
       sum(c.price * s.n) / sum(s.n) AS price_mean, sum(s.overall_sum) / sum(s.n) AS overall_mean_brand,
       avg(c.sales_rank) AS sales_rank_mean
FROM catalogue c LEFT JOIN stats s USING (asin) WHERE c.brand <> 'No Brand' GROUP BY c.brand
"""

PRODUCT_SCORECARD_SQL = "WITH" + PREPARED_CATALOGUE_SQL + """,
stats AS (
  SELECT asin, count(*) AS n, avg(overall) AS overall_mean,
         count(*) FILTER (WHERE overall > 3) AS good, count(*) FILTER (WHERE overall < 3) AS bad,
         sum(coalesce(helpful[1], 0)) AS pos
  FROM reviews GROUP BY asin
)
SELECT c.asin, c.price, c.sales_rank, coalesce(s.n, 0) AS reviews_count_product, s.overall_mean AS overall_mean_product,
       coalesce(s.good, 0) AS good_reviews, coalesce(s.bad, 0) AS bad_reviews, CAST(coalesce(s.pos, 0) AS BIGINT) AS helpful_pos_sum
FROM catalogue c LEFT JOIN stats s USING (asin)
"""

REVIEWER_PROFILES_SQL = "WITH" + PREPARED_REVIEWS_SQL + """
SELECT reviewerID, count(*) AS reviews_count_reviewer, count(DISTINCT asin) AS product_count,
       avg(overall) AS overall_mean, avg(helpful_rate) AS helpful_rate_mean, sum(helpful_pos) AS helpful_pos_sum,
       min(unixReviewTime) AS first_time, max(unixReviewTime) AS last_time
FROM prepared_reviews GROUP BY reviewerID
"""

BRAND_RATING_DISTRIBUTION_SQL = "WITH" + PREPARED_CATALOGUE_SQL + """
SELECT c.brand, r.overall, count(*) AS review_count
FROM reviews r JOIN catalogue c USING (asin) WHERE c.brand <> 'No Brand' GROUP BY c.brand, r.overall
"""

ORPHAN_REVIEW_PRODUCTS_SQL = """
SELECT asin, count(*) AS review_count, count(DISTINCT reviewerID) AS reviewer_count
FROM reviews WHERE asin NOT IN (SELECT asin FROM meta) GROUP BY asin
"""

REVIEW_VERSION_REPORT_SQL = """
SELECT reviewerID, asin, count(*) AS row_count, count(DISTINCT unixReviewTime) AS version_count,
       min(unixReviewTime) AS first_time, max(unixReviewTime) AS last_time
FROM reviews GROUP BY reviewerID, asin HAVING count(*) > 1
"""

MOST_REVIEWED_PRODUCTS_LATEST_SQL = """
SELECT asin, count(DISTINCT reviewerID) AS reviews_count_product FROM reviews
GROUP BY asin ORDER BY reviews_count_product DESC, asin LIMIT 100
"""

BRAND_PRICE_BANDS_SQL = "WITH" + PREPARED_CATALOGUE_SQL + """
SELECT c.brand,
       CASE WHEN c.price < 10 THEN '<10' WHEN c.price < 25 THEN '10-25' WHEN c.price < 50 THEN '25-50'
            WHEN c.price < 100 THEN '50-100' ELSE '100+' END AS price_band,
       count(*) AS review_count, avg(r.overall) AS overall_mean
FROM reviews r JOIN catalogue c USING (asin) WHERE c.brand <> 'No Brand' GROUP BY ALL
"""

RATING_TREND_BY_YEAR_SQL = "WITH" + PREPARED_REVIEWS_SQL + """
SELECT CAST(year(to_timestamp(unixReviewTime)) AS INTEGER) AS year, count(*) AS review_count, avg(overall) AS overall_mean,
       count(*) FILTER (WHERE overall > 3) / count(*) AS positive_share, avg(helpful_rate) AS helpful_rate_mean
FROM prepared_reviews GROUP BY ALL
"""

REVIEWER_BRAND_LOYALTY_SQL = "WITH" + PREPARED_CATALOGUE_SQL + """,
per_brand AS (
  SELECT r.reviewerID, c.brand, count(*) AS n
  FROM reviews r JOIN catalogue c USING (asin) WHERE c.brand <> 'No Brand' GROUP BY ALL
)
SELECT reviewerID, sum(n) AS review_count, count(*) AS brand_count,
       arg_min(brand, (-n, brand)) AS top_brand, max(n) / sum(n) AS top_brand_share
FROM per_brand GROUP BY reviewerID
"""

PRODUCT_RATING_CHANGES_SQL = """
WITH versions AS (
  SELECT reviewerID, asin, count(DISTINCT unixReviewTime) AS versions,
         arg_min(overall, unixReviewTime) AS first_rating, arg_max(overall, unixReviewTime) AS latest_rating
  FROM reviews GROUP BY reviewerID, asin HAVING count(DISTINCT unixReviewTime) > 1
)
SELECT asin, count(*) AS edited_reviews, avg(first_rating) AS first_rating_mean, avg(latest_rating) AS latest_rating_mean,
       count(*) FILTER (WHERE latest_rating > first_rating) AS raised,
       count(*) FILTER (WHERE latest_rating < first_rating) AS lowered
FROM versions GROUP BY asin
"""

CATEGORY_SCORECARD_SQL = "WITH" + PREPARED_CATALOGUE_SQL + """,
paths AS (SELECT DISTINCT asin, unnest(categories) AS path FROM meta),
prefixes AS (
  SELECT DISTINCT asin, CAST(i AS INTEGER) AS level, array_to_string(path[1:i], ' > ') AS category
  FROM (SELECT asin, path, unnest(range(1, len(path) + 1)) AS i FROM paths WHERE len(path) > 0)
),
stats AS (SELECT asin, count(*) AS n, sum(overall) AS overall_sum FROM reviews GROUP BY asin)
SELECT p.level, p.category, count(*) AS product_count, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS review_count,
       sum(s.overall_sum) / sum(s.n) AS overall_mean, sum(c.price * s.n) / sum(s.n) AS price_mean
FROM prefixes p JOIN catalogue c USING (asin) LEFT JOIN stats s USING (asin)
GROUP BY p.level, p.category
"""

RELATED_PRODUCT_REACH_SQL = """
WITH links AS (
  SELECT DISTINCT asin, kind, unnest(targets) AS target
  FROM (SELECT asin, unnest(map_keys(related)) AS kind, unnest(map_values(related)) AS targets FROM meta WHERE related IS NOT NULL)
),
known AS (SELECT DISTINCT asin AS target FROM meta),
counts AS (SELECT asin AS target, count(*) AS n FROM reviews GROUP BY asin)
SELECT l.asin, l.kind, count(*) AS linked_products,
       CAST(count(k.target) AS BIGINT) AS linked_in_catalogue,
       CAST(coalesce(sum(CASE WHEN k.target IS NOT NULL THEN coalesce(c.n, 0) ELSE 0 END), 0) AS BIGINT) AS linked_reviews
FROM links l LEFT JOIN known k ON k.target = l.target LEFT JOIN counts c ON c.target = l.target
GROUP BY l.asin, l.kind
"""
