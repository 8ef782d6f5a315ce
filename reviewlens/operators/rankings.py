"""The ten rankings of products, brands and reviewers, and their building blocks.

Brand rankings aggregate reviews per product first (map-side partial
aggregation copes with hot products), then join one row per product to the
catalogue, so no review-level row crosses the join. Every ranking is a sort
plus limit, planned as a per-partition top-k.

Means are compared rounded to 6 decimals so that float noise does not split
ties; remaining ties go to the smaller key in code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import NO_BRAND, helpful_pos, helpful_rate, mean_key, missing_number, round_half_up
from reviewlens.operators.prepare import DROP, IMPUTE, check_policy

# Exact decimal type for summing prices, so brand means do not depend on summation order.
PRICE_SUM_TYPE = "decimal(30,8)"


def top_k(df: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    """Sort and keep the first ``k`` rows (all rows when ``k`` is None)."""
    ordered = df.orderBy(*order)
    return ordered.limit(k) if k is not None else ordered


def product_review_stats(reviews: DataFrame) -> DataFrame:
    """Per asin over all review rows: count, rating sum, polarity counts, helpful votes."""
    return reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews_count_product"),
        F.sum("overall").alias("overall_sum"),
        F.count_if(F.col("overall") > 3).alias("good_reviews"),
        F.count_if(F.col("overall") < 3).alias("bad_reviews"),
        F.sum(helpful_pos("helpful")).alias("helpful_pos_sum"),
    )


def rating_polarity(reviews: DataFrame) -> DataFrame:
    """Per asin: reviews rated above 3 and below 3; neutral ratings count in neither."""
    return product_review_stats(reviews).select("asin", "good_reviews", "bad_reviews")


def known_brand(missing: str) -> Column:
    """Brands a ranking keeps: not the placeholder (impute) or not null nor '' (drop)."""
    if check_policy(missing) == IMPUTE:
        return F.col("brand") != F.lit(NO_BRAND)
    return F.col("brand").isNotNull() & (F.col("brand") != "")


def brand_review_stats(product_stats: DataFrame, catalogue: DataFrame, missing: str = IMPUTE, priced_only: bool = False) -> DataFrame:
    """Per brand over its review rows: count, mean rating, review-weighted mean price.

    ``product_stats`` comes from :func:`product_review_stats`; ``catalogue`` is
    one row per asin under the given policy. ``priced_only`` drops products
    whose price is null or NaN.
    """
    products = catalogue.filter(known_brand(missing))
    if priced_only:
        products = products.filter(~missing_number("price"))
    joined = product_stats.join(products.select("asin", "brand", "price"), "asin")
    n = F.col("reviews_count_product")
    # Prices as given have cents, so the drop policy sums them exactly; imputed
    # fills carry full double precision and are summed as doubles.
    price = F.col("price").cast(PRICE_SUM_TYPE) if missing == DROP else F.col("price")
    return joined.groupBy("brand").agg(
        F.sum(n).alias("reviews_count_brand"),
        (F.sum("overall_sum") / F.sum(n)).alias("overall_mean_brand"),
        (F.sum(price * n).cast("double") / F.sum(n)).alias("price_mean"),
    )


def reviewer_helpfulness(reviews: DataFrame, digits: int | None = None) -> DataFrame:
    """Per reviewer: review rows, mean helpful rate (unvoted rows count 0.0), helpful votes, voted rows.

    ``digits`` rounds each review's rate before averaging (the drop policy uses 2).
    """
    pos = helpful_pos("helpful")
    return reviews.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("reviews_count_reviewer"),
        F.avg(helpful_rate("helpful", digits)).alias("helpful_rate_mean"),
        F.sum(pos).alias("helpful_pos_sum"),
        F.count_if(pos != 0).alias("voted_rows"),
    )


def most_reviewed_products(reviews: DataFrame, k: int | None = 100) -> DataFrame:
    """The ``k`` asins with the most review rows, ties to the smaller asin."""
    counts = reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("reviews_count_product"))
    return top_products_by_reviews(counts, k)


def top_products_by_reviews(product_stats: DataFrame, k: int | None = 100) -> DataFrame:
    """Products by review rows, from per-product measures."""
    counts = product_stats.select("asin", "reviews_count_product")
    return top_k(counts, [F.desc("reviews_count_product"), F.asc("asin")], k)


def most_active_reviewers(reviews: DataFrame, k: int | None = 100) -> DataFrame:
    """The ``k`` reviewers with the most review rows, ties to the smaller reviewerID."""
    counts = reviews.groupBy("reviewerID").agg(F.count(F.lit(1)).alias("reviews_count_reviewer"))
    return top_reviewers_by_reviews(counts, k)


def top_reviewers_by_reviews(reviewer_stats: DataFrame, k: int | None = 100) -> DataFrame:
    """Reviewers by review rows, from per-reviewer measures."""
    counts = reviewer_stats.select("reviewerID", "reviews_count_reviewer")
    return top_k(counts, [F.desc("reviews_count_reviewer"), F.asc("reviewerID")], k)


def most_reviewed_brands(product_stats: DataFrame, catalogue: DataFrame, k: int | None = 50, missing: str = IMPUTE) -> DataFrame:
    """The ``k`` known brands with the most review rows of their products."""
    stats = brand_review_stats(product_stats, catalogue, missing).select("brand", "reviews_count_brand")
    return top_k(stats, [F.desc("reviews_count_brand"), F.asc("brand")], k)


def priciest_brands(product_stats: DataFrame, catalogue: DataFrame, k: int | None = 50, missing: str = IMPUTE) -> DataFrame:
    """The ``k`` known brands by review-weighted mean price, descending; rounded to cents under drop."""
    stats = brand_review_stats(product_stats, catalogue, missing, priced_only=(missing == DROP))
    ranked = top_k(stats, [F.desc(mean_key("price_mean")), F.asc("brand")], k)
    if missing == DROP:
        return ranked.select("brand", round_half_up("price_mean", 2).alias("price_mean"))
    return ranked.select("brand", "price_mean")


def best_rated_products(product_stats: DataFrame, k: int | None = 100, missing: str = IMPUTE) -> DataFrame:
    """The ``k`` products by mean rating, then review rows; the mean is rounded to 2 places under drop."""
    mean = F.col("overall_sum") / F.col("reviews_count_product")
    if check_policy(missing) == DROP:
        mean = round_half_up(mean, 2)
    stats = product_stats.select("asin", mean.alias("overall_mean_product"), "reviews_count_product")
    return top_k(stats, [F.desc(mean_key("overall_mean_product")), F.desc("reviews_count_product"), F.asc("asin")], k)


def best_rated_brands(product_stats: DataFrame, catalogue: DataFrame, k: int | None = 100, missing: str = IMPUTE) -> DataFrame:
    """The ``k`` known brands by mean rating over their reviews, then review rows."""
    stats = brand_review_stats(product_stats, catalogue, missing)
    mean = F.col("overall_mean_brand")
    if missing == DROP:
        mean = round_half_up(mean, 2)
    stats = stats.select("brand", mean.alias("overall_mean_brand"), "reviews_count_brand")
    return top_k(stats, [F.desc(mean_key("overall_mean_brand")), F.desc("reviews_count_brand"), F.asc("brand")], k)


def _helpful_reviewers(reviews: DataFrame, k: int | None, missing: str, descending: bool) -> DataFrame:
    digits = 2 if check_policy(missing) == DROP else None
    return helpful_ranking(reviewer_helpfulness(reviews, digits), k, descending)


def helpful_ranking(reviewer_stats: DataFrame, k: int | None = 100, descending: bool = True) -> DataFrame:
    """Voted reviewers by mean helpful rate, then helpful votes, from per-reviewer measures."""
    voted = reviewer_stats.filter(F.col("voted_rows") > 0)
    direction = F.desc if descending else F.asc
    order = [direction(mean_key("helpful_rate_mean")), direction("helpful_pos_sum"), F.asc("reviewerID")]
    return top_k(voted.select("reviewerID", "helpful_rate_mean", "helpful_pos_sum"), order, k)


def most_helpful_reviewers(reviews: DataFrame, k: int | None = 100, missing: str = IMPUTE) -> DataFrame:
    """Reviewers with at least one helpful vote, by mean helpful rate then votes, both descending."""
    return _helpful_reviewers(reviews, k, missing, descending=True)


def least_helpful_reviewers(reviews: DataFrame, k: int | None = 100, missing: str = IMPUTE) -> DataFrame:
    """The same population as :func:`most_helpful_reviewers`, both keys ascending."""
    return _helpful_reviewers(reviews, k, missing, descending=False)


def helpful_votes_by_reviewer(reviews: DataFrame) -> DataFrame:
    """Total helpful votes per reviewer who received any."""
    return reviewer_helpfulness(reviews).filter(F.col("voted_rows") > 0).select("reviewerID", "helpful_pos_sum")


def best_selling_products(catalogue: DataFrame, k: int | None = 100, missing: str = IMPUTE) -> DataFrame:
    """Products by sports rank ascending; under drop, unranked products are left out."""
    if check_policy(missing) == IMPUTE:
        return top_k(catalogue.select("asin", "sales_rank"), [F.asc("sales_rank"), F.asc("asin")], k)
    ranked = catalogue.filter(F.col("sales_rank").isNotNull())
    return top_k(
        ranked.select("asin", F.col("sales_rank").alias("sales_rank_sports_etc")),
        [F.asc("sales_rank_sports_etc"), F.asc("asin")],
        k,
    )


def best_selling_brands(catalogue: DataFrame, k: int | None = 50, missing: str = IMPUTE) -> DataFrame:
    """Brands by mean sports rank over their products, ascending; reviews are not read."""
    products = catalogue.filter(known_brand(missing))
    if missing == DROP:
        products = products.filter(F.col("sales_rank").isNotNull())
    stats = products.groupBy("brand").agg(F.avg("sales_rank").alias("sales_rank_mean"))
    ranked = top_k(stats, [F.asc(mean_key("sales_rank_mean")), F.asc("brand")], k)
    if missing == DROP:
        return ranked.select("brand", round_half_up("sales_rank_mean", 2).alias("sales_rank_sports_etc_mean"))
    return ranked
