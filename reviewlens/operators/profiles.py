"""Unlimited per-brand, per-product and per-reviewer measures, and data-quality reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import NO_BRAND, helpful_pos, helpful_rate
from reviewlens.operators.joins import lookup_join
from reviewlens.operators.rankings import product_review_stats


def brand_scorecard(reviews: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per known brand of the prepared catalogue with the four brand measures.

    Brands without reviews keep a count of 0 and null review means.
    """
    stats = product_review_stats(reviews).select("asin", "reviews_count_product", "overall_sum")
    products = catalogue.filter(F.col("brand") != F.lit(NO_BRAND)).select("asin", "brand", "price", "sales_rank")
    joined = products.join(stats, "asin", "left")
    n = F.coalesce(F.col("reviews_count_product"), F.lit(0))
    reviewed = F.sum(n)
    return joined.groupBy("brand").agg(
        F.count(F.lit(1)).alias("product_count"),
        reviewed.alias("reviews_count_brand"),
        F.when(reviewed > 0, F.sum(F.col("price") * n) / reviewed).alias("price_mean"),
        F.when(reviewed > 0, F.sum("overall_sum") / reviewed).alias("overall_mean_brand"),
        F.avg("sales_rank").alias("sales_rank_mean"),
    )


def product_scorecard(reviews: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per prepared catalogue product with its review measures (0 without reviews)."""
    stats = product_review_stats(reviews)
    joined = catalogue.select("asin", "price", "sales_rank").join(stats, "asin", "left")
    n = F.coalesce(F.col("reviews_count_product"), F.lit(0))
    return joined.select(
        "asin",
        "price",
        "sales_rank",
        n.alias("reviews_count_product"),
        F.when(n > 0, F.col("overall_sum") / n).alias("overall_mean_product"),
        F.coalesce(F.col("good_reviews"), F.lit(0)).alias("good_reviews"),
        F.coalesce(F.col("bad_reviews"), F.lit(0)).alias("bad_reviews"),
        F.coalesce(F.col("helpful_pos_sum"), F.lit(0)).alias("helpful_pos_sum"),
    )


def reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """One row per reviewer: activity, rating and helpfulness over all their rows."""
    per_product = reviews.groupBy("reviewerID", "asin").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("overall").alias("overall_sum"),
        F.sum(helpful_rate("helpful")).alias("rate_sum"),
        F.sum(helpful_pos("helpful")).alias("pos_sum"),
        F.min("unixReviewTime").alias("first_time"),
        F.max("unixReviewTime").alias("last_time"),
    )
    return per_product.groupBy("reviewerID").agg(
        F.sum("n").alias("reviews_count_reviewer"),
        F.count(F.lit(1)).alias("product_count"),
        (F.sum("overall_sum") / F.sum("n")).alias("overall_mean"),
        (F.sum("rate_sum") / F.sum("n")).alias("helpful_rate_mean"),
        F.sum("pos_sum").alias("helpful_pos_sum"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def brand_rating_distribution(reviews: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Review rows per known brand and star rating."""
    per_product = reviews.groupBy("asin", "overall").agg(F.count(F.lit(1)).alias("n"))
    products = catalogue.filter(F.col("brand") != F.lit(NO_BRAND)).select("asin", "brand")
    return (
        per_product.join(products, "asin")
        .groupBy("brand", "overall")
        .agg(F.sum("n").alias("review_count"))
    )


def orphan_review_products(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    """Reviewed products with no catalogue row, with the reviews a catalogue join would lose."""
    per_reviewer = reviews.groupBy("asin", "reviewerID").agg(F.count(F.lit(1)).alias("n"))
    per_product = per_reviewer.groupBy("asin").agg(
        F.sum("n").alias("review_count"), F.count(F.lit(1)).alias("reviewer_count")
    )
    return per_product.join(meta.select("asin").distinct(), "asin", "left_anti")


def review_version_report(reviews: DataFrame) -> DataFrame:
    """(reviewer, product) pairs with more than one row: repeats and edited versions."""
    return (
        reviews.groupBy("reviewerID", "asin")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("unixReviewTime").alias("version_count"),
            F.min("unixReviewTime").alias("first_time"),
            F.max("unixReviewTime").alias("last_time"),
        )
        .filter(F.col("row_count") > 1)
    )


# Upper bounds of the price bands (dollars); the last band is open-ended.
PRICE_BAND_BOUNDS = [10.0, 25.0, 50.0, 100.0]


def price_band(price: Column) -> Column:
    """Band label of a price: '<10', '10-25', '25-50', '50-100' or '100+'."""
    label = F.lit("100+")
    lows = [0.0] + PRICE_BAND_BOUNDS[:-1]
    for low, high in reversed(list(zip(lows, PRICE_BAND_BOUNDS))):
        name = f"<{int(high)}" if low == 0.0 else f"{int(low)}-{int(high)}"
        label = F.when(price < high, F.lit(name)).otherwise(label)
    return label


def brand_price_bands(reviews: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Review count and mean rating per known brand and price band of the reviewed product."""
    per_product = reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("overall_sum"))
    products = catalogue.filter(F.col("brand") != F.lit(NO_BRAND)).select("asin", "brand", price_band(F.col("price")).alias("price_band"))
    return (
        per_product.join(products, "asin")
        .groupBy("brand", "price_band")
        .agg(F.sum("n").alias("review_count"), (F.sum("overall_sum") / F.sum("n")).alias("overall_mean"))
    )


def rating_trend_by_year(reviews: DataFrame) -> DataFrame:
    """Per calendar year (UTC) of review time: reviews, mean rating, share rated above 3, mean helpful rate."""
    year = F.year(F.timestamp_seconds("unixReviewTime")).alias("year")
    return reviews.groupBy(year).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("overall").alias("overall_mean"),
        (F.count_if(F.col("overall") > 3) / F.count(F.lit(1))).alias("positive_share"),
        F.avg(helpful_rate("helpful")).alias("helpful_rate_mean"),
    )


def reviewer_brand_loyalty(reviews: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per reviewer of known-brand products: reviews, distinct brands, the most-reviewed brand
    (ties to the smaller brand) and its share of the reviewer's reviews.

    Reviews are counted per (reviewer, product) before the catalogue join, and
    that join splits hot products over salts.
    """
    pairs = reviews.groupBy("reviewerID", "asin").agg(F.count(F.lit(1)).alias("n"))
    counts = pairs.groupBy("asin").agg(F.count(F.lit(1)).alias("count"))
    products = catalogue.filter(F.col("brand") != F.lit(NO_BRAND)).select("asin", "brand")
    per_brand = lookup_join(pairs, products, "asin", counts=counts).groupBy("reviewerID", "brand").agg(F.sum("n").alias("n"))
    return per_brand.groupBy("reviewerID").agg(
        F.sum("n").alias("review_count"),
        F.count(F.lit(1)).alias("brand_count"),
        F.min_by("brand", F.struct(-F.col("n"), F.col("brand"))).alias("top_brand"),
        (F.max("n") / F.sum("n")).alias("top_brand_share"),
    )


def product_rating_changes(reviews: DataFrame) -> DataFrame:
    """Per product with edited reviews: how ratings moved from each review's first to its latest version."""
    versions = reviews.groupBy("reviewerID", "asin").agg(
        F.count_distinct("unixReviewTime").alias("versions"),
        F.min_by("overall", "unixReviewTime").alias("first_rating"),
        F.max_by("overall", "unixReviewTime").alias("latest_rating"),
    ).filter(F.col("versions") > 1)
    return versions.groupBy("asin").agg(
        F.count(F.lit(1)).alias("edited_reviews"),
        F.avg("first_rating").alias("first_rating_mean"),
        F.avg("latest_rating").alias("latest_rating_mean"),
        F.count_if(F.col("latest_rating") > F.col("first_rating")).alias("raised"),
        F.count_if(F.col("latest_rating") < F.col("first_rating")).alias("lowered"),
    )


# Separator between the levels of a category path.
CATEGORY_SEPARATOR = " > "


def product_categories(meta: DataFrame) -> DataFrame:
    """(asin, level, category): every prefix of every category path of each distinct product."""
    paths = meta.select("asin", F.explode("categories").alias("path")).filter(F.size("path") > 0)
    prefixes = paths.select(
        "asin",
        F.posexplode(F.transform(F.sequence(F.lit(1), F.size("path")), lambda i: F.slice("path", 1, i))).alias("pos", "prefix"),
    )
    return prefixes.select(
        "asin", (F.col("pos") + 1).cast("int").alias("level"), F.array_join("prefix", CATEGORY_SEPARATOR).alias("category")
    ).distinct()


def category_scorecard(reviews: DataFrame, meta: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per category path prefix: products, review rows, mean rating and review-weighted mean price.

    A product counts once in each category it lies under; reviews are
    aggregated per product before the product-grain joins.
    """
    stats = product_review_stats(reviews).select("asin", "reviews_count_product", "overall_sum")
    products = product_categories(meta).join(catalogue.select("asin", "price"), "asin")
    joined = products.join(stats, "asin", "left")
    n = F.coalesce(F.col("reviews_count_product"), F.lit(0))
    reviewed = F.sum(n)
    return joined.groupBy("level", "category").agg(
        F.count(F.lit(1)).alias("product_count"),
        reviewed.alias("review_count"),
        F.when(reviewed > 0, F.sum("overall_sum") / reviewed).alias("overall_mean"),
        F.when(reviewed > 0, F.sum(F.col("price") * n) / reviewed).alias("price_mean"),
    )


def related_product_reach(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    """Per distinct product and kind of link (also_bought, also_viewed, bought_together):
    linked products, how many of them are in the catalogue, and the review rows those carry.

    A popular product is the target of many links, so the link-to-target
    joins go through the skew-safe lookup.
    """
    links = (
        meta.select("asin", F.explode("related").alias("kind", "targets"))
        .select("asin", "kind", F.explode("targets").alias("target"))
        .distinct()
    )
    known = meta.select(F.col("asin").alias("target")).distinct().withColumn("in_catalogue", F.lit(1))
    counts = reviews.groupBy(F.col("asin").alias("target")).agg(F.count(F.lit(1)).alias("target_reviews"))
    link_counts = links.groupBy("target").agg(F.count(F.lit(1)).alias("count"))
    linked = lookup_join(links, known, "target", "left", counts=link_counts)
    linked = lookup_join(linked, counts, "target", "left", counts=link_counts)
    return linked.groupBy("asin", "kind").agg(
        F.count(F.lit(1)).alias("linked_products"),
        F.sum(F.coalesce("in_catalogue", F.lit(0))).cast("bigint").alias("linked_in_catalogue"),
        F.sum(F.when(F.col("in_catalogue") == 1, F.coalesce("target_reviews", F.lit(0))).otherwise(0)).cast("bigint").alias("linked_reviews"),
    )
