"""Approximate per-brand aggregates in one cheap pass.

Distinct reviewers use mergeable HyperLogLog sketches: one sketch per
product (combined map-side, so a hot product is no problem), then the
product sketches of a brand are unioned after a product-grain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import NO_BRAND, missing_number

# Sketch size: 2^14 registers give a relative standard error near 0.8%.
HLL_LG_CONFIG_K = 14
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_reviewers_by_brand(reviews: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Estimated distinct reviewers per known brand over its review rows."""
    sketches = reviews.groupBy("asin").agg(F.hll_sketch_agg("reviewerID", HLL_LG_CONFIG_K).alias("sketch"))
    products = catalogue.filter(F.col("brand") != F.lit(NO_BRAND)).select("asin", "brand")
    per_brand = sketches.join(products, "asin").groupBy("brand").agg(F.hll_union_agg("sketch").alias("sketch"))
    return per_brand.select("brand", F.hll_sketch_estimate("sketch").cast("double").alias("approx_reviewers"))


def approx_price_quantiles_by_brand(products: DataFrame) -> DataFrame:
    """Per known brand: exact count of priced products and approximate quartiles and median.

    ``products`` holds one row per asin with raw prices and filled brands.
    """
    priced = products.filter(~missing_number("price") & (F.col("brand") != F.lit(NO_BRAND)))
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    stats = priced.groupBy("brand").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return stats.select("brand", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
