"""Approximate aggregate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import approx, prepare
from reviewlens.sources import tables


def approx_distinct_reviewers_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per known brand (within a few percent)."""
    catalogue = prepare.fill_texts(prepare.catalogue_products(tables.meta(spark, data_dir), text=False))
    return approx.approx_distinct_reviewers_by_brand(tables.reviews(spark, data_dir), catalogue)


def approx_price_quantiles_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles and median per known brand over its priced products."""
    products = prepare.fill_texts(prepare.catalogue_products(tables.meta(spark, data_dir), text=False))
    return approx.approx_price_quantiles_by_brand(products)
