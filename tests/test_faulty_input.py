"""Odd input to the loaders, the literal parser and the correlations; all rows are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.stats import PEARSON, SPEARMAN, correlation_matrix


@pytest.mark.parametrize("method", [PEARSON, SPEARMAN])
def test_a_constant_column_has_no_correlation(spark, method):
    rows = spark.range(1000).select(F.lit(19.99).alias("price"), F.col("id").cast("double").alias("n"))
    found = {(r.col_a, r.col_b): r["corr"] for r in correlation_matrix(rows, method, ["price", "n"]).collect()}
    assert found == {("price", "price"): None, ("price", "n"): None, ("n", "price"): None, ("n", "n"): 1.0}
