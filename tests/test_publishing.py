"""Report files appear whole or not at all, and large tables are never broadcast."""

import os

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import joins
from reviewlens.sources import reports


def test_report_is_one_file_that_is_never_replaced(spark, tmp_path):
    path = str(tmp_path / "brands.csv")
    brands = spark.createDataFrame([(' a "b", c', 1), ("", 2), (None, 3)], "brand string, n int")
    reports.write_report_csv(brands.orderBy("n"), path, 1)
    assert os.path.isfile(path)
    assert [f for f in os.listdir(tmp_path) if not f.startswith(".")] == ["brands.csv"]
    assert [tuple(r) for r in reports.read_report_csv(spark, path, brands.schema).collect()] == [(' a "b", c', 1)]
    with pytest.raises(FileExistsError):
        reports.write_report_csv(brands, path)


def test_failed_report_leaves_nothing(spark, tmp_path):
    path = str(tmp_path / "broken.csv")
    with pytest.raises(Exception, match="no report"):
        reports.write_report_csv(spark.range(3).select(F.raise_error(F.lit("no report")).cast("string").alias("x")), path)
    assert os.listdir(tmp_path) == []


def test_empty_report_reads_back_empty(spark, tmp_path):
    path, none = str(tmp_path / "none.csv"), spark.createDataFrame([], "brand string, n int")
    reports.write_report_csv(none, path)
    assert os.path.isfile(path) and reports.read_report_csv(spark, path, none.schema).count() == 0


def test_few_rows_with_long_values_are_not_small(spark):
    short = spark.createDataFrame([("p1", "x", ["a"]), ("p2", None, None)], "asin string, description string, tags array<string>")
    long = short.withColumn("description", F.repeat(F.lit("x"), 5_000))
    nested = short.withColumn("tags", F.array_repeat(F.lit("tag"), 2_000))
    assert joins.is_small(short, max_bytes=5_000) and not joins.is_small(short, max_rows=1)
    assert not joins.is_small(long, max_bytes=5_000) and not joins.is_small(nested, max_bytes=5_000)


def test_join_is_the_same_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    reviews = spark.createDataFrame([("p1", i) for i in range(50)] + [("p2", 1), ("p3", 2)], "asin string, n int")
    products = spark.createDataFrame([("p1", "tent"), ("p2", "rope")], "asin string, title string")
    joined = joins.lookup_join(reviews, products, "asin", "left", rows_per_salt=10)
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, reviews.join(products, "asin", "left").collect()), key=str)
