"""Generic operators and readers on small made-up rows."""

import gzip

import pytest
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.operators import relational
from reviewlens.sources import collections


def test_read_collection_keeps_declared_types(spark, tmp_path):
    (tmp_path / "reviews").mkdir()
    (tmp_path / "reviews" / "part.json").write_text('{"asin": "0012", "helpful": [1, 2], "overall": 5}\n')
    df = collections.read_collection(spark, str(tmp_path), "reviews", "json", schemas.REVIEWS)
    row = df.first()
    assert (row.asin, row.helpful, row.overall) == ("0012", [1, 2], 5.0)
    with pytest.raises(ValueError):
        collections.read_collection(spark, str(tmp_path), "reviews", "csv")


def test_json_lines_writer_round_trips(spark, tmp_path):
    df = spark.createDataFrame([("0042", {"k": 1})], "asin string, salesRank map<string,bigint>")
    collections.write_json_lines(df, str(tmp_path / "out"))
    back = spark.read.schema(df.schema).json(str(tmp_path / "out")).first()
    assert (back.asin, back.salesRank) == ("0042", {"k": 1})


def test_projection_filters_and_measures(spark):
    df = spark.createDataFrame(
        [("A", "u1", 5.0, 2, float("nan"), "Acme"), ("A", "u2", 1.0, 0, 3.0, "No Brand"), ("B", "u1", 2.0, 1, 4.0, "")],
        "asin string, reviewerID string, overall double, helpful_pos long, price double, brand string",
    )
    assert relational.project(df, ["asin", "overall"], rename={"overall": "stars"}).columns == ["asin", "stars"]
    assert relational.drop_incomplete(df, ["price"], ["brand"]).count() == 1
    assert relational.filter_reviews(df, min_helpful=1, rating_below=3).select("asin").collect()[0].asin == "B"
    assert relational.filter_reviews(df, known_brand=True).count() == 2
    assert sorted(map(tuple, relational.count_by(df, "asin").collect())) == [("A", 2), ("B", 1)]
    assert relational.mean_by(df, [], "overall").first()[0] == pytest.approx(8 / 3)
    assert sorted(map(tuple, relational.sum_by(df, "reviewerID", "helpful_pos").collect())) == [("u1", 3)]
    vec = relational.assemble_features(df, ["overall", "helpful_pos"]).select("features").first()[0]
    assert list(vec) == [5.0, 2.0]
    left = relational.count_by(df, "asin", "n")
    right = relational.mean_by(df, ["asin"], "overall").filter(F.col("asin") == "A")
    assert relational.combine_metrics(left, right, "asin").count() == 1
