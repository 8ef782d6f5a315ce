"""Known answers on the hand-worked fixture, under both missing-value policies."""

import pytest

from reviewlens.operators import prepare, rankings
from reviewlens.operators.prepare import DROP
from tests.fixtures import frames


@pytest.fixture(scope="module")
def data(spark):
    reviews, meta = frames(spark)
    return reviews, meta, rankings.product_review_stats(reviews)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_null_profile_counts_only_nulls(spark, data):
    _, meta, _ = data
    before = {r.column_name: r.null_count for r in prepare.null_profile(prepare.catalogue_products(meta), prepare.PROFILED_COLUMNS, "before").collect()}
    assert before == {"asin": 0, "title": 1, "description": 1, "price": 1, "brand": 1, "sales_rank": 2}
    after = prepare.catalogue_null_profile(meta).filter("stage = 'after'").collect()
    assert all(r.null_count == 0 for r in after)


def test_imputation_and_brand_codes(data):
    _, meta, _ = data
    cat = {r.asin: r for r in prepare.prepare_catalogue(meta).collect()}
    assert cat["C"].price == 35.0
    assert (cat["C"].sales_rank, cat["D"].sales_rank) == (3, 3)
    assert (cat["B"].title, cat["B"].description, cat["D"].brand) == ("No Title", "No Description", "No Brand")
    assert {(r.brand, r.brand_cat) for r in cat.values()} == {("Acme", 1), ("Bolt", 2), ("No Brand", 3)}


def test_product_and_reviewer_rankings(data):
    reviews, _, stats = data
    assert rows(rankings.most_reviewed_products(reviews)) == [("A", 3), ("B", 1), ("C", 1), ("D", 1), ("Z", 1)]
    assert rows(rankings.most_active_reviewers(reviews)) == [("u1", 3), ("u2", 2), ("u3", 2)]
    assert rows(rankings.best_rated_products(stats)) == [("C", 5.0, 1), ("Z", 5.0, 1), ("B", 4.0, 1), ("A", 3.0, 3), ("D", 2.0, 1)]
    assert rows(rankings.most_helpful_reviewers(reviews)) == [("u2", 50.0, 4), ("u1", 50.0, 3)]
    assert rows(rankings.least_helpful_reviewers(reviews)) == [("u1", 50.0, 3), ("u2", 50.0, 4)]


def test_brand_rankings_under_both_policies(data):
    _, meta, stats = data
    imputed, dropped = prepare.prepare_catalogue(meta), prepare.drop_policy_catalogue(meta)
    assert rows(rankings.most_reviewed_brands(stats, imputed)) == [("Acme", 4), ("Bolt", 1)]
    assert rows(rankings.priciest_brands(stats, imputed)) == [("Bolt", 35.0), ("Acme", 17.5)]
    assert rows(rankings.priciest_brands(stats, dropped, missing=DROP)) == [("Acme", 17.5)]
    assert rows(rankings.best_rated_brands(stats, imputed)) == [("Bolt", 5.0, 1), ("Acme", 3.25, 4)]
    assert rows(rankings.best_selling_products(imputed)) == [("A", 1), ("C", 3), ("D", 3), ("B", 4), ("E", 6)]
    assert rows(rankings.best_selling_products(dropped, missing=DROP)) == [("A", 1), ("B", 4), ("E", 6)]
    assert rows(rankings.best_selling_brands(imputed)) == [("Acme", 2.5), ("Bolt", 3.0)]
    assert rows(rankings.best_selling_brands(dropped, missing=DROP)) == [("Acme", 2.5)]


def test_helpfulness_tolerates_missing_votes(spark):
    from reviewlens.functions.columns import helpful_pos, helpful_rate

    df = spark.createDataFrame([(None,), ([3],), ([2, 0],), ([3, 2],)], "helpful array<bigint>")
    got = [(r.p, r.r) for r in df.select(helpful_pos("helpful").alias("p"), helpful_rate("helpful").alias("r")).collect()]
    assert got == [(0, 0.0), (3, 0.0), (2, 0.0), (3, 150.0)]
