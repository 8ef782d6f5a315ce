"""Each ranking job against its oracle SQL on DuckDB, row order included."""

import pytest

from reviewlens.plans import rankings as R
from tests.compare import assert_rows_match

CASES = {
    "most_reviewed_products": (R.most_reviewed_products, R.MOST_REVIEWED_PRODUCTS_SQL, True),
    "most_active_reviewers": (R.most_active_reviewers, R.MOST_ACTIVE_REVIEWERS_SQL, True),
    "most_reviewed_brands": (R.most_reviewed_brands, R.MOST_REVIEWED_BRANDS_SQL, True),
    "most_reviewed_brands_drop": (R.most_reviewed_brands_drop, R.MOST_REVIEWED_BRANDS_DROP_SQL, True),
    "priciest_brands": (R.priciest_brands, R.PRICIEST_BRANDS_SQL, True),
    "priciest_brands_drop": (R.priciest_brands_drop, R.PRICIEST_BRANDS_DROP_SQL, True),
    "best_rated_products": (R.best_rated_products, R.BEST_RATED_PRODUCTS_SQL, True),
    "best_rated_products_drop": (R.best_rated_products_drop, R.BEST_RATED_PRODUCTS_DROP_SQL, True),
    "best_rated_brands": (R.best_rated_brands, R.BEST_RATED_BRANDS_SQL, True),
    "best_rated_brands_drop": (R.best_rated_brands_drop, R.BEST_RATED_BRANDS_DROP_SQL, True),
    "most_helpful_reviewers": (R.most_helpful_reviewers, R.MOST_HELPFUL_REVIEWERS_SQL, True),
    "least_helpful_reviewers": (R.least_helpful_reviewers, R.LEAST_HELPFUL_REVIEWERS_SQL, True),
    "most_helpful_reviewers_drop": (R.most_helpful_reviewers_drop, R.MOST_HELPFUL_REVIEWERS_DROP_SQL, True),
    "least_helpful_reviewers_drop": (R.least_helpful_reviewers_drop, R.LEAST_HELPFUL_REVIEWERS_DROP_SQL, True),
    "best_selling_products": (R.best_selling_products, R.BEST_SELLING_PRODUCTS_SQL, True),
    "best_selling_products_drop": (R.best_selling_products_drop, R.BEST_SELLING_PRODUCTS_DROP_SQL, True),
    "best_selling_brands": (R.best_selling_brands, R.BEST_SELLING_BRANDS_SQL, True),
    "best_selling_brands_drop": (R.best_selling_brands_drop, R.BEST_SELLING_BRANDS_DROP_SQL, True),
    "helpful_votes_by_reviewer": (R.helpful_votes_by_reviewer, R.HELPFUL_VOTES_BY_REVIEWER_SQL, False),
    "rating_polarity": (R.rating_polarity, R.RATING_POLARITY_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle_sql(spark, sf_dir, duck, name):
    job, sql, ordered = CASES[name]
    actual = job(spark, sf_dir).collect()
    expected = duck.sql(sql).fetchall()
    assert_rows_match(actual, expected, ordered)
