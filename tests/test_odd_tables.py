"""Jobs against their oracle SQL on the small tables with nulls, repeated rows and repeated keys."""

import os

import duckdb
import pytest

from reviewlens.plans import preparation as P
from reviewlens.plans import profiles as Q
from reviewlens.plans import rankings as R
from reviewlens.plans import stats as S
from reviewlens.plans import text as T
from tests.compare import assert_rows_match
from tests.conftest import TABLE_NAMES, data_root

CASES = {
    "most_reviewed_brands": (R.most_reviewed_brands, R.MOST_REVIEWED_BRANDS_SQL),
    "priciest_brands_drop": (R.priciest_brands_drop, R.PRICIEST_BRANDS_DROP_SQL),
    "best_rated_brands_drop": (R.best_rated_brands_drop, R.BEST_RATED_BRANDS_DROP_SQL),
    "least_helpful_reviewers_drop": (R.least_helpful_reviewers_drop, R.LEAST_HELPFUL_REVIEWERS_DROP_SQL),
    "best_selling_brands": (R.best_selling_brands, R.BEST_SELLING_BRANDS_SQL),
    "prepare_catalogue": (P.prepare_catalogue, P.PREPARE_CATALOGUE_SQL),
    "catalogue_null_profile": (P.catalogue_null_profile, P.CATALOGUE_NULL_PROFILE_SQL),
    "reviews_with_products": (P.reviews_with_products, P.REVIEWS_WITH_PRODUCTS_SQL),
    "reviewer_profiles": (Q.reviewer_profiles, Q.REVIEWER_PROFILES_SQL),
    "review_version_report": (Q.review_version_report, Q.REVIEW_VERSION_REPORT_SQL),
    "correlation_matrix_spearman": (S.correlation_matrix_spearman, S.CORRELATION_MATRIX_SPEARMAN_SQL),
    "review_ngrams": (T.review_ngrams, T.REVIEW_NGRAMS_SQL),
    "term_weights": (T.term_weights, T.TERM_WEIGHTS_SQL),
}


@pytest.fixture(scope="module")
def odd():
    folder = os.path.join(data_root(), "odd")
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables_match_oracle_sql(spark, odd, name):
    folder, con = odd
    job, sql = CASES[name]
    assert_rows_match(job(spark, folder).collect(), con.sql(sql).fetchall(), ordered=False, rel=1e-7)
