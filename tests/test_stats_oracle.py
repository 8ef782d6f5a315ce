"""Statistics jobs against their oracle SQL, and matrix invariants."""

import pytest

from reviewlens.operators.stats import SPEARMAN, correlation_matrix
from reviewlens.plans import stats as S
from tests.compare import assert_rows_match

CASES = {
    "review_features": (S.review_features, S.REVIEW_FEATURES_SQL),
    "pair_correlations": (S.pair_correlations, S.PAIR_CORRELATIONS_SQL),
    "correlation_matrix_pearson": (S.correlation_matrix_pearson, S.CORRELATION_MATRIX_PEARSON_SQL),
    "correlation_matrix_spearman": (S.correlation_matrix_spearman, S.CORRELATION_MATRIX_SPEARMAN_SQL),
    "correlation_study": (S.correlation_study, S.CORRELATION_STUDY_SQL),
    "feature_histograms": (S.feature_histograms, S.FEATURE_HISTOGRAMS_SQL),
    "feature_pair_bins": (S.feature_pair_bins, S.FEATURE_PAIR_BINS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle_sql(spark, sf_dir, duck, name):
    job, sql = CASES[name]
    actual = job(spark, sf_dir).collect()
    expected = duck.sql(sql).fetchall()
    assert_rows_match(actual, expected, ordered=False, rel=1e-7)


def test_matrix_is_symmetric_with_unit_diagonal(spark, sf_dir):
    rows = {(r.col_a, r.col_b): r.corr for r in S.correlation_matrix_spearman(spark, sf_dir).collect()}
    assert len(rows) == 81
    for (a, b), value in rows.items():
        assert value == pytest.approx(rows[(b, a)]) if value is not None else rows[(b, a)] is None
        if a == b and value is not None:
            assert value == 1.0
        if value is not None:
            assert -1.0 <= value <= 1.0


def test_product_ranks_by_weight_equal_ranks_over_reviews(spark, sf_dir):
    features = S.review_features(spark, sf_dir).checkpoint()
    over_rows = {(r.col_a, r.col_b): r["corr"] for r in correlation_matrix(features, SPEARMAN).collect()}
    found = {(r.col_a, r.col_b): r["corr"] for r in S.correlation_matrix_spearman(spark, sf_dir).collect()}
    assert found == pytest.approx(over_rows, abs=1e-9)
