"""Physical plans: top-k rankings, pruned scans, pushed filters, Python only where needed."""

import pytest

from reviewlens.plans import rankings, text


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


RANKINGS = [
    rankings.most_reviewed_products,
    rankings.most_active_reviewers,
    rankings.most_reviewed_brands,
    rankings.priciest_brands_drop,
    rankings.best_rated_products,
    rankings.best_rated_brands,
    rankings.most_helpful_reviewers_drop,
    rankings.least_helpful_reviewers,
    rankings.best_selling_products_drop,
    rankings.best_selling_brands,
]


@pytest.mark.parametrize("job", RANKINGS, ids=lambda j: j.__name__)
def test_rankings_are_top_k_without_python(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan
    assert "EvalPython" not in plan


def test_review_scan_reads_only_the_key(spark, sf_dir):
    df = rankings.most_reviewed_products(spark, sf_dir)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<asin:string>" in line for line in scans)


def test_complaint_filters_reach_the_scan(spark, sf_dir):
    plan = plan_of(text.complaint_phrases_by_product(spark, sf_dir))
    assert "LessThan(overall,3.0)" in plan
    assert "EvalPython" not in plan
