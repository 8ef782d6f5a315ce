"""Approximate aggregates within their bounds; CSV reports round-trip and resume."""

import math
import os

from pyspark.sql import functions as F

from reviewlens.operators import prepare, rankings
from reviewlens.operators.prepare import DROP
from reviewlens.plans import approx, reports as report_jobs
from reviewlens.plans import rankings as ranking_jobs
from reviewlens.sources import reports, tables


def test_distinct_reviewers_within_five_percent(spark, sf_dir):
    got = {r.brand: r.approx_reviewers for r in approx.approx_distinct_reviewers_by_brand(spark, sf_dir).collect()}
    catalogue = prepare.fill_texts(prepare.catalogue_products(tables.meta(spark, sf_dir)))
    exact = (
        tables.reviews(spark, sf_dir).join(catalogue, "asin").filter(F.col("brand") != "No Brand")
        .groupBy("brand").agg(F.count_distinct("reviewerID").alias("n")).collect()
    )
    assert set(got) == {r.brand for r in exact}
    for r in exact:
        assert abs(got[r.brand] - r.n) <= 0.05 * r.n


def test_price_quantiles_within_rank_tolerance(spark, sf_dir):
    products = prepare.fill_texts(prepare.catalogue_products(tables.meta(spark, sf_dir)))
    prices = {}
    for r in products.filter(~F.isnan("price") & F.col("price").isNotNull() & (F.col("brand") != "No Brand")).collect():
        prices.setdefault(r.brand, []).append(r.price)
    for r in approx.approx_price_quantiles_by_brand(spark, sf_dir).collect():
        values = sorted(prices[r.brand])
        assert r.n == len(values)
        tol = math.ceil(0.01 * r.n)
        for p, q in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            target = math.ceil(p * r.n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert any(abs(k - target) <= tol for k in ranks)
        assert r.p25 <= r.p50 <= r.p75


def test_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    # Made-up report rows with commas, quotes, spaces, accents and a leading-zero key.
    rows = [(' Acme, "Pro" ', 3), ("Café ", 2), ("0042", 1), ("plain", 0)]
    df = spark.createDataFrame(rows, "brand string, reviews_count_brand long")
    reports.write_report_csv(df, str(tmp_path / "r"), 3)
    assert os.path.isfile(tmp_path / "r")
    back = reports.read_report_csv(spark, str(tmp_path / "r"), df.schema).collect()
    assert [tuple(r) for r in back] == rows[:3]


def test_round_trip_job_equals_ranking(spark, sf_dir, tmp_path):
    back = report_jobs.report_csv_round_trip(spark, sf_dir, str(tmp_path / "rt")).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in ranking_jobs.most_reviewed_brands_drop(spark, sf_dir).collect()]


def test_run_rankings_matches_rankings_and_resumes(spark, sf_dir, tmp_path):
    out = str(tmp_path / "reports")
    # A finished report from an earlier, stopped run stays whole.
    stats = rankings.product_review_stats(tables.reviews(spark, sf_dir))
    reports.write_report_csv(rankings.most_reviewed_products(tables.reviews(spark, sf_dir), 3), f"{out}/df_1.csv")
    result = report_jobs.run_rankings(spark, sf_dir, out)
    from reviewlens.schemas import RANKING_REPORT

    assert [(f.name, f.dataType) for f in result.schema.fields] == [(f.name, f.dataType) for f in RANKING_REPORT.fields]
    df1 = result.filter("report = 'df_1'").orderBy("position").collect()
    assert len(df1) == 3
    expected = ranking_jobs.priciest_brands(spark, sf_dir).collect()
    got = result.filter("report = 'df_4'").orderBy("position").collect()
    assert [(r.item, r.value_1) for r in got] == [(r.brand, r.price_mean) for r in expected]
    drop = report_jobs.run_rankings_drop(spark, sf_dir, str(tmp_path / "drop"))
    expected_drop = rankings.best_selling_brands(prepare.drop_policy_catalogue(tables.meta(spark, sf_dir)), missing=DROP).collect()
    got_drop = drop.filter("report = 'df_10'").orderBy("position").collect()
    assert [(r.item, r.value_1) for r in got_drop] == [tuple(r) for r in expected_drop]
    assert os.path.isdir(f"{tmp_path}/drop/timing")
    assert stats.count() > 0
