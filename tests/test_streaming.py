"""Streaming jobs: results equal the batch answer, and a restart never counts a row twice."""

import pyarrow.parquet as pq
import pytest

from reviewlens.operators import versions
from reviewlens.streaming import jobs


@pytest.fixture()
def arriving(tmp_path, sf_dir):
    """A data folder whose tables arrive as several files, the first one now and the rest later."""
    folder = tmp_path / "incoming"
    for name in ["reviews", "catalogue_lines"]:
        (folder / f"{name}.parquet").mkdir(parents=True)
    for name in ["meta", "lexicon", "stop_words"]:
        (folder / f"{name}.parquet").symlink_to(f"{sf_dir}/{name}.parquet")
    tables = {name: pq.read_table(f"{sf_dir}/{name}.parquet") for name in ["reviews", "catalogue_lines"]}

    def deliver(part, parts=2):
        for name, table in tables.items():
            n = table.num_rows
            lo, hi = n * part // parts, n * (part + 1) // parts
            pq.write_table(table.slice(lo, hi - lo), str(folder / f"{name}.parquet" / f"part-{part}.parquet"))

    deliver(0)
    return str(folder), deliver


def _sorted(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_counts_survive_a_restart(spark, sf_dir, arriving, tmp_path):
    folder, deliver = arriving
    out = str(tmp_path / "counts")
    jobs.streaming_product_review_counts(spark, folder, out)
    deliver(1)
    final = jobs.streaming_product_review_counts(spark, folder, out)
    again = jobs.streaming_product_review_counts(spark, folder, out)
    expected = spark.read.parquet(f"{sf_dir}/reviews.parquet").groupBy("asin").count()
    assert _sorted(final.select("asin", "reviews_count_product")) == _sorted(expected)
    assert _sorted(again) == _sorted(final)


def test_brand_ratings_and_feed_after_restart(spark, sf_dir, arriving, tmp_path):
    folder, deliver = arriving
    jobs.streaming_brand_ratings(spark, folder, str(tmp_path / "brands"))
    jobs.streaming_complaint_feed(spark, folder, str(tmp_path / "feed"))
    deliver(1)
    brands = jobs.streaming_brand_ratings(spark, folder, str(tmp_path / "brands"))
    feed = jobs.streaming_complaint_feed(spark, folder, str(tmp_path / "feed"))
    whole_brands = jobs.streaming_brand_ratings(spark, sf_dir, str(tmp_path / "brands_whole"))
    whole_feed = jobs.streaming_complaint_feed(spark, sf_dir, str(tmp_path / "feed_whole"))
    assert sorted((r.brand, r.reviews_count_brand, round(r.overall_mean_brand, 9)) for r in brands.collect()) == sorted(
        (r.brand, r.reviews_count_brand, round(r.overall_mean_brand, 9)) for r in whole_brands.collect()
    )
    assert _sorted(feed) == _sorted(whole_feed)


def test_review_upsert_and_conversion_after_restart(spark, sf_dir, arriving, tmp_path):
    folder, deliver = arriving
    jobs.streaming_review_upsert(spark, folder, str(tmp_path / "upsert"))
    jobs.streaming_catalogue_conversion(spark, folder, str(tmp_path / "convert"))
    deliver(1)
    upserted = jobs.streaming_review_upsert(spark, folder, str(tmp_path / "upsert"))
    converted = jobs.streaming_catalogue_conversion(spark, folder, str(tmp_path / "convert"))
    reviews = spark.read.parquet(f"{sf_dir}/reviews.parquet")
    assert _sorted(upserted) == _sorted(versions.latest_reviews(reviews))
    lines = spark.read.parquet(f"{sf_dir}/catalogue_lines.parquet")
    assert converted.count() == lines.filter("trim(line) <> ''").count()
    assert converted.select("source_file", "line_no").distinct().count() == converted.count()


def test_windowed_counts_add_up(spark, sf_dir, tmp_path):
    counts = jobs.streaming_windowed_review_counts(spark, sf_dir, str(tmp_path / "windows"))
    total = counts.groupBy().sum("reviews_count").first()[0]
    assert total == spark.read.parquet(f"{sf_dir}/reviews.parquet").count()


def test_windowed_counts_drop_rows_behind_the_watermark(spark, tmp_path):
    import pyarrow as pa

    from reviewlens import schemas

    folder = tmp_path / "late"
    (folder / "reviews.parquet").mkdir(parents=True)
    day = 86400
    types = {"helpful": pa.list_(pa.int64()), "overall": pa.float64(), "unixReviewTime": pa.int64()}
    arrow_schema = pa.schema([(f.name, types.get(f.name, pa.string())) for f in schemas.REVIEWS.fields])

    def write(part, rows):
        # Made-up reviews: product, reviewer and day only.
        cols = {f.name: [] for f in schemas.REVIEWS.fields}
        for asin, who, t in rows:
            for name in cols:
                cols[name].append({"asin": asin, "reviewerID": who, "unixReviewTime": t, "overall": 5.0, "helpful": [0, 0]}.get(name))
        pq.write_table(pa.table(cols, schema=arrow_schema), str(folder / "reviews.parquet" / f"part-{part}.parquet"))

    write(0, [("P1", "u1", 1000 * day), ("P1", "u2", 1001 * day), ("P2", "u3", 1200 * day)])
    out = str(tmp_path / "windows")
    jobs.streaming_windowed_review_counts(spark, str(folder), out)
    write(1, [("P1", "u4", 1002 * day), ("P2", "u5", 1205 * day)])
    counts = jobs.streaming_windowed_review_counts(spark, str(folder), out)
    got = {(r.asin, r.reviews_count) for r in counts.collect()}
    assert ("P2", 2) in got
    assert ("P1", 2) in got and ("P1", 3) not in got


def test_backlog_runs_in_several_batches(spark, sf_dir, arriving, tmp_path, monkeypatch):
    from reviewlens.streaming import sources

    monkeypatch.setattr(sources, "BATCH_BYTES", 1)
    folder, deliver = arriving
    out = str(tmp_path / "counts")
    deliver(1)
    final = jobs.streaming_product_review_counts(spark, folder, out)
    assert len(list((tmp_path / "counts" / "counts").glob("batch=*"))) >= 2
    expected = spark.read.parquet(f"{sf_dir}/reviews.parquet").groupBy("asin").count()
    assert _sorted(final.select("asin", "reviews_count_product")) == _sorted(expected)
