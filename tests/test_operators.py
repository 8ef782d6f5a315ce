"""Distributed helpers against brute force: running totals, dense numbering, salted joins."""

import random

from pyspark.sql import functions as F

from reviewlens.operators import joins
from reviewlens.operators.ordering import with_dense_index, with_running_total


def test_running_total_across_many_partitions(spark):
    rng = random.Random(7)
    data = [(i, rng.randint(0, 5)) for i in rng.sample(range(100_000), 5_000)]
    df = spark.createDataFrame(data, "k long, w long")
    got = {r.k: r.before for r in with_running_total(df, ["k"], "w", "before", partitions=13).collect()}
    running, expected = 0, {}
    for k, w in sorted(data):
        expected[k] = running
        running += w
    assert got == expected


def test_dense_index_is_gapless_in_order(spark):
    keys = [f"k{i:05d}" for i in random.Random(3).sample(range(50_000), 2_000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.i for r in with_dense_index(df, ["k"], "i").collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    big = spark.createDataFrame([("hot", i) for i in range(3_000)] + [(f"k{i}", i) for i in range(500)] + [("none", 1)], "key string, v long")
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"D{i}") for i in range(500)], "key string, d string")
    counts = big.groupBy("key").agg(F.count(F.lit(1)).alias("count"))
    hot = joins.hot_keys(counts, "key", "count", rows_per_salt=100).collect()
    assert [r.key for r in hot] == ["hot"] and hot[0]._salts == 30
    for how in ["inner", "left", "left_semi", "left_anti"]:
        salted = joins.skew_join(big, dim, "key", how, rows_per_salt=100)
        plain = big.join(dim, "key", how)
        assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect())), how


def test_lookup_join_broadcasts_only_checked_small_sides(spark):
    big = spark.createDataFrame([(i % 7, i) for i in range(100)], "key long, v long")
    dim = spark.createDataFrame([(i, i * 10) for i in range(7)], "key long, d long")
    small = joins.lookup_join(big, dim, "key")
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    large = joins.lookup_join(big, dim, "key", max_rows=3, rows_per_salt=5)
    assert sorted(map(tuple, large.collect())) == sorted(map(tuple, big.join(dim, "key").collect()))


def test_large_table_paths_give_the_same_catalogue_and_features(spark, sf_dir, monkeypatch):
    from reviewlens.operators import prepare, stats
    from reviewlens.sources import tables

    meta, reviews = tables.meta(spark, sf_dir), tables.reviews(spark, sf_dir)
    small_catalogue = sorted(map(tuple, prepare.prepare_catalogue(meta).collect()))
    small_features = sorted(map(tuple, stats.review_features(reviews, prepare.prepare_catalogue(meta)).collect()))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    large_catalogue = prepare.prepare_catalogue(meta)
    assert sorted(map(tuple, large_catalogue.collect())) == small_catalogue
    features = stats.review_features(reviews, large_catalogue)
    assert sorted(map(tuple, features.collect())) == small_features


def test_hot_products_get_salts_when_the_threshold_is_low(spark, sf_dir, monkeypatch):
    from reviewlens.operators.rankings import product_review_stats
    from reviewlens.sources import tables

    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    counts = product_review_stats(tables.reviews(spark, sf_dir)).select("asin", "reviews_count_product")
    hot = joins.hot_keys(counts, "asin", "reviews_count_product").collect()
    assert hot and all(r._salts >= 2 for r in hot)


def test_spread_only_touches_narrow_scans(spark, sf_dir):
    from reviewlens.operators.parallel import has_shuffle, spread
    from reviewlens.sources import tables

    scan = tables.reviews(spark, sf_dir).select("asin")
    assert not has_shuffle(scan)
    assert spread(scan, 64).rdd.getNumPartitions() == 64
    grouped = scan.groupBy("asin").count()
    assert has_shuffle(grouped) and spread(grouped, 64) is grouped
