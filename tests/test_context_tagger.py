"""The trained tagger against each word's most frequent tag, on sentences neither has seen."""

from collections import Counter, defaultdict

from reviewlens import schemas
from reviewlens.operators import text_mining
from reviewlens.plans import tagging, text
from reviewlens.sources import tables


def test_tagger_halves_the_errors_of_the_most_frequent_tag(spark, sf_dir, tmp_path):
    rows = tagging.train_pos_tagger(spark, sf_dir, str(tmp_path)).collect()
    counts = defaultdict(lambda: [Counter() for _ in range(tagging.FOLDS)])
    for r in rows:
        counts[r["token"]][r["sentence_id"] % tagging.FOLDS][r["tag"]] += 1

    def usual(token, fold):
        others = sum((c for k, c in enumerate(counts[token]) if k != fold), Counter())
        return min(others, key=lambda t: (-others[t], t)) if others else "NN"

    wrong = sum(r["tag"] != r["predicted_tag"] for r in rows)
    baseline = sum(r["tag"] != usual(r["token"], r["sentence_id"] % tagging.FOLDS) for r in rows)
    assert wrong <= baseline / 2, (wrong, baseline, len(rows))
    accuracy = {r["words"]: r for r in spark.read.parquet(f"{tmp_path}/accuracy").collect()}
    assert accuracy["all"]["tokens"] == len(rows)
    assert abs(accuracy["all"]["accuracy"] - (1 - wrong / len(rows))) < 1e-12


def test_unusable_and_empty_sentences(spark, tmp_path):
    # Made-up sentences: one tag too few, a null token, no tokens, and one usable sentence that no other fold can teach.
    rows = [(0, ["a", "b"], ["DT"]), (1, ["a", None], ["DT", "NN"]), (2, [], []), (3, ["a"], ["DT"])]
    spark.createDataFrame(rows, schemas.TAGGED_SENTENCES).write.parquet(f"{tmp_path}/tagged_sentences.parquet")
    found = tagging.train_pos_tagger(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert [tuple(r) for r in found] == [(3, 1, "a", "DT", "NN")]
    assert sorted(r["sentence_id"] for r in spark.read.parquet(f"{tmp_path}/out/unusable").collect()) == [0, 1]


def test_tokens_of_products_and_reviews_are_tagged_in_place(spark, small_dir, tmp_path):
    tagging.train_pos_tagger(spark, small_dir, str(tmp_path))
    tagged = text.tag_tokens_model(spark, small_dir, f"{tmp_path}/taggers")
    assert "Exchange hashpartitioning(token" not in tagged._jdf.queryExecution().toString()
    stops = tables.stop_words(spark, small_dir)
    wanted = text_mining.review_tokens(tables.reviews(spark, small_dir), stops).selectExpr("sum(greatest(size(tokens), 0))").first()[0]
    counts = {r["source"]: r["count"] for r in tagged.groupBy("source").count().collect()}
    assert counts["review"] == wanted and counts["catalogue"] > 0
    assert tagged.select("tag").distinct().count() > 5 and tagged.where("tag is null").isEmpty()
