"""Product recommendations on a few ratings made up for the test."""

from reviewlens.operators import recommend


def test_tasks_grow_with_the_suggestions(spark, monkeypatch):
    monkeypatch.setattr(recommend, "CANDIDATES_PER_TASK", 10)
    ratings = spark.createDataFrame([(f"r{i}", "a", 5.0) for i in range(60)] + [("r0", "b", 1.0), ("r1", "c", 5.0)], "reviewerID string, asin string, overall double")
    meta = spark.createDataFrame([("a", {"also_bought": ["b", "c", "x"], "other": None}), ("b", None), ("c", {"other": ["b", "b", None]})], "asin string, related map<string,array<string>>")
    found = recommend.recommend(ratings, recommend.suggestions(meta, ratings))
    rows = {(r.reviewerID, r.position): (r.asin, r.score) for r in found.collect()}
    expected = {(f"r{i}", p): (a, 1) for i in range(2, 60) for p, a in ((1, "b"), (2, "c"))}
    assert rows == {**expected, ("r0", 1): ("c", 1), ("r1", 1): ("b", 2)}
    # 62 ratings, 60 of them with two suggestions and one with one
    assert "hashpartitioning(reviewerID" in (plan := found._jdf.queryExecution().toString()) and ", 19)" in plan
