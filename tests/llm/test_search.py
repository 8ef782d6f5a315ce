"""Lexical search and hard negatives against plain Python versions, on small rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import hard_negatives, lexical_search

DOCS = "doc_id long, text string, id string, item string, score string"


def split(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranked(docs, items, k):
    terms = {i: split(t) for i, t in docs}
    held = {i: Counter(ws) for i, ws in terms.items() if ws}
    n, total = len(held), sum(map(len, terms.values()))
    spread = Counter(w for c in held.values() for w in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in held.items():
            m = 25 + 75 * len(terms[i]) * n // total
            weight = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * spread[w] + 1)))
            score = sum(weight(w) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m)) for w in split(text) if c[w])
            scores += [(-score, i)] if score > 0 else []
        out |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("block_bytes", [16_000_000, 60])
def test_search_ranks_like_a_plain_scan(spark, block_bytes):
    rng = random.Random(2)
    words = "red Blue green ñu é7 x9 of the and to ΑΣ it's a-b".split()
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 9, 40]))) for _ in range(60)]
    docs = list(enumerate([*texts, *texts[:15], None, "", " - ", "the " * 30_000]))
    items = list(enumerate(["red red blue", "ñu, É7 x9!", "of the and to a", "nowhere", None, "", "it's a-b ΑΣ the the"]))
    table = spark.createDataFrame([(i, t, "a", "b", "c") for i, t in docs], DOCS).repartition(5)
    found = lexical_search.search(table, spark.createDataFrame([*items, items[0]], "item_id int, text string"), 4, block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items, 4))


def test_search_without_rows_or_ids(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    none = spark.createDataFrame([], DOCS)
    assert lexical_search.search(none, items).count() == lexical_search.search(none, items.limit(0)).count() == 0
    docs = spark.createDataFrame([(None, "a"), (7, "a"), (8, "c"), (9, "d e")], "doc_id long, text string")
    assert [r.doc_id for r in lexical_search.search(docs, items).orderBy("rank").collect()] == [7, None]
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def mined(rows, anchors):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in anchors & whole.keys():
        label, vector = whole[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in whole.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out |= {(a, i, r + 1, n, -p, -s) for r, (s, n, _) in enumerate(fit)}
    return out


@pytest.mark.parametrize("block", [2_048, 2])
def test_hard_negatives_equal_a_full_comparison(spark, block):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.2, (150, 13)).astype(np.float32) + 0.1
    rows = [(i, int(rng.integers(3)), [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(150 + i, label, v) for i, (_, label, v) in enumerate(rows[:20])]  # ties
    rows += [(170, None, rows[0][2]), (171, 1, None), (172, 1, [float("nan")] * 13), (173, 2, [None] * 13), (174, 0, [float("-inf")] * 13), (175, 1, [50.0] * 13)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, id string").repartition(4)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 25 == 0, block=block)
    assert set(map(tuple, found.collect())) == mined(rows, set(range(0, 176, 25)))
    assert found.count() == len(mined(rows, set(range(0, 176, 25))))
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 25 == 0).count() == 0


def test_subset_sums_give_inner_products():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-900, 900, (7, 19)), rng.integers(-1024, 1024, (11, 19))
    assert (hard_negatives.SubsetSums(a).scores(hard_negatives.bit_planes(b)) == b @ a.T).all()
