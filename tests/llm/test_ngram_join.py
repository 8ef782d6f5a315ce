"""The similarity join against a comparison of all pairs, on small texts made up for the tests."""

import random

import numpy as np
import pytest

from reviewlens.llm import ngram_join


def shingles(text, words):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())


def joined(texts, words, similarity=80):
    sets, top = [shingles(t, words) for t in texts], list(range(len(texts)))
    linked = [[j for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= similarity * len(a | b)] for a in sets]
    for _ in texts:
        top = [min([top[i], *(top[j] for j in linked[i])]) for i in range(len(texts))]
    return {i: (len(s), top[i]) for i, s in enumerate(sets)}


def family(rng, text, copies, most):
    """Copies of a text with up to so many words changed each."""
    out = []
    for _ in range(copies):
        words = text.split()
        for _ in range(rng.randrange(most + 1)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    prose = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    passage = prose(40)
    out = [x for n in (1, 2, 4, 5, 6, 9, 30, 120, 400) for x in family(rng, prose(n), 7, 1 + n // 20)]
    out += family(rng, prose(60), 70, 6) + [f"{passage} {prose(rng.randrange(1, 30))}" for _ in range(70)]
    rng.shuffle(out)
    return [*out, *out[:9], out[3].upper(), None, "", " \t", "É É", "x " * 30_000]


@pytest.mark.parametrize(("words", "rare"), [(5, 4_000), (5, 2), (2, 20)])
def test_join_finds_what_all_pairs_give(spark, texts, monkeypatch, words, rare):
    monkeypatch.setattr(ngram_join, "RARE", rare)
    docs = spark.createDataFrame([(i, t, "k", "c") for i, t in enumerate(texts)], "doc_id long, text string, id string, component string").repartition(5)
    rows = ngram_join.similar_documents(docs, words=words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == joined(texts, words) and len(rows) == len(texts)


@pytest.mark.parametrize(("words", "similarity", "block"), [(5, 80, 2_000_000), (5, 80, 500), (2, 50, 2_000_000)])
def test_all_links_between_different_texts_count(spark, texts, monkeypatch, words, similarity, block):
    monkeypatch.setattr(ngram_join, "RARE", 2)
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    texts = [*texts, *(f"{a} {b}" for a in ("and so", "and so on", "so on and so") for b in ("", "forth", "on"))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = ngram_join.similar_documents(docs, words=words, similarity=similarity).collect()
    sets = {frozenset(shingles(t, words)) for t in texts} - {frozenset()}
    degree = {a: sum(100 * len(a & b) >= similarity * len(a | b) for b in sets) - 1 for a in sets}
    assert {r.doc_id: r.n_links for r in rows} == {i: degree.get(frozenset(shingles(t, words)), 0) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == joined(texts, words, similarity)


def test_similar_sets_share_a_combination():
    rng = np.random.default_rng(3)
    for n in [*range(4, 40), 100, 300]:
        for _ in range(20):
            base = rng.integers(0, 2**63, 2 * n).view(np.uint64)
            shared = -(-8 * n // 10)
            left, right = base[:n], np.concatenate([base[:shared], base[n : n + rng.integers(0, n - shared + 1)]])
            if 10 * shared < 8 * (len(left) + len(right) - shared):
                right = right[:shared]
            keys = [dict(zip(*ngram_join._combined(np.sort(s), ngram_join._needed(len(s), 80), len(s)))) for s in (left, right)]
            common = keys[0].keys() & keys[1].keys()
            assert max(min(keys[0][k], keys[1][k]) for k in common) >= shared


def test_join_without_texts_or_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.similar_documents(none).count() == 0
    rows = ngram_join.similar_documents(spark.createDataFrame([(None, "a b"), (3, "a b"), (None, "c"), (None, None)], none.schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.n_shingles) for r in rows) == [(0, 0, 0), (0, 0, 1), (0, 3, 1), (3, 3, 1)]
    with pytest.raises(ValueError):
        ngram_join.similar_documents(none, similarity=20)
