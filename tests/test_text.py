"""Text cleaning, stop words, tags and n-grams on small made-up strings."""

import random

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.text import clean_tokens, drop_words, ngrams
from reviewlens.operators import text_mining

STOPS = ["the", "and", "a"]


def tokens_of(spark, text, words=STOPS):
    df = spark.createDataFrame([(text,)], "text string")
    stops = spark.createDataFrame([(w,) for w in words], "word string")
    return text_mining.with_tokens(df, "text", stops).first().tokens


def test_cleaning_keeps_case_and_glues_markup(spark):
    assert tokens_of(spark, "<b>Sharp</b> blade, steel &amp; wood") == ["Sharp", "blade", "steel", "amp", "wood"]
    assert tokens_of(spark, "The knife and the x<br>y don't") == ["The", "knife", "xy", "dont"]
    assert tokens_of(spark, "No Title No Description") == ["Title"]


def test_unicode_white_space_and_repeats(spark):
    text = " a tent\ttent\n　tent  café 😀 "
    assert tokens_of(spark, text) == ["tent", "tent", "tent", "café", "😀"]


def test_large_stop_list_takes_the_join_path(spark, monkeypatch):
    monkeypatch.setattr(text_mining, "MAX_INLINE_STOP_WORDS", 1)
    assert tokens_of(spark, "The knife and the x<br>y don't") == ["The", "knife", "xy", "dont"]
    assert tokens_of(spark, "the and") == []


def test_ngrams_need_enough_tokens(spark):
    df = spark.createDataFrame([(["a", "b", "c", "d"],), (["a", "b", "c", "d", "e", "f"],)], "t array<string>")
    got = [r.g for r in df.select(ngrams(F.col("t"), 5).alias("g")).collect()]
    assert got == [[], [["a", "b", "c", "d", "e"], ["b", "c", "d", "e", "f"]]]


def test_tags_default_to_noun(spark):
    tokens = spark.createDataFrame([("p", ["blade", "Blade", "sharp"])], "asin string, tokens array<string>")
    lexicon = spark.createDataFrame([("blade", "NN"), ("sharp", "JJ")], "word string, tag string")
    got = [(r.position, r.token, r.tag) for r in text_mining.tag_tokens(tokens, lexicon, ["asin"]).orderBy("position").collect()]
    assert got == [(0, "blade", "NN"), (1, "Blade", "NN"), (2, "sharp", "JJ")]


def test_drop_words_keeps_other_repeats(spark):
    df = spark.createDataFrame([(["x", "the", "x", "The"],)], "t array<string>")
    assert df.select(drop_words(F.col("t"), ["the"]).alias("t")).first().t == ["x", "x", "The"]


def test_clean_tokens_on_empty_text(spark):
    df = spark.createDataFrame([("",), ("   ",)], "t string")
    assert [r.t for r in df.select(clean_tokens(F.col("t")).alias("t")).collect()] == [[], []]


@pytest.mark.parametrize(("buckets", "full"), [(1 << 22, 10_000), (1 << 22, 8), (64, 16), (4, 1), (1, 1)])
@pytest.mark.parametrize("k", [1, 5, 1000])
def test_top_ngrams_equal_a_full_count(spark, buckets, full, k):
    rng = random.Random(buckets + full)
    rows = [([rng.choice("aaaabbcdef") for _ in range(rng.randrange(9))],) for _ in range(300)]
    tokens = spark.createDataFrame([*rows, (None,)], "tokens array<string>")
    counts = {}
    for (row,) in rows:
        for i in range(len(row) - 1):
            counts[tuple(row[i : i + 2])] = counts.get(tuple(row[i : i + 2]), 0) + 1
    expected = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:k]
    found = text_mining.top_ngrams(tokens, n=2, k=k, buckets=buckets, full=full).collect()
    assert [(tuple(r.ngram), r.ngram_count) for r in found] == expected


def test_top_ngrams_of_no_text(spark):
    assert text_mining.top_ngrams(spark.createDataFrame([], "tokens array<string>")).collect() == []
