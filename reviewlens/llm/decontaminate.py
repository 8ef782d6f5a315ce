"""Benchmark decontamination by winnowed fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.native import among, let, lower_ascii, row_key, stored, text_of

SPAN = 10  # words that a document and a benchmark item must share in a row
GRAM = 6  # words per fingerprint


def word_list(text: Column) -> Column:
    """Runs of ASCII digits, ASCII letters (lower-cased) and all characters beyond ASCII."""
    return F.array_remove(F.split(lower_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def grams(hashes: Column, span: int, k: int) -> Column:
    """Hash of the k words from each position on; the span's length is part of the hash. Empty below k words."""
    at = lambda i: F.xxhash64(F.lit(span), *(F.get(hashes, i + o) for o in range(k)))
    return F.when(F.size(hashes) >= k, F.transform(F.sequence(F.lit(0), F.size(hashes) - k), at)).otherwise(F.array())


def winnow(hashes: Column, span: int, k: int) -> Column:
    """The smallest gram of each window of ``span`` words: a shared span has the same smallest gram on both sides."""
    width = span - k + 1
    if width == 1:
        return F.array_distinct(grams(hashes, span, k))
    smallest = lambda g: F.transform(F.sequence(F.lit(0), F.size(g) - width), lambda i: F.least(*(F.get(g, i + o) for o in range(width))))
    return F.when(F.size(hashes) >= span, F.array_distinct(let(grams(hashes, span, k), smallest))).otherwise(F.array().cast("array<bigint>"))


def _hashed(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _around(words: Column, at: Column, span: int, k: int) -> Column:
    """The words that a span through the gram at this position can hold; null beyond the text's ends."""
    return F.transform(F.sequence(F.lit(k - span), F.lit(span - 1)), lambda o: F.get(words, at + o))


def _placed(texts: DataFrame, span: int, k: int) -> DataFrame:
    """Every gram with its position and the words around it."""
    rows = texts.select("id", "words", F.posexplode(let(_hashed(F.col("words")), lambda h: grams(h, span, k))).alias("at", "gram"))
    return rows.select("id", "at", "gram", _around(F.col("words"), F.col("at"), span, k).alias("near"))


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", span: int = SPAN, k: int = GRAM,
) -> DataFrame:
    """Word ranges of documents that repeat ``span`` words of a benchmark item in a row, or a whole shorter item.

    Returns ``id``, ``item`` (the item's id as text), ``first`` and ``last`` (word positions, both inclusive), one row
    per occurrence of a window. Fingerprints only name the documents to look at; ranges come from comparing words.
    Items below ``span`` words have one window each, found by grams of just their length.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("id"), word_list(text_of(item_text_col)).alias("words"))
    items = stored(items.where(F.size("words") > 0), "benchmark_words")
    short = [r.n for r in items.where(F.size("words") < span).select(F.size("words").alias("n")).distinct().collect()]
    schemes = [(span, min(k, span))] + [(n, n) for n in sorted(short)]

    prints = lambda words, at: F.flatten(F.array(*(winnow(words, s, g) for s, g in at)))
    wanted = None
    for s, g in schemes:
        own = items.where(F.size("words") >= span if s == span else F.size("words") == s)
        part = own.select(F.explode(let(_hashed(F.col("words")), lambda h, s=s, g=g: winnow(h, s, g))).alias("gram"))
        wanted = part if wanted is None else wanted.union(part)
    source = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    found = source.select("id", F.explode(let(_hashed(word_list(F.col("text"))), lambda h: prints(h, schemes))).alias("gram"))
    suspects = stored(found.join(wanted.distinct(), "gram", "left_semi").select("id").distinct(), "benchmark_suspects")
    texts = among(source, suspects).select("id", word_list(F.col("text")).alias("words"))

    hits = None
    for s, g in schemes:
        own = items.where(F.size("words") >= span if s == span else F.size("words") == s)
        marks = own.select("id", F.explode(let(_hashed(F.col("words")), lambda h, s=s, g=g: winnow(h, s, g))).alias("gram"))
        there = _placed(own, s, g).join(marks, ["id", "gram"], "left_semi").select(F.col("id").alias("item"), "gram", F.col("near").alias("theirs"))
        pairs = _placed(texts, s, g).join(there, "gram")
        same = F.zip_with("near", "theirs", lambda a, b: F.coalesce(a == b, F.lit(False)))
        whole = let(same, lambda x: F.filter(F.sequence(F.lit(0), F.lit(s - g)), lambda o: F.forall(F.slice(x, o + 1, s), lambda y: y)))
        part = pairs.select("id", "item", "at", F.explode(whole).alias("o"))
        part = part.select("id", "item", (F.col("at") + F.col("o") + (g - s)).alias("first")).withColumn("last", F.col("first") + (s - 1))
        hits = part if hits is None else hits.union(part)
    return hits.distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """How much of each document repeats benchmark items.

    Returns one row per document: the id column, ``n_words``, ``n_hit`` (words inside any repeated window),
    ``n_items`` (items found), ``items`` (their ids as sorted texts), ``items_sha256`` (of these, comma-joined) and
    ``contaminated``. A null or empty text has no words and no hits; an empty benchmark hits nothing. Repeated
    benchmark rows count once per item id. Rows that share an id share their hits; a row without an id has its own.
    Other columns are ignored.
    """
    docs = docs.select(row_key(F.col(id_col), text_of(text_col)).alias("key"), text_of(text_col).alias("text"))
    hits = stored(benchmark_hits(docs, benchmark, "key", "text", **options), "benchmark_hits")
    words = hits.select("id", F.explode(F.sequence("first", "last")).alias("word")).distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n_hit"))
    items = hits.groupBy("id").agg(F.sort_array(F.collect_set("item")).alias("items"))
    every = docs.select(F.col("key").alias("id"), F.size(word_list(F.col("text"))).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    joined = every.join(words.join(items, "id"), "id", "left").withColumn("items", F.coalesce("items", none))
    return joined.select(
        F.col("id.id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        "items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
