"""Tokens, part-of-speech tags, keywords and n-grams of catalogue and review text.

Text is processed per row: tokens and n-grams never cross from one product or
review into another. Stop words are removed inside each row's token array
when the stop list is small (its size is checked); a larger list is applied
with an anti-join on exploded tokens. Tags come from a lexicon join (broadcast
when its size is checked, else a salted shuffle join), with ``NN`` for
unknown words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import helpful_pos, helpful_rate
from reviewlens.functions.text import (
    DEFAULT_TAG,
    EXTRA_STOP_WORDS,
    NOUN_ADJECTIVE_TAGS,
    clean_tokens,
    drop_words,
    join_text,
    ngrams,
)
from reviewlens.operators.joins import bounded_rows, is_small, lookup_join
from reviewlens.operators.parallel import spread
from reviewlens.operators.relational import filter_reviews

# Largest stop list applied inside token arrays; larger lists use a join.
MAX_INLINE_STOP_WORDS = 5_000


def stop_word_list(stop_words: DataFrame) -> list[str] | None:
    """The stop words plus the placeholder words, or None when the list is too large to inline."""
    rows = bounded_rows(stop_words.select("word"), MAX_INLINE_STOP_WORDS)
    if rows is None:
        return None
    return sorted({r["word"] for r in rows} | set(EXTRA_STOP_WORDS))


def with_tokens(df: DataFrame, text: str, stop_words: DataFrame, out: str = "tokens") -> DataFrame:
    """Add ``out``: cleaned tokens of column ``text`` with stop words removed (case-sensitive)."""
    words = stop_word_list(stop_words)
    if words is not None:
        return df.withColumn(out, drop_words(clean_tokens(F.col(text)), words))
    return _tokens_by_join(df, text, stop_words, out)


def _tokens_by_join(df: DataFrame, text: str, stop_words: DataFrame, out: str) -> DataFrame:
    """Stop-word removal for a large list: explode, anti-join, regroup per row.

    The other columns travel with the tokens, so rows are gathered back by
    their row number alone and never matched against a second evaluation.
    """
    spark = df.sparkSession
    extra = spark.createDataFrame([(w,) for w in EXTRA_STOP_WORDS], "word string")
    stops = stop_words.select("word").unionByName(extra).distinct().withColumnRenamed("word", "_token")
    cols = df.columns
    rows = df.withColumn("_row", F.monotonically_increasing_id())
    exploded = rows.select(*cols, "_row", F.posexplode_outer(clean_tokens(F.col(text))).alias("_pos", "_token"))
    stop_hit = lookup_join(exploded.select("_token").distinct(), stops, "_token", "left_semi").withColumn("_stop", F.lit(True))
    marked = exploded.join(F.broadcast(stop_hit) if is_small(stop_hit) else stop_hit, "_token", "left")
    item = F.when(F.col("_pos").isNotNull() & F.col("_stop").isNull(), F.struct("_pos", "_token"))
    regrouped = marked.groupBy("_row").agg(*[F.first(c).alias(c) for c in cols], F.sort_array(F.collect_list(item)).alias("_t"))
    return regrouped.select(*cols, F.transform("_t", lambda s: s["_token"]).alias(out))


def catalogue_texts(catalogue: DataFrame) -> DataFrame:
    """(asin, text): prepared title and description joined by a space."""
    return spread(catalogue).select("asin", join_text("title", "description").alias("text"))


def catalogue_tokens(catalogue: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(asin, tokens) per prepared catalogue product."""
    return with_tokens(catalogue_texts(catalogue), "text", stop_words).select("asin", "tokens")


def review_tokens(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(reviewerID, asin, unixReviewTime, tokens) per review row, from summary and body."""
    texts = spread(reviews).select("reviewerID", "asin", "unixReviewTime", join_text("summary", "reviewText").alias("text"))
    return with_tokens(texts, "text", stop_words).select("reviewerID", "asin", "unixReviewTime", "tokens")


def tag_tokens(tokens: DataFrame, lexicon: DataFrame, keys: list[str]) -> DataFrame:
    """One row per token: the ``keys``, 0-based ``position``, ``token`` and its ``tag``.

    A token's tag is its exact lexicon entry, else NN.
    """
    exploded = tokens.select(*keys, F.posexplode("tokens").alias("position", "token"))
    lookup = lexicon.select(F.col("word").alias("token"), "tag")
    tagged = lookup_join(exploded, lookup, "token", "left")
    return tagged.select(
        *keys, F.col("position").cast("int").alias("position"), "token", F.coalesce("tag", F.lit(DEFAULT_TAG)).alias("tag")
    )


def term_counts(tagged: DataFrame, tags: list[str], by: list[str] | None = None, weight: str | None = None) -> DataFrame:
    """Occurrences of each kept term (optionally per ``by`` keys, times a ``weight`` column)."""
    kept = tagged.filter(F.col("tag").isin(tags))
    amount = F.col(weight) if weight else F.lit(1)
    return kept.groupBy(*(by or []), F.col("token").alias("term")).agg(F.sum(amount).cast("bigint").alias("term_count"))


def top_terms(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest term counts, ties to the smaller term in code-point order."""
    return counts.orderBy(F.desc("term_count"), F.asc("term")).limit(k)


def term_weights(noun_counts: DataFrame, stop_words: DataFrame, k: int = 200) -> DataFrame:
    """Word-cloud weights: lower-cased terms merged, stop words dropped ignoring case,
    the ``k`` largest counts divided by the largest."""
    stops = stop_words.select(F.lower("word").alias("term")).unionByName(
        stop_words.sparkSession.createDataFrame([(w.lower(),) for w in EXTRA_STOP_WORDS], "term string")
    ).distinct()
    merged = noun_counts.groupBy(F.lower("term").alias("term")).agg(F.sum("term_count").alias("term_count"))
    kept = lookup_join(merged, stops, "term", "left_anti")
    top = kept.orderBy(F.desc("term_count"), F.asc("term")).limit(k)
    largest = top.agg(F.max("term_count")).first()[0]
    return top.withColumn("weight", F.col("term_count") / F.lit(largest)).orderBy(F.desc("term_count"), F.asc("term"))


def ngram_rows(tokens: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """One row per run of ``n`` consecutive tokens of one row: keys, 0-based position, ngram."""
    return tokens.select(*keys, F.posexplode(ngrams(F.col("tokens"), n)).alias("position", "ngram")).withColumn(
        "position", F.col("position").cast("int")
    )


def complaints(reviews: DataFrame, known_asins: DataFrame, asin: str | None = None) -> DataFrame:
    """Helpful negative reviews (overall < 3, helpful votes > 0) of catalogue products.

    ``known_asins`` holds one row per catalogue asin; the semi-join splits hot
    products over salts when the catalogue is too large to broadcast.
    """
    rows = filter_reviews(reviews, asin=asin, min_helpful=1, rating_below=3)
    if asin is not None:
        known_asins = known_asins.filter(F.col("asin") == asin)
    return lookup_join(rows, known_asins.select("asin"), "asin", "left_semi")


def ngram_counts(tokens: DataFrame, by: list[str] | None = None, n: int = 5) -> DataFrame:
    """Occurrences of each distinct n-gram (optionally per ``by`` keys)."""
    grams = tokens.select(*(by or []), F.explode(ngrams(F.col("tokens"), n)).alias("ngram"))
    return grams.groupBy(*(by or []), "ngram").agg(F.count(F.lit(1)).alias("ngram_count"))


def top_terms_per(counts: DataFrame, key: str, k: int = 100) -> DataFrame:
    """Per ``key``, its ``k`` largest term counts, ties to the smaller term.

    The window is partitioned by ``key``; one product's distinct terms are
    bounded by the length of its own text.
    """
    w = Window.partitionBy(key).orderBy(F.desc("term_count"), F.asc("term"))
    return counts.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


# Hash buckets that n-grams are counted in first, and how many of the fullest are then counted by n-gram.
NGRAM_BUCKETS = 1 << 22
FULL_BUCKETS = 10_000


def top_ngrams(tokens: DataFrame, n: int = 5, k: int = 100, buckets: int = NGRAM_BUCKETS, full: int = FULL_BUCKETS) -> DataFrame:
    """The ``k`` most common n-grams, ties to the smaller n-gram token by token, without shuffling every n-gram.

    A first pass counts n-grams per hash bucket. No n-gram is more common than its bucket is full, so the fullest bucket
    left out bounds what is missed. The second pass counts the n-grams of the ``full`` fullest buckets. If the last of
    the top ``k`` isn't above the bound, all n-grams are counted. The result always equals a full count. ``tokens`` is
    read up to three times and should be stored.
    """
    grams = tokens.select(F.explode(ngrams(F.col("tokens"), n)).alias("ngram"))
    bucket = F.pmod(F.xxhash64("ngram"), F.lit(buckets)).alias("bucket")
    fill = grams.select(bucket).groupBy("bucket").agg(F.count(F.lit(1)).alias("fill"))
    fullest = fill.orderBy(F.desc("fill"), "bucket").limit(full + 1).collect()
    bound = fullest[full].fill if len(fullest) > full else 0
    kept = tokens.sparkSession.createDataFrame([(row.bucket,) for row in fullest[:full]], "bucket long")
    likely = grams.select("ngram", bucket).join(F.broadcast(kept), "bucket", "left_semi")
    counts = likely.groupBy("ngram").agg(F.count(F.lit(1)).alias("ngram_count"))
    order = [F.desc("ngram_count"), F.asc("ngram")]
    top = counts.orderBy(*order).limit(k).collect()
    if bound and (len(top) < k or top[-1].ngram_count <= bound):
        return ngram_counts(tokens, n=n).orderBy(*order).limit(k)
    return tokens.sparkSession.createDataFrame(top, counts.schema).orderBy(*order)


# Upper bounds of review length bands, in cleaned tokens; the last band is open-ended.
LENGTH_BAND_BOUNDS = [10, 25, 50, 100, 250]


def length_band(n: Column) -> Column:
    """Band label of a token count: '<10', '10-25', ..., '250+'."""
    label = F.lit(f"{LENGTH_BAND_BOUNDS[-1]}+")
    lows = [0] + LENGTH_BAND_BOUNDS[:-1]
    for low, high in reversed(list(zip(lows, LENGTH_BAND_BOUNDS))):
        label = F.when(n < high, F.lit(f"<{high}" if low == 0 else f"{low}-{high}")).otherwise(label)
    return label


def review_length_effect(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per length band of cleaned review text: reviews, mean rating, mean helpful rate, share voted helpful."""
    texts = spread(reviews).select("overall", "helpful", join_text("summary", "reviewText").alias("text"))
    tokens = with_tokens(texts, "text", stop_words)
    return tokens.groupBy(length_band(F.size("tokens")).alias("length_band")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("overall").alias("overall_mean"),
        F.avg(helpful_rate("helpful")).alias("helpful_rate_mean"),
        (F.count_if(helpful_pos("helpful") > 0) / F.count(F.lit(1))).alias("voted_share"),
    )


def issue_terms(reviews: DataFrame, products: DataFrame, stop_words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Nouns and adjectives of each product's bad reviews, with how many bad and good reviews hold them.

    ``products`` has one row per product to look at: ``asin``, ``good_reviews`` and ``bad_reviews`` (both above 0).
    ``share_difference`` is the term's share of the bad reviews less that of the good ones. Reviews are counted per
    product and word first; tags are looked up for these counts, not for every token.
    """
    rated = reviews.where("overall <> 3").select("asin", "overall", join_text("summary", "reviewText").alias("text"))
    rows = lookup_join(spread(rated), products.select("asin"), "asin", "left_semi")
    words = with_tokens(rows, "text", stop_words).select("asin", (F.col("overall") < 3).alias("bad"), F.explode(F.array_distinct("tokens")).alias("token"))
    counts = words.groupBy("asin", "token").agg(F.count_if("bad").alias("bad_n"), F.count_if(~F.col("bad")).alias("good_n")).where("bad_n > 0")
    tagged = lookup_join(counts, lexicon.select(F.col("word").alias("token"), "tag"), "token", "left")
    terms = tagged.where(F.coalesce("tag", F.lit(DEFAULT_TAG)).isin(NOUN_ADJECTIVE_TAGS))
    return lookup_join(terms, products, "asin").select(
        "asin",
        F.col("token").alias("term"),
        F.col("bad_n").alias("bad_reviews"),
        F.col("good_n").alias("good_reviews"),
        (F.col("bad_n") / F.col("bad_reviews") - F.col("good_n") / F.col("good_reviews")).alias("share_difference"),
    )
