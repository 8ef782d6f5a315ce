"""Text-mining jobs over catalogue titles and descriptions and review texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import NOUN_ADJECTIVE_TAGS, NOUN_TAGS
from reviewlens.operators import context_tagger, prepare, segments, text_mining
from reviewlens.session import job_dir
from reviewlens.operators.rankings import most_reviewed_products, product_review_stats, rating_polarity
from reviewlens.operators.relational import products_in
from reviewlens.plans import segments as segment_jobs
from reviewlens.plans import tagging
from reviewlens.plans.preparation import PREPARED_CATALOGUE_SQL
from reviewlens.plans.segments import POPULAR_FEATURES_SQL
from reviewlens.sources import stored, tables


def _catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.prepare_catalogue(tables.meta(spark, data_dir))


def _tagged_catalogue(spark: SparkSession, data_dir: str, catalogue: DataFrame | None = None) -> DataFrame:
    catalogue = catalogue if catalogue is not None else _catalogue(spark, data_dir)
    tokens = text_mining.catalogue_tokens(catalogue, tables.stop_words(spark, data_dir))
    return text_mining.tag_tokens(tokens, tables.lexicon(spark, data_dir), ["asin"])


def most_reviewed_asin(reviews: DataFrame) -> str | None:
    """The asin with the most review rows, ties to the smaller asin."""
    top = most_reviewed_products(reviews, 1).first()
    return top["asin"] if top else None


def catalogue_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tokens of each product's title and description, stop words removed."""
    return text_mining.catalogue_tokens(_catalogue(spark, data_dir), tables.stop_words(spark, data_dir))


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tokens of each review's summary and body, stop words removed."""
    return text_mining.review_tokens(tables.reviews(spark, data_dir), tables.stop_words(spark, data_dir))


def tagged_catalogue_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned catalogue token with its lexicon tag (NN when unknown)."""
    return _tagged_catalogue(spark, data_dir)


def catalogue_top_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent nouns across all catalogue titles and descriptions."""
    counts = text_mining.term_counts(_tagged_catalogue(spark, data_dir), NOUN_TAGS)
    return text_mining.top_terms(counts)


def term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-cloud weights of catalogue nouns, case variants merged."""
    counts = text_mining.term_counts(_tagged_catalogue(spark, data_dir), NOUN_TAGS)
    return text_mining.term_weights(counts, tables.stop_words(spark, data_dir))


def keywords_of(spark: SparkSession, data_dir: str, members: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """The 100 most frequent nouns in the titles and descriptions of the products in ``members``."""
    catalogue = catalogue if catalogue is not None else _catalogue(spark, data_dir)
    chosen = products_in(catalogue, members)
    counts = text_mining.term_counts(_tagged_catalogue(spark, data_dir, chosen), NOUN_TAGS)
    return text_mining.top_terms(counts)


def popular_product_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent nouns of the popular products that have good and bad reviews."""
    reviews, catalogue = tables.reviews(spark, data_dir), _catalogue(spark, data_dir)
    return keywords_of(spark, data_dir, segments.product_features(reviews, catalogue), catalogue)


def cluster_keywords(spark: SparkSession, data_dir: str, segment: int = segment_jobs.DEFAULT_SEGMENT) -> DataFrame:
    """The 100 most frequent nouns of the products in one segment of the product segmentation."""
    return keywords_of(spark, data_dir, segment_jobs.cluster_members(spark, data_dir, segment))


def product_feature_terms(spark: SparkSession, data_dir: str, asin: str | None = None) -> DataFrame:
    """Top nouns and adjectives of one product's text, counted once per review of it.

    ``asin`` defaults to the most-reviewed product.
    """
    reviews = tables.reviews(spark, data_dir)
    asin = asin if asin is not None else most_reviewed_asin(reviews)
    one = _catalogue(spark, data_dir).filter(F.col("asin") == F.lit(asin))
    counts = product_review_stats(reviews.filter(F.col("asin") == F.lit(asin))).select("asin", "reviews_count_product")
    tagged = _tagged_catalogue(spark, data_dir, one).join(counts, "asin")
    weighted = text_mining.term_counts(tagged, NOUN_ADJECTIVE_TAGS, weight="reviews_count_product")
    return text_mining.top_terms(weighted)


def product_feature_terms_by_product(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Per reviewed catalogue product, its top nouns and adjectives weighted by its review count."""
    reviews = tables.reviews(spark, data_dir)
    counts = product_review_stats(reviews).select("asin", "reviews_count_product")
    catalogue = _catalogue(spark, data_dir).join(counts.select("asin"), "asin", "left_semi")
    tagged = _tagged_catalogue(spark, data_dir, catalogue).join(counts, "asin")
    weighted = text_mining.term_counts(tagged, NOUN_ADJECTIVE_TAGS, by=["asin"], weight="reviews_count_product")
    return text_mining.top_terms_per(weighted, "asin", k)


def review_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five-word sequence of each cleaned review, with its start position."""
    tokens = text_mining.review_tokens(tables.reviews(spark, data_dir), tables.stop_words(spark, data_dir))
    return text_mining.ngram_rows(tokens, ["reviewerID", "asin", "unixReviewTime"])


def _complaint_tokens(spark: SparkSession, data_dir: str, asin: str | None) -> DataFrame:
    reviews = tables.reviews(spark, data_dir)
    known = tables.meta(spark, data_dir).select("asin").distinct()
    rows = text_mining.complaints(reviews, known, asin)
    return text_mining.review_tokens(rows, tables.stop_words(spark, data_dir))


def complaint_phrases(spark: SparkSession, data_dir: str, asin: str | None = None) -> DataFrame:
    """Five-word phrases in helpful negative reviews of one product (default: most reviewed)."""
    asin = asin if asin is not None else most_reviewed_asin(tables.reviews(spark, data_dir))
    return text_mining.ngram_counts(_complaint_tokens(spark, data_dir, asin))


def complaint_phrases_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-word complaint phrases with counts, per catalogue product."""
    return text_mining.ngram_counts(_complaint_tokens(spark, data_dir, None), by=["asin"])


def top_complaint_ngrams(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The 100 most common five-word phrases across helpful negative reviews of all products."""
    tokens = _complaint_tokens(spark, data_dir, None).select("tokens")
    return text_mining.top_ngrams(stored.write_parquet(tokens, job_dir(spark, "complaint_tokens", data_dir)), k=k)


def product_issue_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nouns and adjectives that set each catalogue product's bad reviews apart from its good ones."""
    reviews = tables.reviews(spark, data_dir)
    both = rating_polarity(reviews).where("good_reviews > 0 and bad_reviews > 0")
    products = both.join(tables.meta(spark, data_dir).select("asin").distinct(), "asin", "left_semi")
    products = stored.write_parquet(products, job_dir(spark, "products_with_both_ratings", data_dir))
    return text_mining.issue_terms(reviews, products, tables.stop_words(spark, data_dir), tables.lexicon(spark, data_dir))


# Oracle SQL (DuckDB dialect). RE2's \s is ASCII only, so Unicode white
# space is spelled out: the same characters Java's (?U)\s matches, plus U+001C-U+001F.
UNICODE_WHITESPACE_SQL = r"[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

# The stop list: the stop-word table and the placeholder words.
STOP_LIST_SQL = """
stops AS (SELECT list(word) || ['No', 'Brand', 'Description'] AS words FROM stop_words)"""


def _clean_tokens_sql(text: str) -> str:
    """Tokens of a text expression: markup, punctuation and stop words removed."""
    stripped = rf"regexp_replace(regexp_replace({text}, '<[^<]+?>', '', 'g'), '[!-/:-@\[-`{{-~]', '', 'g')"
    split = f"list_filter(regexp_split_to_array({stripped}, '{UNICODE_WHITESPACE_SQL}'), lambda x: x <> '')"
    return f"list_filter({split}, lambda x: NOT list_contains(stops.words, x))"


CATALOGUE_TOKENS_FRAGMENT_SQL = PREPARED_CATALOGUE_SQL + "," + STOP_LIST_SQL + f""",
catalogue_tokens AS (
  SELECT asin, {_clean_tokens_sql("title || ' ' || description")} AS tokens FROM catalogue, stops
),
tagged AS (
  SELECT t.asin, t.position, t.token, coalesce(l.tag, 'NN') AS tag
  FROM (SELECT asin, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS position, unnest(tokens) AS token
        FROM catalogue_tokens) t
  LEFT JOIN lexicon l ON l.word = t.token
)"""

CATALOGUE_TOKENS_SQL = "WITH" + CATALOGUE_TOKENS_FRAGMENT_SQL + """
SELECT asin, tokens FROM catalogue_tokens
"""

TAGGED_CATALOGUE_TOKENS_SQL = "WITH" + CATALOGUE_TOKENS_FRAGMENT_SQL + """
SELECT asin, position, token, tag FROM tagged
"""

CATALOGUE_TOP_NOUNS_SQL = "WITH" + CATALOGUE_TOKENS_FRAGMENT_SQL + """
SELECT token AS term, count(*) AS term_count FROM tagged WHERE tag IN ('NN', 'NNS', 'NNP', 'NNPS')
GROUP BY token ORDER BY term_count DESC, term LIMIT 100
"""

TERM_WEIGHTS_SQL = "WITH" + CATALOGUE_TOKENS_FRAGMENT_SQL + """,
merged AS (
  SELECT lower(token) AS term, count(*) AS term_count FROM tagged WHERE tag IN ('NN', 'NNS', 'NNP', 'NNPS')
  GROUP BY lower(token)
),
kept AS (
  SELECT * FROM merged
  WHERE term NOT IN (SELECT lower(word) FROM stop_words) AND term NOT IN ('no', 'brand', 'description')
  ORDER BY term_count DESC, term LIMIT 200
)
SELECT term, term_count, term_count / (SELECT max(term_count) FROM kept) AS weight FROM kept
ORDER BY term_count DESC, term
"""

REVIEW_TOKENS_FRAGMENT_SQL = STOP_LIST_SQL + f""",
review_tokens AS (
  SELECT reviewerID, asin, unixReviewTime, overall, helpful,
         {_clean_tokens_sql("coalesce(summary, '') || ' ' || coalesce(reviewText, '')")} AS tokens
  FROM reviews, stops
)"""

REVIEW_TOKENS_SQL = "WITH" + REVIEW_TOKENS_FRAGMENT_SQL + """
SELECT reviewerID, asin, unixReviewTime, tokens FROM review_tokens
"""

PRODUCT_ISSUE_TERMS_SQL = "WITH" + REVIEW_TOKENS_FRAGMENT_SQL + """,
products AS (
  SELECT asin, count(*) FILTER (overall > 3) AS good, count(*) FILTER (overall < 3) AS bad
  FROM reviews WHERE asin IN (SELECT asin FROM meta) GROUP BY asin HAVING good > 0 AND bad > 0
),
words AS (SELECT asin, overall, unnest(list_distinct(tokens)) AS term FROM review_tokens),
counts AS (
  SELECT asin, term, count(*) FILTER (overall < 3) AS bad_reviews, count(*) FILTER (overall > 3) AS good_reviews
  FROM words GROUP BY asin, term
)
SELECT c.asin, c.term, c.bad_reviews, c.good_reviews, c.bad_reviews / p.bad - c.good_reviews / p.good AS share_difference
FROM counts c JOIN products p USING (asin) LEFT JOIN lexicon l ON l.word = c.term
WHERE c.bad_reviews > 0 AND coalesce(l.tag, 'NN') IN ('NN', 'NNS', 'JJ', 'JJS', 'JJR')
"""

REVIEW_NGRAMS_SQL = "WITH" + REVIEW_TOKENS_FRAGMENT_SQL + """
SELECT reviewerID, asin, unixReviewTime, CAST(i AS INTEGER) AS position, tokens[i + 1:i + 5] AS ngram
FROM (SELECT *, unnest(range(0, len(tokens) - 4)) AS i FROM review_tokens)
"""

COMPLAINT_NGRAMS_FRAGMENT_SQL = REVIEW_TOKENS_FRAGMENT_SQL + """,
complaint_ngrams AS (
  SELECT asin, tokens[i + 1:i + 5] AS ngram
  FROM (SELECT *, unnest(range(0, len(tokens) - 4)) AS i FROM review_tokens
        WHERE overall < 3 AND coalesce(helpful[1], 0) > 0 AND asin IN (SELECT asin FROM meta))
)"""

COMPLAINT_PHRASES_BY_PRODUCT_SQL = "WITH" + COMPLAINT_NGRAMS_FRAGMENT_SQL + """
SELECT asin, ngram, count(*) AS ngram_count FROM complaint_ngrams GROUP BY asin, ngram
"""

COMPLAINT_PHRASES_SQL = "WITH" + COMPLAINT_NGRAMS_FRAGMENT_SQL + """,
top AS (SELECT asin FROM reviews GROUP BY asin ORDER BY count(*) DESC, asin LIMIT 1)
SELECT ngram, count(*) AS ngram_count FROM complaint_ngrams WHERE asin IN (SELECT asin FROM top) GROUP BY ngram
"""

TOP_COMPLAINT_NGRAMS_SQL = "WITH" + COMPLAINT_NGRAMS_FRAGMENT_SQL + """
SELECT ngram, count(*) AS ngram_count FROM complaint_ngrams GROUP BY ngram ORDER BY ngram_count DESC, ngram LIMIT 100
"""

# Top nouns and adjectives per reviewed product, each occurrence counted once per review.
FEATURE_TERMS_FRAGMENT_SQL = CATALOGUE_TOKENS_FRAGMENT_SQL + """,
review_counts AS (SELECT asin, count(*) AS n FROM reviews GROUP BY asin),
feature_terms AS (
  SELECT t.asin, t.token AS term, CAST(count(*) * any_value(r.n) AS BIGINT) AS term_count
  FROM tagged t JOIN review_counts r USING (asin) WHERE t.tag IN ('NN', 'NNS', 'JJ', 'JJS', 'JJR')
  GROUP BY t.asin, t.token
)"""

PRODUCT_FEATURE_TERMS_BY_PRODUCT_SQL = "WITH" + FEATURE_TERMS_FRAGMENT_SQL + """
SELECT asin, term, term_count FROM (
  SELECT *, row_number() OVER (PARTITION BY asin ORDER BY term_count DESC, term) AS rn FROM feature_terms
) WHERE rn <= 100
"""

PRODUCT_FEATURE_TERMS_SQL = "WITH" + FEATURE_TERMS_FRAGMENT_SQL + """,
top AS (SELECT asin FROM reviews GROUP BY asin ORDER BY count(*) DESC, asin LIMIT 1)
SELECT term, term_count FROM feature_terms WHERE asin IN (SELECT asin FROM top)
ORDER BY term_count DESC, term LIMIT 100
"""

POPULAR_PRODUCT_KEYWORDS_SQL = "WITH" + CATALOGUE_TOKENS_FRAGMENT_SQL + "," + POPULAR_FEATURES_SQL + """
SELECT token AS term, count(*) AS term_count FROM tagged
WHERE tag IN ('NN', 'NNS', 'NNP', 'NNPS') AND asin IN (SELECT asin FROM features)
GROUP BY token ORDER BY term_count DESC, term LIMIT 100
"""


def review_length_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helpfulness and rating of reviews by length band of their cleaned text."""
    return text_mining.review_length_effect(tables.reviews(spark, data_dir), tables.stop_words(spark, data_dir))


def tag_tokens_model(spark: SparkSession, data_dir: str, taggers: str | None = None) -> DataFrame:
    """Part-of-speech tags from a tagger that reads words in context, trained on tagged sentences.

    One row per cleaned token of every catalogue product (source 'catalogue') and every review row (source 'review'),
    with its 0-based position. ``taggers`` is the folder of that name that ``train_pos_tagger`` has stored; without it,
    a tagger is trained first. Token lists are tagged whole where they are read, so no token is shuffled.
    """
    stops = tables.stop_words(spark, data_dir)
    catalogue = text_mining.catalogue_tokens(_catalogue(spark, data_dir), stops)
    reviews = text_mining.review_tokens(tables.reviews(spark, data_dir), stops)
    none = {"reviewerID": F.lit(None).cast("string"), "unixReviewTime": F.lit(None).cast("bigint")}
    parts = [catalogue.select("asin", "tokens").withColumns(none).withColumn("source", F.lit("catalogue")), reviews.withColumn("source", F.lit("review"))]
    keys = ["source", "asin", "reviewerID", "unixReviewTime"]
    # Rows without tokens give no output. A filter on their number would make Spark clean every text twice.
    rows = parts[0].select(*keys, "tokens").union(parts[1].select(*keys, "tokens")).withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>")))
    model = spark.read.parquet(taggers) if taggers else tagging.whole_tagger(spark, data_dir)
    tagged = context_tagger.tag_sentences(rows.withColumn("fold", F.lit(-1)), model.where("fold = -1"))
    found = tagged.select(*keys, F.posexplode(F.arrays_zip("tokens", "predicted")).alias("position", "t"))
    return found.select(*keys, "position", F.col("t.tokens").alias("token"), F.col("t.predicted").alias("tag"))

REVIEW_LENGTH_EFFECT_SQL = "WITH" + REVIEW_TOKENS_FRAGMENT_SQL + """
SELECT CASE WHEN len(tokens) < 10 THEN '<10' WHEN len(tokens) < 25 THEN '10-25' WHEN len(tokens) < 50 THEN '25-50'
            WHEN len(tokens) < 100 THEN '50-100' WHEN len(tokens) < 250 THEN '100-250' ELSE '250+' END AS length_band,
       count(*) AS review_count, avg(overall) AS overall_mean,
       avg(CASE WHEN coalesce(helpful[2], 0) <> 0 THEN 100 * coalesce(helpful[1], 0) / helpful[2] ELSE 0.0 END) AS helpful_rate_mean,
       count(*) FILTER (WHERE coalesce(helpful[1], 0) > 0) / count(*) AS voted_share
FROM review_tokens GROUP BY ALL
"""
