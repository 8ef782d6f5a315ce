"""Declared schemas of the input tables and published reports.

Inputs are never inferred: an all-digit ``asin`` must stay a string with its
leading zeros, ``salesRank`` must be a map (not a struct) and ``helpful`` a
list of longs.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Key of the sports category inside ``salesRank``; the entity stays encoded.
SPORTS_RANK_KEY = "Sports &amp; Outdoors"

REVIEWS = StructType(
    [
        StructField("reviewerID", StringType()),
        StructField("asin", StringType()),
        StructField("reviewerName", StringType()),
        StructField("helpful", ArrayType(LongType())),
        StructField("reviewText", StringType()),
        StructField("overall", DoubleType()),
        StructField("summary", StringType()),
        StructField("unixReviewTime", LongType()),
        StructField("reviewTime", StringType()),
    ]
)

META = StructType(
    [
        StructField("asin", StringType()),
        StructField("title", StringType()),
        StructField("description", StringType()),
        StructField("price", DoubleType()),
        StructField("imUrl", StringType()),
        StructField("related", MapType(StringType(), ArrayType(StringType()))),
        StructField("salesRank", MapType(StringType(), LongType())),
        StructField("categories", ArrayType(ArrayType(StringType()))),
        StructField("brand", StringType()),
    ]
)

CATALOGUE_LINES = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

LEXICON = StructType([StructField("word", StringType()), StructField("tag", StringType())])

STOP_WORDS = StructType([StructField("word", StringType())])

TAGGED_SENTENCES = StructType(
    [
        StructField("sentence_id", LongType()),
        StructField("tokens", ArrayType(StringType())),
        StructField("tags", ArrayType(StringType())),
    ]
)

TABLES = {
    "tagged_sentences": TAGGED_SENTENCES,
    "reviews": REVIEWS,
    "meta": META,
    "catalogue_lines": CATALOGUE_LINES,
    "lexicon": LEXICON,
    "stop_words": STOP_WORDS,
}

# A parsed catalogue delivery: the catalogue columns keyed by line, plus the
# raw text of lines that are not a valid record.
PARSED_CATALOGUE_LINES = StructType(
    [StructField("source_file", StringType()), StructField("line_no", LongType())]
    + list(META.fields)
    + [StructField("corrupt_record", StringType())]
)

# Columns of the long-format union of the ten ranking reports.
RANKING_REPORT = StructType(
    [
        StructField("report", StringType()),
        StructField("position", IntegerType()),
        StructField("item", StringType()),
        StructField("value_1", DoubleType()),
        StructField("value_2", DoubleType()),
    ]
)
