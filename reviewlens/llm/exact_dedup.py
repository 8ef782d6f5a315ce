"""Exact deduplication by content hash, with the bytes compared inside every group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.native import among, stored, text_of


def without_space(text: Column) -> Column:
    """The text without ASCII white space; texts that agree in this form are equal."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def hash_128(digest: Column) -> Column:
    """The first 128 bits of a SHA-256 digest."""
    return F.substring(digest, 1, 16)


def _with_keepers(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each row with its group's size and the id that stays. The groups are summed before the shuffle, and the join
    back has one row per group on one side, so a huge group can be split over tasks."""
    best = F.min(F.struct((-F.col("n_points")).alias("shorter"), F.col("id").isNull().alias("no_id"), F.col("id")))
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
    return rows.join(groups, keys).select("id", F.col("best.id").alias("keep_id"), "group_size", "digest")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", key: Callable[[Column], Column] = hash_128
) -> DataFrame:
    """Group rows whose texts are equal but for white space, and name the one that stays.

    Rows are grouped by a 128-bit hash of the text without white space. Of a group, the row with the most code points
    in its original text stays, then the one with the smallest id. Groups of several rows have their smallest and
    largest text compared byte by byte; where these differ, the hash collided, and the group is split by text.

    Returns one row per input row: the id column, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (lowercase
    hex, of the text without white space). A null text counts as empty; all empty texts are one group. A null id sorts
    last. Rows that repeat both id and text are all marked kept if theirs is the id that stays. Other columns of the
    input are ignored. ``key`` makes the grouping hash from the SHA-256 digest.
    """
    source = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    digest = F.unhex(F.sha2(without_space(F.col("text")), 256))
    rows = stored(
        source.select("id", F.length("text").alias("n_points"), digest.alias("digest")).withColumn("key", key(F.col("digest"))),
        "exact_dedup_keys",
    )
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    texts = source.select("id", F.length("text").alias("n_points"), without_space(F.col("text")).alias("body"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("body", 256))).withColumn("key", key(F.col("digest")))
    collided = stored(
        among(texts, shared, "key")
        .groupBy("key")
        .agg(F.min("body").alias("first"), F.max("body").alias("last"))
        .where("first < last")
        .select("key"),
        "exact_dedup_collisions",
    )
    if collided.isEmpty():
        found = _with_keepers(rows, ["key"])
    else:
        found = _with_keepers(rows.join(collided, "key", "left_anti"), ["key"]).unionByName(
            _with_keepers(texts.join(collided, "key", "left_semi"), ["key", "body"])
        )
    return found.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
