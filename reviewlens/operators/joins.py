"""Joins that stay safe when one key holds a large share of the rows.

Review tables are skewed: one product may hold a third of all reviews. A plain
shuffle join sends all of that product's rows to one task. ``skew_join`` gives
each hot key several salts: the big side spreads the key's rows over them by a
hash of row content, and the dimension side (one row per key) is repeated once
per salt. The hot-key list is bounded by construction (at most
``max_hot_keys`` entries), so it is safe to broadcast.

``lookup_join`` broadcasts a dimension only after checking its rows and bytes
and falls back to the salted shuffle join beyond these bounds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, MapType, StringType, StructField, StructType

# Largest dimension broadcast without a shuffle, in rows.
BROADCAST_ROWS = 200_000
# Largest dimension broadcast, in bytes of its values.
BROADCAST_BYTES = 100_000_000
# Rows of one key that one task should take at most in a salted join.
ROWS_PER_SALT = 2_000_000
# Largest number of keys given salts; keeps the hot-key list broadcastable.
MAX_HOT_KEYS = 10_000


def bounded_rows(df: DataFrame, max_rows: int) -> list | None:
    """All rows of ``df`` if there are at most ``max_rows``, else None."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def row_bytes(df: DataFrame) -> Column:
    """Bytes of a row's values: texts by length, nested values by that of their JSON form, and 8 for any other."""
    size = F.lit(0)
    for field in df.schema:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = F.to_json(F.struct(value))
        elif not isinstance(field.dataType, (StringType, BinaryType)):
            size += 8
            continue
        size += F.coalesce(F.octet_length(value), F.lit(0))
    return size.cast("long")


def is_small(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> bool:
    """True when ``df`` has at most so many rows (default :data:`BROADCAST_ROWS`) and bytes (:data:`BROADCAST_BYTES`).

    Only the first ``max_rows`` + 1 rows are measured.
    """
    max_rows = BROADCAST_ROWS if max_rows is None else max_rows
    max_bytes = BROADCAST_BYTES if max_bytes is None else max_bytes
    rows, size = df.select(row_bytes(df).alias("size")).limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum("size")).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def hot_keys(counts: DataFrame, key: str, count_col: str, rows_per_salt: int | None = None, max_hot_keys: int | None = None) -> DataFrame:
    """Keys with more than a task's share of rows, each with its number of salts.

    Keys above ``rows_per_salt`` rows qualify. If more than ``max_hot_keys``
    do, the threshold rises to total / ``max_hot_keys``, and no more than that
    many keys can exceed it. The list is collected under that bound and
    returned as a small local table, ready to broadcast.
    """
    rows_per_salt = ROWS_PER_SALT if rows_per_salt is None else rows_per_salt
    max_hot_keys = MAX_HOT_KEYS if max_hot_keys is None else max_hot_keys
    threshold = rows_per_salt
    above = counts.filter(F.col(count_col) > threshold).select(key, count_col)
    rows = above.limit(max_hot_keys + 1).collect()
    if len(rows) > max_hot_keys:
        total = counts.agg(F.sum(count_col)).first()[0] or 0
        threshold = max(rows_per_salt, math.ceil(total / max_hot_keys))
        rows = counts.filter(F.col(count_col) > threshold).select(key, count_col).collect()
    schema = StructType([counts.schema[key], StructField("_salts", IntegerType())])
    hot = [(r[0], math.ceil(r[1] / threshold)) for r in rows]
    return counts.sparkSession.createDataFrame(hot, schema)


def skew_join(
    big: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    counts: DataFrame | None = None,
    count_col: str = "count",
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Join ``big`` to ``dim`` (unique on ``key``), splitting hot keys over salts.

    ``counts`` holds rows of ``big`` per key; it is computed when not given.
    ``how`` is inner, left, left_semi or left_anti.
    """
    if counts is None:
        counts = big.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    hot = F.broadcast(hot_keys(counts, key, count_col, rows_per_salt))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = big.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col("_salts")).cast("int"))
    ).drop("_salts")
    salted_dim = dim.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    return salted_big.join(salted_dim, [key, "_salt"], how).drop("_salt")


def lookup_join(big: DataFrame, dim: DataFrame, key: str, how: str = "inner", max_rows: int | None = None, **skew_args) -> DataFrame:
    """Broadcast ``dim`` when its size is checked to be small, else a salted shuffle join."""
    if is_small(dim, max_rows):
        return big.join(F.broadcast(dim), key, how)
    return skew_join(big, dim, key, how, **skew_args)
