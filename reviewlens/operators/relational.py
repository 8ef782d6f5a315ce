"""Generic projections, filters, joins and grouped measures used across the analyses."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import NO_BRAND, helpful_pos, missing_number


def project(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None, rename: dict[str, str] | None = None) -> DataFrame:
    """Select ``keep`` (all when None), drop ``drop``, then rename columns."""
    out = df.select(*keep) if keep is not None else df
    if drop:
        out = out.drop(*drop)
    return out.withColumnsRenamed(rename) if rename else out


def drop_incomplete(df: DataFrame, cols: list[str], non_empty: list[str] | None = None) -> DataFrame:
    """Drop rows where any of ``cols`` is null (or NaN for doubles) or any of ``non_empty`` is ''."""
    types = dict(df.dtypes)
    conds = [~missing_number(c) if types[c] in ("double", "float") else F.col(c).isNotNull() for c in cols]
    conds += [F.col(c).isNotNull() & (F.col(c) != "") for c in non_empty or []]
    return df.filter(reduce(lambda a, b: a & b, conds)) if conds else df


def filter_reviews(
    df: DataFrame,
    asin: str | None = None,
    min_helpful: int | None = None,
    rating_above: float | None = None,
    rating_below: float | None = None,
    known_brand: bool = False,
) -> DataFrame:
    """Reviews matching every given predicate: one product, more than ``min_helpful - 1`` helpful
    votes, rating above or below a value, brand not the placeholder."""
    conds: list[Column] = []
    if asin is not None:
        conds.append(F.col("asin") == F.lit(asin))
    if min_helpful is not None:
        pos = F.col("helpful_pos") if "helpful_pos" in df.columns else helpful_pos("helpful")
        conds.append(pos >= min_helpful)
    if rating_above is not None:
        conds.append(F.col("overall") > rating_above)
    if rating_below is not None:
        conds.append(F.col("overall") < rating_below)
    if known_brand:
        conds.append(F.col("brand") != F.lit(NO_BRAND))
    return df.filter(reduce(lambda a, b: a & b, conds)) if conds else df


def combine_metrics(left: DataFrame, right: DataFrame, key: str | list[str]) -> DataFrame:
    """Join two aggregates on their key; a key missing on either side drops out."""
    return left.join(right, key, "inner")


def count_by(df: DataFrame, key: str | list[str], name: str = "count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def mean_by(df: DataFrame, keys: list[str], col: str, name: str | None = None) -> DataFrame:
    """Mean of ``col`` per key; with no keys, the global mean (one row)."""
    return df.groupBy(*keys).agg(F.avg(col).alias(name or f"{col}_mean"))


def sum_by(df: DataFrame, key: str, col: str, name: str | None = None, skip_zero: bool = True) -> DataFrame:
    """Sum of ``col`` per key over rows where it is not zero (or over all rows)."""
    rows = df.filter(F.col(col) != 0) if skip_zero else df
    return rows.groupBy(key).agg(F.sum(col).alias(name or f"{col}_sum"))


def products_in(meta: DataFrame, members: DataFrame) -> DataFrame:
    """Catalogue rows of the products in a key set (a semi-join on asin)."""
    return meta.join(members.select("asin"), "asin", "left_semi")


def assemble_features(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one vector column for MLlib."""
    return VectorAssembler(inputCols=cols, outputCol=out).transform(df)
