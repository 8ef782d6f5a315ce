"""Cleaning of the review table and the catalogue.

Two missing-value policies exist. ``impute`` (the default) fills missing
prices with the mean price, missing sports ranks with the floor of the mean
rank and blank texts with placeholders, and numbers brands. ``drop`` leaves
values as they are so that each ranking can drop the rows it cannot use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import (
    NO_BRAND,
    NO_DESCRIPTION,
    NO_TITLE,
    fill_blank,
    helpful_pos,
    helpful_rate,
    missing_number,
    sports_rank,
)
from reviewlens.operators.joins import is_small, lookup_join, skew_join
from reviewlens.operators.ordering import with_dense_index
from reviewlens.session import shared_dir

IMPUTE = "impute"
DROP = "drop"
POLICIES = (IMPUTE, DROP)

PREPARED_REVIEW_COLUMNS = [
    "reviewerID",
    "asin",
    "overall",
    "unixReviewTime",
    "summary",
    "reviewText",
    "helpful_pos",
    "helpful_rate",
]
PREPARED_CATALOGUE_COLUMNS = ["asin", "title", "description", "price", "brand", "sales_rank", "brand_cat"]
PROFILED_COLUMNS = ["asin", "title", "description", "price", "brand", "sales_rank"]
RAW_CATALOGUE_COLUMNS = ["asin", "title", "description", "price", "brand", "sales_rank"]
TEXT_COLUMNS = ["title", "description"]


def check_policy(missing: str) -> str:
    """Validate a missing-value policy name."""
    if missing not in POLICIES:
        raise ValueError(f"missing must be one of {POLICIES}, got {missing!r}")
    return missing


def prepare_reviews(reviews: DataFrame, digits: int | None = None) -> DataFrame:
    """Replace ``helpful`` by ``helpful_pos`` and ``helpful_rate``; drop unused fields.

    One row per input row. ``digits`` rounds each rate (the drop policy uses 2).
    """
    return reviews.select(
        "reviewerID",
        "asin",
        "overall",
        "unixReviewTime",
        "summary",
        "reviewText",
        helpful_pos("helpful").alias("helpful_pos"),
        helpful_rate("helpful", digits).alias("helpful_rate"),
    )


def distinct_products(meta: DataFrame) -> DataFrame:
    """One row per asin: catalogue rows sharing an asin are copies."""
    return meta.dropDuplicates(["asin"])


def with_sales_rank(products: DataFrame) -> DataFrame:
    """Lift the sports rank out of ``salesRank`` into ``sales_rank``."""
    return products.withColumn("sales_rank", sports_rank("salesRank"))


def catalogue_products(meta: DataFrame, text: bool = True) -> DataFrame:
    """One row per asin with the columns the analyses read and the sports rank.

    The rank is lifted and unused nested columns dropped before the copies are
    removed, so the de-duplicating shuffle carries only flat columns; with
    ``text=False`` it also leaves out title and description, the bulk of a
    catalogue row.
    """
    cols = RAW_CATALOGUE_COLUMNS if text else [c for c in RAW_CATALOGUE_COLUMNS if c not in TEXT_COLUMNS]
    return with_sales_rank(meta).select(*cols).dropDuplicates(["asin"])


def catalogue_fill_values(products: DataFrame) -> DataFrame:
    """One row: the mean price (null and NaN skipped) and the floor of the mean rank.

    ``products`` holds one row per asin with a ``sales_rank`` column.
    """
    return products.agg(
        F.avg(F.when(~missing_number("price"), F.col("price"))).alias("price_fill"),
        F.floor(F.avg("sales_rank")).cast("bigint").alias("sales_rank_fill"),
    )


def impute(products: DataFrame, price_fill: float | None, rank_fill: int | None) -> DataFrame:
    """Fill null or NaN prices and null ranks with the given values."""
    return products.withColumn(
        "price", F.when(missing_number("price"), F.lit(price_fill).cast("double")).otherwise(F.col("price"))
    ).withColumn("sales_rank", F.coalesce(F.col("sales_rank"), F.lit(rank_fill).cast("bigint")))


def fill_texts(products: DataFrame) -> DataFrame:
    """Null or '' brand, title and description (those present) become their placeholders."""
    defaults = {"brand": NO_BRAND, "title": NO_TITLE, "description": NO_DESCRIPTION}
    return products.withColumns({c: fill_blank(c, d) for c, d in defaults.items() if c in products.columns})


def _brand_firsts(products: DataFrame) -> DataFrame:
    return products.groupBy("brand").agg(F.min("asin").alias("_first_asin"), F.count(F.lit(1)).alias("count"))


def _number_brands(firsts: DataFrame, small: bool) -> DataFrame:
    if small:
        numbered = firsts.withColumn("brand_cat", F.row_number().over(Window.orderBy("_first_asin")).cast("bigint"))
    else:
        numbered = with_dense_index(firsts, ["_first_asin"], "brand_cat")
    return numbered.select("brand", "brand_cat", "count")


def brand_codes(products: DataFrame) -> DataFrame:
    """Number the distinct brands 1, 2, ... in the order of each brand's smallest asin.

    ``products`` holds one row per asin with filled brands, so brands are
    compared exactly and the placeholder gets a code too. A brand table of
    checked, bounded size is numbered by one window; a larger one by a
    distributed running count.
    """
    firsts = _brand_firsts(products)
    return _number_brands(firsts, is_small(firsts))


def prepare_catalogue(meta: DataFrame, text: bool = True) -> DataFrame:
    """The catalogue under imputation: one row per asin with rank, fills and brand code.

    The de-duplicated products are stored once (a reliable checkpoint in the
    shared folder); the fill values, the brand codes and the output all read
    that copy instead of repeating the de-duplicating shuffle. The brand codes
    are attached by a left join on a table unique per brand, so plans that do
    not read ``brand_cat`` drop the join. ``text=False`` leaves out title and
    description for analyses that do not read them.
    """
    shared_dir(meta.sparkSession)
    products = catalogue_products(meta, text).checkpoint()
    fills = catalogue_fill_values(products).first()
    filled = fill_texts(impute(products, fills["price_fill"], fills["sales_rank_fill"]))
    firsts = _brand_firsts(filled)
    small = is_small(firsts)
    codes = _number_brands(firsts, small)
    if small:
        coded = filled.join(F.broadcast(codes.drop("count")), "brand", "left")
    else:
        coded = skew_join(filled, codes.drop("count"), "brand", "left", counts=codes.select("brand", "count"))
    return coded.select(*[c for c in PREPARED_CATALOGUE_COLUMNS if c in coded.columns])


def drop_policy_catalogue(meta: DataFrame, text: bool = True) -> DataFrame:
    """The catalogue under the drop policy: one row per asin with its raw values and rank."""
    return catalogue_products(meta, text)


def prepared_catalogue(meta: DataFrame, missing: str = IMPUTE, text: bool = True) -> DataFrame:
    """The catalogue as the given missing-value policy prepares it."""
    return prepare_catalogue(meta, text) if check_policy(missing) == IMPUTE else drop_policy_catalogue(meta, text)


def null_profile(df: DataFrame, columns: list[str], stage: str) -> DataFrame:
    """Null count per column, one row per column; NaN and '' are not null."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(
        F.lit(stage).alias("stage"),
        F.expr(f"stack({len(columns)}, {stack}) as (column_name, null_count)"),
    )


def catalogue_null_profile(meta: DataFrame) -> DataFrame:
    """Nulls per catalogue column before cleaning (raw) and after (prepared)."""
    before = catalogue_products(meta)
    after = prepare_catalogue(meta)
    return null_profile(before, PROFILED_COLUMNS, "before").unionByName(null_profile(after, PROFILED_COLUMNS, "after"))


def reviews_with_products(reviews: DataFrame, catalogue: DataFrame, review_counts: DataFrame | None = None) -> DataFrame:
    """Prepared reviews of known products, with their cleaned catalogue columns.

    ``catalogue`` holds one row per asin, so no review is doubled; reviews of
    unknown products drop out. The join splits hot products over salts.
    """
    return lookup_join(
        prepare_reviews(reviews),
        catalogue,
        "asin",
        counts=review_counts,
        count_col="reviews_count_product" if review_counts is not None else "count",
    )
