"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.native import text_of


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row: crc32 of its id as text, modulo the number of folds. A null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, rows_per_class: int, train: Column, id_col: str, text_col: str, *extra: str
) -> pd.DataFrame:
    """Texts and 0/1 labels of at most ``rows_per_class`` rows of each class that fulfil ``train``.

    Rows are taken in the order of a hash of their ids, so the choice is the same in every run. Labels other than 0 and
    1 and null ids are left out.
    """
    rows = labels.where(train).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).where(F.col("_id").isNotNull())
    order = (F.xxhash64("_id"), F.col("_id"), F.col("label"))
    chosen = rows.where("label = 1").orderBy(*order).limit(rows_per_class).union(rows.where("label = 0").orderBy(*order).limit(rows_per_class))
    texts = docs.select(F.col(id_col).alias("_id"), text_of(text_col).alias("text"), *(F.col(c).alias(f"_{c}") for c in extra))
    found = texts.join(F.broadcast(chosen), "_id").toPandas()
    return found.sort_values(["_id", "text"], kind="stable", ignore_index=True)
