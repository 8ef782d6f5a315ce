"""Spread CPU-heavy row work when a scan yields fewer partitions than there are cores.

A Parquet file is split by row groups, so a table written as one large row
group is read by a single task. Text cleaning and literal parsing cost far
more per row than the round-robin shuffle that spreads the rows, so those
steps repartition such inputs to the session's default parallelism. Inputs
that already have enough partitions (any large table) are left as they are,
and so are inputs whose plan already shuffles: the shuffle sets their
parallelism, and counting their partitions would run it ahead of time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# A shuffle in a physical plan (broadcasts excluded).
SHUFFLE = re.compile(r"(?<!Broadcast)Exchange ")


def has_shuffle(df: DataFrame) -> bool:
    """True when the physical plan of ``df`` contains a shuffle exchange."""
    return bool(SHUFFLE.search(df._jdf.queryExecution().executedPlan().toString()))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``min_partitions`` (default parallelism) when a narrow scan yields fewer."""
    if df.isStreaming or has_shuffle(df):
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
