"""Global running sums and dense numbering without a single-partition window.

A window ordered over a whole table runs in one task. Here the table is
range-partitioned on the order, each partition sums locally, and the partition
totals (one row per partition, so bounded by the partition count) give every
partition its offset.

The partition number is stored with the rows by a reliable checkpoint before
the two passes read it: recomputing it could number partitions differently
(adaptive execution may coalesce the range partitions differently per plan).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import shared_dir


def with_running_total(df: DataFrame, order: list[str | Column], weight: str | Column, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows strictly before each row.

    The order keys must be unique, so that "before" is well defined.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    w = F.col(weight) if isinstance(weight, str) else weight
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).withColumn("_w", w).checkpoint()
    before = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(before), F.lit(0)))
    totals = ranged.groupBy("_part").agg(F.sum("_w").alias("_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_part", "_w", "_local", "_offset")
    )


def with_dense_index(df: DataFrame, order: list[str | Column], out: str) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (unique keys), with no gaps."""
    return with_running_total(df, order, F.lit(1).cast("bigint"), out).withColumn(out, F.col(out) + 1)
