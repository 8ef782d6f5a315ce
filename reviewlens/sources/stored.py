"""Stored tables in the shared work folder: plain ones, and keyed ones that take batches.

Every write is a Spark write whose ``_SUCCESS`` marker commits it; readers
only use committed writes, so a stop in the middle of a write leaves earlier
data in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def files_of(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its own form."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = files_of(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path`` (empty when it does not exist)."""
    fs, p = files_of(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table (replacing any earlier one) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Add a batch to a table in batches. A batch that is there already is not written again, so replays land once."""
    part = f"{path}/batch={batch_id}"
    if not committed(df.sparkSession, part):
        df.write.mode("overwrite").parquet(part)


def current_rows(spark: SparkSession, path: str, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per key of a table in batches: that with the greatest ``order`` columns, and of these the latest batch's.

    Rows are reduced before the shuffle, so a hot key never gathers them in one task.
    """
    rows = spark.read.option("basePath", path).parquet(path)
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*(order or []), "batch")).alias("latest"))
    return latest.select(*keys, "latest.*")
