"""Stream sources over stored tables and the run-to-completion helper."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reviewlens import schemas
from reviewlens.sources import tables
from reviewlens.sources.stored import write_batch

# What one micro-batch reads at most. A backlog runs in several batches, so a stop costs no more than one of them.
BATCH_BYTES = 200_000_000_000


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A file stream over a stored table: its folder of Parquet files, or its single file."""
    path = tables.table_path(data_dir, name)
    reader = spark.readStream.schema(schemas.TABLES[name]).option("maxBytesPerTrigger", BATCH_BYTES)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def run_available(writer: DataStreamWriter, checkpoint: str, name: str) -> None:
    """Process everything available now, then stop; state and progress live in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def into_batches(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function that adds each micro-batch to a table in batches.

    A batch replayed after a restart carries the same id and is written once.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(prepare(batch) if prepare else batch, path, batch_id)

    return apply
