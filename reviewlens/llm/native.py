"""Column expressions and small table helpers shared by the corpus operators."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import job_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_of(column: str | Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII texts take the faster general function, which does the same there."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def row_key(id_: Column, text: Column) -> Column:
    """What names a row in joins: its id, or its text where it has none. Sorts by id, rows without one last."""
    return F.struct(id_.isNull().alias("no_id"), id_.alias("id"), F.when(id_.isNull(), F.xxhash64(text)).alias("text"))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, also where ``use`` reads it inside a loop over an array."""
    return F.transform(F.array(value), lambda x: use(x))[0]


_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("scopes", default=())


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``stored`` writes inside this block when it ends, but for the results among them.

    Everything read from them must have run by then. Spark deletes the shuffle files of finished work once its JVM has
    collected the plans that hold them, so that is asked for too; on large inputs they fill disks otherwise.
    """
    own: list[str] = []
    token = _scopes.set((*_scopes.get(), own))
    try:
        yield
    finally:
        _scopes.reset(token)
        for path in own:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
        gc.collect()
        spark._jvm.System.gc()


def stored(df: DataFrame, name: str, result: bool = False) -> DataFrame:
    """Write a table once to the shared work folder and read it back, so that later steps and retries don't redo it.

    Within ``scratch``, the table lasts as long as the block, or as the one around that if it is the block's result.
    """
    path = job_dir(df.sparkSession, name)
    scopes = _scopes.get()[: -1 if result else None]
    if scopes:
        scopes[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SLOTS = 1 << 27  # bits of a filter of ids: 16 MB at most, whatever the number of ids


def among(rows: DataFrame, ids: DataFrame, id_col: str = "id", how: str = "left_semi") -> DataFrame:
    """The rows whose id is in ``ids``, and a few others, without a shuffle of the rows; with ``left_anti``, the rest.

    The ids set bits in a bitmap of fixed size, which every task tests its rows against. With many more ids than bits,
    more of the other rows pass. Callers leave those out in a later join.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(SLOTS))
    bits = ids.select(slot(id_col).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("_bucket"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits"))
    place = F.bitmap_bit_position(slot(id_col))
    octet = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    there = F.getbit(octet, (place % 8).cast("int")) == 1
    return rows.join(F.broadcast(bits), (F.bitmap_bucket_number(slot(id_col)) == F.col("_bucket")) & there, how)
