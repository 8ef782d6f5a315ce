"""Read the stored input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of ``data_dir`` (``<name>.parquet``), typed as declared."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``reviews`` table of ``data_dir``."""
    return read_table(spark, data_dir, "reviews")


def meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``meta`` table of ``data_dir``."""
    return read_table(spark, data_dir, "meta")


def catalogue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``catalogue_lines`` table of ``data_dir``."""
    return read_table(spark, data_dir, "catalogue_lines")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``lexicon`` table of ``data_dir``."""
    return read_table(spark, data_dir, "lexicon")


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``stop_words`` table of ``data_dir``."""
    return read_table(spark, data_dir, "stop_words")
