"""Publish ranking reports as single CSV files and read them back with declared types.

Values are written as they are: Spark's CSV writer would otherwise trim
spaces around values and escape quotes with a backslash, so both trims are
off and quotes are doubled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlens.sources.stored import files_of

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report_csv(df: DataFrame, path: str, k: int | None = None) -> None:
    """Write the first ``k`` rows (all when None) of an ordered frame as one CSV file with a header.

    Spark writes to a folder beside it, and the finished file is then renamed. So readers of ``path`` find the whole
    report or none, also when the job dies. A report that is already there is never replaced.
    """
    rows = df.limit(k) if k is not None else df
    parent, _, name = path.rpartition("/")
    fs, target = files_of(df.sparkSession, path)
    if fs.exists(target):
        raise FileExistsError(path)
    draft = f"{parent or '.'}/_{name}_{uuid.uuid4().hex}"
    _, folder = files_of(df.sparkSession, draft)
    try:
        rows.coalesce(1).write.options(**CSV_OPTIONS).csv(draft)
        part = next(s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-"))
        if not fs.rename(part, target):
            raise OSError(f"cannot publish {path}")
    finally:
        fs.delete(folder, True)


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written by :func:`write_report_csv` with declared column types."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", mode="FAILFAST").csv(path)
