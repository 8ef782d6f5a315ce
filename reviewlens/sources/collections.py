"""Load document-store exports (JSON lines) with declared types, quarantining bad lines.

Types are never inferred: an all-digit asin stays a string with its leading
zeros, ``salesRank`` stays a map and ``helpful`` a list of longs. A line that
is not a JSON object, or whose values do not fit the declared types, goes to
the quarantine with its text. Store ids (``_id``) are not part of the
declared schemas and are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType, VariantType

CORRUPT = "_corrupt_record"


def _one_object(line: str) -> Column:
    """Whether a line holds one JSON object and nothing else.

    Between brackets, text after the object breaks the syntax, and a second object makes a second element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    kind = lambda path: F.schema_of_variant(F.try_variant_get(listed, path, "variant"))
    return F.coalesce(kind("$[0]").startswith("OBJECT"), F.lit(False)) & kind("$[1]").isNull()


def _untyped(kind: DataType) -> DataType:
    """The type with its strings left as they are in the JSON text: read as strings, numbers and objects would pass too."""
    if isinstance(kind, StringType):
        return VariantType()
    if isinstance(kind, ArrayType):
        return ArrayType(_untyped(kind.elementType))
    if isinstance(kind, MapType):
        return MapType(kind.keyType, _untyped(kind.valueType))
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _untyped(f.dataType)) for f in kind.fields])
    return kind


def _holds_strings(value: Column, kind: DataType) -> Column:
    """Whether an ``_untyped`` value has strings or nulls wherever the type has strings, inside lists and maps too."""
    if isinstance(kind, StringType):
        return F.coalesce(F.schema_of_variant(value), F.lit("VOID")).isin("STRING", "VOID")
    if isinstance(kind, ArrayType):
        return F.coalesce(F.forall(value, lambda x: _holds_strings(x, kind.elementType)), F.lit(True))
    if isinstance(kind, MapType):
        return _holds_strings(F.map_values(value), ArrayType(kind.valueType))
    fits = F.lit(True)
    for field in kind.fields if isinstance(kind, StructType) else ():
        fits = fits & _holds_strings(value[field.name], field.dataType)
    return fits


def parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse a ``value`` column of JSON lines; adds ``_corrupt_record`` (the line) for bad ones."""
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])
    parsed = lines.select(
        F.col("value").alias("_line"),
        F.from_json("value", with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}).alias("_doc"),
        F.from_json("value", _untyped(schema)).alias("_raw"),
    )
    bad = ~_one_object("_line") | ~_holds_strings(F.col("_raw"), schema) | F.col("_doc").isNull() | F.col(f"_doc.{CORRUPT}").isNotNull()
    return parsed.select(
        *[F.when(~bad, F.col(f"_doc.{f.name}")).alias(f.name) for f in schema.fields],
        F.when(bad, F.col("_line")).alias(CORRUPT),
    )


def load_collection(spark: SparkSession, path: str, schema: StructType, out_path: str, quarantine_path: str) -> DataFrame:
    """Write the typed rows of an export as Parquet and bad lines to a quarantine; return the rows."""
    parsed = parse_json_lines(spark.read.text(path), schema)
    parsed.filter(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line")).write.mode("overwrite").parquet(quarantine_path)
    parsed.filter(F.col(CORRUPT).isNull()).drop(CORRUPT).write.mode("overwrite").parquet(out_path)
    return spark.read.schema(schema).parquet(out_path)


def read_collection(spark: SparkSession, dataset: str, name: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Scan one collection (``reviews`` or ``meta``) of a dataset.

    ``fmt`` is ``parquet`` (``<dataset>/<name>.parquet``), ``json`` (a folder
    of JSON-lines exports ``<dataset>/<name>``) or ``mongodb`` (the public
    MongoDB Spark connector, with ``dataset`` as the database and ``name`` as
    the collection; connection settings come from the session configuration).
    The declared schema is used when given; otherwise it is inferred, which
    can turn an all-digit asin into a number.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if fmt == "parquet":
        return reader.parquet(f"{dataset.rstrip('/')}/{name}.parquet")
    if fmt == "json":
        return reader.json(f"{dataset.rstrip('/')}/{name}")
    if fmt == "mongodb":
        return reader.format("mongodb").option("database", dataset).option("collection", name).load()
    raise ValueError(f"unknown collection format {fmt!r}")


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as strict JSON, one object per line."""
    df.write.mode("overwrite").json(path)
