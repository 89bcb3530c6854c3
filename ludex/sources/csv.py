"""CSV sink and source.

Text is UTF-8; fields holding the delimiter, quotes or line breaks are quoted
with quotes doubled; NULL is an empty field and the empty string is ``""``.
Arrays and maps are written as JSON text. Values round-trip, bytes may not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from ludex import fs

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# An unquoted empty field reads as NULL and a quoted one as ''. The NUL
# character as ``nullValue`` keeps Spark from also turning '' into NULL.
READ_OPTIONS = {
    "nullValue": "\u0000",
    "emptyValue": "",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_NESTED = (T.ArrayType, T.MapType, T.StructType)


def flatten_for_csv(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text; other columns are kept."""
    return df.select(*[
        F.to_json(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, _NESTED) else F.col(f.name)
        for f in df.schema.fields])


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header below ``path``.

    Part files follow the order of a preceding sort.
    """
    out = flatten_for_csv(df)
    out.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = False) -> DataFrame:
    """Read a CSV output back, with a given schema or inferred types.

    With a schema, nested columns are read as text and decoded from JSON.
    """
    reader = spark.read.options(**READ_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true" if infer else "false").csv(path)
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, _NESTED)
                      else f.dataType, True)
        for f in schema.fields])
    df = reader.schema(text_schema).csv(path)
    return df.select(*[
        F.from_json(F.col(f.name), f.dataType).alias(f.name)
        if isinstance(f.dataType, _NESTED) else F.col(f.name)
        for f in schema.fields])


def read_csv_tables(spark: SparkSession, directory: str, names) -> dict[str, DataFrame]:
    """Each ``<directory>/<name>`` CSV output with inferred types; missing ones skipped."""
    out = {}
    for name in names:
        path = f"{directory.rstrip('/')}/{name}"
        if fs.path_exists(spark, path):
            out[name] = read_csv(spark, path, infer=True)
    return out
