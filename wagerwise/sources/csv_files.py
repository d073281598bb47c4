"""CSV hand-offs: write with a header and no index, read back with a declared schema.

Options are set explicitly on both sides so values survive the round trip:
white space is kept (dirty text such as ' NY' stays padded), a null is an
empty field, an empty string is a quoted empty field, and timestamps carry
microseconds.  A line break inside a text is written as ``\\n`` or ``\\r`` and a
backslash as ``\\s``, so every record is one line and large files can be split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# A quoted empty field is read as this marker and turned back into '' for
# text columns; an unquoted empty field is null.
_EMPTY_MARK = "\u0001"

_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": _TS_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
}


# Backslashes come first when writing and last when reading.
_ESCAPES = (("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"))


def _escaped(text: Column) -> Column:
    for plain, code in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def _restored(text: Column) -> Column:
    for plain, code in reversed(_ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def write_csv(df: DataFrame, path: str) -> int:
    """Replace the CSV folder at ``path`` with ``df``; returns rows written."""
    lines = df.select(
        *[
            _escaped(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    lines.write.mode("overwrite").options(**_OPTIONS, emptyValue='""').csv(path)
    return read_text(df.sparkSession, path, df.columns).count()


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a declared schema (no inference)."""
    raw = spark.read.options(**_OPTIONS, emptyValue=_EMPTY_MARK, mode="PERMISSIVE").schema(schema).csv(path)
    return raw.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(_restored(F.col(f.name))).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def read_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv(spark, path, schema)
