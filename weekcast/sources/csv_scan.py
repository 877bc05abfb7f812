"""Tolerant reading of panel rows exported as CSV text.

Every cell arrives as text and is parsed by a strict pattern; anything that
does not match becomes null instead of failing the job, and no row is lost.
Columns are bound by header name, never by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast import spec

# Patterns of readable cells (after trimming).
INTEGER_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?)$"


def _cell(name: str) -> Column:
    """The cell without white space around it: spaces, tabs and line breaks."""
    return F.regexp_replace(F.col(name).cast("string"), r"^\s+|\s+$", "")


def parse_integer(name: str) -> Column:
    c = _cell(name)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def parse_double(name: str) -> Column:
    c = _cell(name)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


def parse_flag(name: str) -> Column:
    """Number text with an integral value ('1.0' is 1), else null."""
    v = parse_double(name)
    return F.when(v == F.floor(v), v.try_cast("int"))


def parse_date(name: str) -> Column:
    """A real calendar date written yyyy-MM-dd ('2024-02-30' is null)."""
    c = _cell(name)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def parse_timestamp(name: str) -> Column:
    """yyyy-MM-dd HH:mm:ss[.f], or with 'T' and an optional 'Z', as written."""
    c = _cell(name)
    plain = F.regexp_replace(F.regexp_replace(c, "T", " "), "Z$", "")
    return F.when(c.rlike(TIMESTAMP_TEXT), plain.try_cast("timestamp_ntz"))


def parse_text(name: str) -> Column:
    """Text keeps its original spelling; a blank cell is null."""
    return F.when(_cell(name) != "", F.col(name).cast("string"))


def parse_as(name: str, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.LongType):
        return parse_integer(name)
    if isinstance(data_type, T.IntegerType):
        return parse_flag(name)
    if isinstance(data_type, T.DoubleType):
        return parse_double(name)
    if isinstance(data_type, T.DateType):
        return parse_date(name)
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return parse_timestamp(name)
    return parse_text(name)


def parse_panel_text(rows: DataFrame, schema: T.StructType = spec.PANEL_SCHEMA) -> DataFrame:
    """Typed panel columns from text cells, bound by name.

    Known columns absent from ``rows`` are null; unknown columns are dropped.
    """
    present = set(rows.columns)
    out = []
    for f in schema.fields:
        expr = parse_as(f.name, f.dataType) if f.name in present else F.lit(None)
        out.append(expr.cast(f.dataType).alias(f.name))
    return rows.select(*out)


def read_panel_csv(spark: SparkSession, path: str, schema: T.StructType = spec.PANEL_SCHEMA) -> DataFrame:
    """Read CSV files with a header as text, then parse every cell tolerantly."""
    text = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return parse_panel_text(text, schema)


def align_to_schema(df: DataFrame, schema: T.StructType = spec.PANEL_SCHEMA) -> DataFrame:
    """Known columns in schema order and type; missing ones are null."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def normalize_panel(typed: DataFrame, text_rows: DataFrame) -> DataFrame:
    """One panel from a typed export and a text export, all rows kept."""
    return align_to_schema(typed).unionByName(parse_panel_text(text_rows))
