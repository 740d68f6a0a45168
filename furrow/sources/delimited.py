"""Typed parsing of delimited and Excel-style CSV lines under an explicit schema.

Nothing is inferred: the caller names every column and its type. One trailing
CR is removed, empty lines give no row, missing fields are null and extra
fields are ignored. Integer columns accept only a sign and digits; any other
text, including ``' 22'`` and ``'4.5'``, is null rather than an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.fields import csv_field, csv_fields, field, split_fields, strict_int, strip_cr
from furrow.sources.lines import read_text_lines

_INTEGER_TYPES = ("int", "bigint", "smallint", "tinyint")


def _typed(value: Column, sql_type: str) -> Column:
    if sql_type in _INTEGER_TYPES:
        return strict_int(value, sql_type)
    if sql_type == "string":
        return value
    return value.try_cast(sql_type)


def parse_delimited(lines: DataFrame, columns: Sequence[tuple[str, str]], sep: str,
                    empty_as_null: bool = True) -> DataFrame:
    """Split every non-empty line on each ``sep``, with no quoting, into ``columns``.

    ``columns`` holds ``(name, Spark SQL type)`` pairs in field order. The
    result keeps ``file_name`` and ``line_no``.
    """
    line = strip_cr("line")
    f = F.col("_f")
    return lines.where(line != "").select("file_name", "line_no", split_fields(line, sep).alias("_f")).select(
        "file_name",
        "line_no",
        *[_typed(field(f, i, empty_as_null), t).alias(name) for i, (name, t) in enumerate(columns)],
    )


def parse_quoted_csv(lines: DataFrame, columns: Sequence[tuple[str, str]], header: bool = False) -> DataFrame:
    """Excel-style CSV lines into ``columns``: quoted fields may hold commas and doubled quotes.

    With ``header`` the first line of every file is skipped. An empty field
    stays ``''`` for string columns.
    """
    line = strip_cr("line")
    f = csv_fields(line)
    keep = line != ""
    if header:
        keep = keep & (F.col("line_no") > 1)
    return lines.where(keep).select(
        "file_name",
        "line_no",
        *[_typed(csv_field(f, i), t).alias(name) for i, (name, t) in enumerate(columns)],
    )


def read_delimited(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]], sep: str) -> DataFrame:
    """Read the delimited files under ``path`` with an explicit schema."""
    return parse_delimited(read_text_lines(spark, path), columns, sep)


def read_quoted_csv(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]],
                    header: bool = False) -> DataFrame:
    """Read the Excel-style CSV files under ``path`` with an explicit schema."""
    return parse_quoted_csv(read_text_lines(spark, path), columns, header)
