"""Row filters and projections shared by the domain jobs.

Each returns a DataFrame built from Spark column expressions, so filters are
pushed toward the scan and projections prune columns like any other plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick, reorder and rename columns: ``{source: target}`` in output order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def filter_range(df: DataFrame, column: str, low: int, high: int) -> DataFrame:
    """Rows with ``low <= column <= high``; nulls never pass."""
    return df.where(F.col(column).between(low, high))


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows equal, exactly and case-sensitively, to every given ``column=value``."""
    cond = F.lit(True)
    for column, value in values.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)


def filter_prefix(df: DataFrame, column: str, prefixes: Iterable[str]) -> DataFrame:
    """Rows whose ``column`` starts with any prefix, case-sensitively; null never matches."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.coalesce(F.col(column).startswith(p), F.lit(False))
    return df.where(cond)


def parse_bound(text: str, fmt: str = "%m/%d/%Y") -> date:
    """A date bound written as ``MM/dd/yyyy`` (or ``fmt``)."""
    return datetime.strptime(text, fmt).date()


def filter_date_range(df: DataFrame, column: str, start: str, end: str, fmt: str = "%m/%d/%Y") -> DataFrame:
    """Rows with ``start <= column < end``: start included, end excluded; null dates never pass."""
    lo, hi = parse_bound(start, fmt), parse_bound(end, fmt)
    return df.where((F.col(column) >= F.lit(lo)) & (F.col(column) < F.lit(hi)))


def distinct_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Distinct rows of the projection on ``columns``; nulls compare equal."""
    return df.select(*columns).distinct()
