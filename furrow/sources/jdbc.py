"""Parallel import of a relational table over JDBC, split on a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_import(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    partitions: int,
    properties: dict[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read ``table`` with ``partitions`` concurrent range queries on ``split_column``.

    Without ``bounds`` the column's minimum and maximum are fetched first with
    one aggregate query pushed to the database, so the ranges cover the data
    evenly. Rows outside the bounds are still read by the first and last
    partitions; the bounds only shape the split.
    """
    props = dict(properties or {})
    if bounds is None:
        probe = f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) bounds"
        row = spark.read.jdbc(url, probe, properties=props).first()
        lo, hi = (row["lo"] or 0, row["hi"] or 0) if row else (0, 0)
    else:
        lo, hi = bounds
    return spark.read.jdbc(
        url,
        table,
        column=split_column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, partitions),
        properties=props,
    )
