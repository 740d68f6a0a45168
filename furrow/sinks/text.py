"""Text sinks: delimited lines, ``(key,value)`` tuples, Excel-style CSV and split outputs.

Every writer replaces its output folder, so a rerun never appends to an older
result. Sorted outputs rely on Spark's range-partitioned sort: part files are
numbered in key order and each is sorted, so reading the parts in name order
gives the whole ordering without funnelling the result through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def delimited_line(columns: Sequence[str | Column], sep: str = "\t") -> Column:
    """One unquoted line of the given columns; nulls become empty fields."""
    return F.concat_ws(sep, *[_as_text(c) for c in columns])


def write_delimited(df: DataFrame, path: str, sep: str = "\t", columns: Sequence[str] | None = None) -> None:
    """Write each row as one unquoted ``sep``-joined line, replacing ``path``."""
    cols = list(columns) if columns is not None else df.columns
    df.select(delimited_line(cols, sep).alias("value")).write.mode("overwrite").text(path)


def write_tuple_text(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write ``(key,value)`` lines, replacing ``path``."""
    line = F.format_string("(%s,%s)", _as_text(key), _as_text(value))
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_single_line(df: DataFrame, path: str, template: str, column: str) -> None:
    """Write one line per row from a ``%s`` template, e.g. a one-number report."""
    df.select(F.format_string(template, _as_text(column)).alias("value")).coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def write_quoted_csv(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    header: Sequence[str] | None = None,
    line_sep: str = "\n",
) -> None:
    """Excel-style CSV: fields quoted only when needed, quotes doubled.

    With ``header`` the given names form the first line. The result is written
    as one file because a header belongs once at the top of the output.
    """
    out = df
    if header is not None:
        out = df.toDF(*header)
    (
        out.coalesce(1)
        .write.mode("overwrite")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("header", header is not None)
        .option("emptyValue", "")
        .option("lineSep", line_sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_sharded_sorted(df: DataFrame, path: str, shard: str, key: Sequence[str] | str, sep: str = "\t",
                         columns: Sequence[str] | None = None) -> None:
    """Write one folder per ``shard`` value (``shard=N``), each sorted by ``key``.

    A range partitioning on ``(shard, key)`` lets many tasks write each shard;
    within a shard the part files follow key order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(columns) if columns is not None else [c for c in df.columns if c != shard]
    (
        df.select(F.col(shard), delimited_line(cols, sep).alias("value"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
        .orderBy(shard, *[f"_k{i}" for i in range(len(keys))])
        .select(shard, "value")
        .write.mode("overwrite")
        .partitionBy(shard)
        .text(path)
    )


def write_hash_sharded(df: DataFrame, path: str, key: str, shards: int = 2, sep: str = "\t",
                       columns: Sequence[str] | None = None) -> None:
    """Split rows into ``shards`` folders by a deterministic hash of ``key``, each sorted by ``key``."""
    cols = list(columns) if columns is not None else df.columns
    sharded = df.withColumn("shard", F.pmod(F.xxhash64(key), F.lit(shards)).cast("int"))
    write_sharded_sorted(sharded, path, "shard", key, sep, cols)


def write_range_routed(df: DataFrame, path: str, key: str, bounds: Sequence[int] = (1930,), sep: str = "\t",
                       columns: Sequence[str] | None = None) -> None:
    """Route rows to output ``i`` when ``key`` is below ``bounds[i]`` (the last takes the rest), each sorted by ``key``.

    The bounds are given, never sampled, so a rerun routes every key the same way.
    """
    cols = list(columns) if columns is not None else df.columns
    shard = F.lit(len(bounds))
    for i, bound in reversed(list(enumerate(bounds))):
        shard = F.when(F.col(key) < bound, F.lit(i)).otherwise(shard)
    write_sharded_sorted(df.withColumn("shard", shard), path, "shard", key, sep, cols)
