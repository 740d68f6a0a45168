"""Line sources: delivered text files as ``(file_name, line_no, line)`` rows.

Every parser in this package works on a DataFrame with those three columns, so
the same parsing runs on a folder of raw files, on a Parquet table of lines, or
on a stream of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.fields import decode_path

LINE_COLUMNS = ("file_name", "line_no", "line")


def read_line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_text_lines(spark: SparkSession, path: str, line_numbers: bool = True) -> DataFrame:
    """Read every file under ``path`` as one row per line.

    Only LF ends a line, so a carriage return stays at the end of a CRLF line,
    exactly as a line reader returns it. ``file_name`` is the path of the file.
    ``line_no`` is the 1-based position of the line in its file (see
    :func:`number_lines`), or null without ``line_numbers``.
    """
    raw = with_split_ids(spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path))
    if not line_numbers:
        return raw.select("file_name", F.lit(None).cast("bigint").alias("line_no"), "line")
    return number_lines(raw)


def with_split_ids(raw: DataFrame) -> DataFrame:
    """From a text source's ``value`` rows to ``file_name, split_start, row_id, line``."""
    return raw.select(
        decode_path(F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Give each line its 1-based position in its file without funnelling a file through one task.

    ``raw`` holds ``file_name, split_start, row_id, line`` as made by
    :func:`with_split_ids`. Within one input split rows arrive in file order
    with increasing row ids, so each split is numbered locally; the per-split
    line counts (one small row per split) become offsets through a window over
    each file's splits, and are joined back by ``(file_name, split_start)``.
    Adaptive execution broadcasts the offsets when their measured size is small,
    and then the lines themselves are never shuffled.
    """
    splits = raw.groupBy("file_name", "split_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    per_file = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "file_name",
        "split_start",
        "first_id",
        F.coalesce(F.sum("n").over(per_file), F.lit(0)).alias("before"),
    )
    return raw.join(offsets, ["file_name", "split_start"]).select(
        "file_name",
        (F.col("row_id") - F.col("first_id") + F.col("before") + 1).alias("line_no"),
        "line",
    )
