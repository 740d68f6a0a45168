"""Streaming jobs over a landing folder, for the command line and schedulers.

Each ``run_*`` starts its streaming queries and waits for them. Without an
``interval`` the queries take every file present and stop (a scheduled
catch-up run); with one, they keep running and trigger at that interval.
Restarting with the same checkpoint resumes where the last run stopped.
``max_files_per_trigger`` bounds a micro-batch, so a large backlog is taken in
several; no file is left out.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from furrow.streaming import ingest, spool


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def run_spool_to_files(spark: SparkSession, landing: str, output_path: str, checkpoint: str,
                       interval: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Copy every line of each landed file, once, into text files."""
    _await([spool.stream_to_files(spool.spool_lines(spark, landing, max_files_per_trigger), output_path, checkpoint,
                                  available_now=interval is None, interval=interval)])


def run_spool_to_log(spark: SparkSession, landing: str, log_path: str, checkpoint: str,
                     interval: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Log every line of each landed file."""
    _await([spool.stream_to_log(spool.spool_lines(spark, landing, max_files_per_trigger), log_path, checkpoint,
                                available_now=interval is None, interval=interval)])


def run_spool_fan_out(spark: SparkSession, landing: str, output_path: str, log_path: str, checkpoint_root: str,
                      interval: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Deliver every line to the text-file sink and the log sink, each with its own checkpoint."""
    _await(spool.stream_fan_out(spool.spool_lines(spark, landing, max_files_per_trigger), output_path, log_path, checkpoint_root,
                                available_now=interval is None, interval=interval))


def run_stream_access_entries(spark: SparkSession, landing: str, entries_path: str, rejects_path: str,
                              checkpoint: str, interval: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Append parsed entries and rejects of landed log files."""
    _await([ingest.stream_access_entries(spark, landing, entries_path, rejects_path, checkpoint,
                                         available_now=interval is None, interval=interval,
                                         max_files_per_trigger=max_files_per_trigger)])


def run_stream_weather_readings(spark: SparkSession, landing: str, readings_path: str, checkpoint: str,
                                interval: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Append parsed, flagged readings of landed weather record files."""
    _await([ingest.stream_weather_readings(spark, landing, readings_path, checkpoint,
                                           available_now=interval is None, interval=interval,
                                         max_files_per_trigger=max_files_per_trigger)])


def run_stream_word_count(spark: SparkSession, landing: str, updates_path: str, checkpoint: str,
                          interval: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Keep word counts current as text files land."""
    _await([ingest.stream_word_count(spark, landing, updates_path, checkpoint,
                                     available_now=interval is None, interval=interval,
                                         max_files_per_trigger=max_files_per_trigger)])


def run_stream_host_counts(spark: SparkSession, landing: str, updates_path: str, checkpoint: str,
                           interval: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Keep per-host request counts current as log files land."""
    _await([ingest.stream_host_counts(spark, landing, updates_path, checkpoint,
                                      available_now=interval is None, interval=interval,
                                         max_files_per_trigger=max_files_per_trigger)])
