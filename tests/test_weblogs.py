"""Access logs: the entry pattern, written dates, rejects and both reports."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F
from furrow.plans import weblogs as plans
from helpers import collect

LOG_ROWS = [
    'h1 - - [07/Mar/2004:23:59:59 -0800] "GET /a HTTP/1.1" 401 10',
    'h1 - - [08/Mar/2004:00:00:00 -0800] "GET /a HTTP/1.1" 401 10',
    'h1 - - [07/Mar/2004:10:00:00 -0800] "GET /a HTTP/1.1" 401 -',
    'h2 - - [07/Mar/2004:10:00:00 -0800] "GET /a HTTP/1.1" 401 10 "-" "agent"',
    'h2 - - [07/Mar/2004:9:00:00 -0800] "GET /a HTTP/1.1" 401 10',
    "not a log line",
    'h3 - - [00/Mar/2004:10:00:00 +0530] "GET /b HTTP/1.0" 200 5\r',
    'h3 - - [07/Mar/2004:10:00:00 +0000] "GET /b" 408 5',
    "",
]


def test_report_job_parses_once_and_writes_two_outputs(spark, tmp_dir):
    src = os.path.join(tmp_dir, "logs")
    os.makedirs(src)
    with open(os.path.join(src, "access_log"), "w") as fh:
        fh.write("\n".join(LOG_ROWS) + "\n")
    one, two = os.path.join(tmp_dir, "q1"), os.path.join(tmp_dir, "q2")
    for _ in range(2):
        report = plans.run_access_log_report(spark, src, "03/07/2004", "03/08/2004", one, two, threshold=1)
    assert collect(report) == [("clients", "h1", 2), ("clients", "h2", 2), ("status", "401", 2)]
    assert sorted(r.value for r in spark.read.text(one).collect()) == ["(401,2)"]
    assert sorted(r.value for r in spark.read.text(two).collect()) == ["(h1,2)", "(h2,2)"]


def test_rejects_job_keeps_file_and_line(spark, tmp_dir):
    src = os.path.join(tmp_dir, "logs")
    os.makedirs(src)
    with open(os.path.join(src, "access_log"), "w") as fh:
        fh.write("\n".join(LOG_ROWS) + "\n")
    rejects = plans.run_access_log_rejects(spark, src, os.path.join(tmp_dir, "rejects"))
    got = sorted((r.line_no, r.line) for r in rejects.withColumn("f", F.col("file_name")).collect())
    assert got == [(3, LOG_ROWS[2]), (6, LOG_ROWS[5]), (8, LOG_ROWS[7]), (9, "")]


def test_entries_job_writes_both_tables(spark, tmp_dir):
    src = os.path.join(tmp_dir, "logs")
    os.makedirs(src)
    with open(os.path.join(src, "access_log"), "w") as fh:
        fh.write("\n".join(LOG_ROWS) + "\n")
    entries = plans.run_access_log_entries(spark, src, os.path.join(tmp_dir, "e"), os.path.join(tmp_dir, "r"))
    assert sorted(r.line_no for r in entries.collect()) == [1, 2, 4, 5, 7]
    assert sorted(r.line_no for r in spark.read.parquet(os.path.join(tmp_dir, "r")).collect()) == [3, 6, 8, 9]
