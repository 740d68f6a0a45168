"""Generic schema-driven readers for delimited and Excel-style CSV files."""

from __future__ import annotations

import os

from furrow.sources.delimited import read_delimited, read_quoted_csv


def test_read_delimited_with_explicit_schema(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "d")
    os.makedirs(folder)
    with open(os.path.join(folder, "users.txt"), "w", newline="") as fh:
        fh.write("1|24|M|00210\r\n2| 3|F|x\n\n3|4.5||\n+4|-7|M|1|extra\n")
    cols = [("id", "bigint"), ("age", "int"), ("g", "string"), ("zip", "string")]
    got = [tuple(r)[1:] for r in read_delimited(spark, folder, cols, "|").orderBy("line_no").collect()]
    assert got == [(1, 1, 24, "M", "00210"), (2, 2, None, "F", "x"), (4, 3, None, None, None), (5, 4, -7, "M", "1")]


def test_read_quoted_csv_with_header(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "c")
    os.makedirs(folder)
    with open(os.path.join(folder, "m.csv"), "w", newline="") as fh:
        fh.write('id,title,price\r\n1,"A, B ""c""",2.5\r\n2,,x\r\n')
    cols = [("id", "int"), ("title", "string"), ("price", "double")]
    got = [tuple(r)[2:] for r in read_quoted_csv(spark, folder, cols, header=True).orderBy("line_no").collect()]
    assert got == [(1, 'A, B "c"', 2.5), (2, "", None)]
