"""Reading folders of text files as numbered lines, across many input splits."""

from __future__ import annotations

import os

from furrow.sources.lines import read_text_lines


def test_line_numbers_survive_split_files(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "in")
    os.makedirs(os.path.join(folder, "sub"))
    big = [f"line {i} " + "x" * (i % 50) for i in range(3000)]
    with open(os.path.join(folder, "sub", "big.txt"), "w", newline="") as fh:
        fh.write("\n".join(big) + "\n")
    with open(os.path.join(folder, "small.txt"), "w", newline="") as fh:
        fh.write("a\r\n\nb")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 5
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.file_name), []).append((r.line_no, r.line))
    assert sorted(by_file["big.txt"]) == [(i + 1, s) for i, s in enumerate(big)]
    assert sorted(by_file["small.txt"]) == [(1, "a\r"), (2, ""), (3, "b")]


def test_file_names_keep_spaces_plus_and_percent(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "in", "web 01")
    os.makedirs(folder)
    with open(os.path.join(folder, "a+b%c é.log"), "w") as fh:
        fh.write("x\n")
    names = {r.file_name for r in read_text_lines(spark, os.path.join(tmp_dir, "in")).collect()}
    assert len(names) == 1 and names.pop().endswith("/in/web 01/a+b%c é.log")
