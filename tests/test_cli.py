"""The command line runs a job in its own Spark session."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_usage_lists_jobs():
    out = subprocess.run([sys.executable, "-m", "furrow"], cwd=ROOT, capture_output=True, text=True, timeout=120)
    assert out.returncode == 2
    assert "word-count input_path output_path" in out.stdout
    assert "access-log-report input_path start end status_output clients_output" in out.stdout


def test_word_count_job_from_the_command_line(tmp_path):
    src, dst = tmp_path / "in", tmp_path / "out"
    src.mkdir()
    (src / "a.txt").write_text("to be or not to be\n")
    env = dict(os.environ, PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")
    out = subprocess.run([sys.executable, "-m", "furrow", "word-count", str(src), str(dst)], cwd=ROOT,
                         capture_output=True, text=True, timeout=600, env=env)
    assert out.returncode == 0, out.stderr[-2000:]
    lines = sorted(
        ln for p in dst.iterdir() if p.name.startswith("part-") for ln in p.read_text().splitlines()
    )
    assert lines == ["be\t2", "not\t1", "or\t1", "to\t2"]
