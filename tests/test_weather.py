"""Fixed-width weather records: parsing, flags, yearly means, Avro outputs and ordering."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from furrow.operators import weather as ops
from furrow.plans import weather as plans
from furrow.sinks.avro import read_avro
from helpers import avro_writer_schema, collect

# Twenty readings: station, year, tenths of a degree.
READINGS = [
    ("011990-99999", 2018, [300, 22]),
    ("011990-99999", 1950, [22, 0, -11]),
    ("012650-99999", 1949, [111, 78]),
    ("029810-99999", 1902, [22, 17, 11, 11, 6, 6, -6, -6]),
    ("029070-99999", 1901, [-56, -61, -72, -78, -94]),
]


def record(station, year, tenths, quality="1", month="01", day="01", hour="12", sign=None):
    usaf, wban = station.split("-")
    s = sign if sign is not None else ("+" if tenths >= 0 else "-")
    return f"0000{usaf}{wban}{year}{month}{day}{hour}00" + "x" * 60 + f"{s}{abs(tenths):04d}{quality}"


def fixture_lines(spark, extra=()):
    rows = []
    for station, year, temps in READINGS:
        for i, t in enumerate(temps):
            rows.append((f"isd/{year}/{station}-{year}", len(rows) + 1, record(station, year, t)))
    for line in extra:
        rows.append(("isd/odd", len(rows) + 1, line))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.fixture()
def readings(spark):
    return ops.parse_weather(fixture_lines(spark))


def test_parse_fields(spark):
    line = record("703165-99999", 1901, -98, quality="5", month="03", day="28", hour="10") + "ADD\r"
    r = ops.parse_weather(spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, line string")).first()
    assert (r.station_id, r.year, r.tenths, r.quality) == ("703165-99999", 1901, -98, "5")
    assert r.observed_at == datetime.datetime(1901, 3, 28, 10, 0)
    assert (r.is_malformed, r.is_missing, r.is_valid) == (False, False, True)


def test_bad_lines_are_flagged_not_dropped(spark):
    base = record("011990-99999", 1930, 5)
    odd = [
        record("011990-99999", 1930, 9999, quality="9"),
        record("011990-99999", 1930, 42, quality="2"),
        record("011990-99999", 1930, 42, sign="*"),
        base[:50],
        "",
        record("011990-99999", 1930, 42, month="13"),
        record("011990-99999", 1930, 42, hour="24"),
        base[:87] + "+00a1" + "1",
        base + "\r",
    ]
    got = ops.parse_weather(fixture_lines(spark, odd)).where(F.col("file_name") == "isd/odd").orderBy("line_no")
    rows = got.select("year", "tenths", "quality", "observed_at", "is_malformed", "is_missing", "is_valid").collect()
    assert rows[0][:3] == (1930, 9999, "9") and rows[0].is_missing and not rows[0].is_valid
    assert rows[1].tenths == 42 and not rows[1].is_valid and not rows[1].is_malformed
    assert rows[2].tenths is None and rows[2].is_malformed
    assert rows[3].tenths is None and rows[3].quality is None and rows[3].year == 1930
    assert rows[4].year is None and rows[4].is_malformed
    assert rows[5].observed_at is None and rows[5].year == 1930 and rows[5].is_valid
    assert rows[6].observed_at is None and rows[6].tenths == 42
    assert rows[7].is_malformed
    assert rows[8].tenths == 5 and rows[8].quality == "1" and rows[8].is_valid


def test_yearly_means(readings):
    got = dict(collect(ops.yearly_mean(readings)))
    assert got[2018] == pytest.approx(16.1) and got[1949] == pytest.approx(9.45)
    assert got[1950] == pytest.approx(11 / 30) and got[1902] == pytest.approx(0.7625)
    assert got[1901] == pytest.approx(-7.22)
    assert collect(ops.yearly_mean_truncated(readings)) == [
        (1901, -6.0), (1902, 0.0), (1949, 9.0), (1950, 0.0), (2018, 16.0),
    ]


def test_missing_sentinel_counts_without_quality_filter(spark):
    lines = fixture_lines(spark, [record("011990-99999", 2018, 9999, quality="9")])
    means = dict(collect(ops.yearly_mean(ops.parse_weather(lines))))
    assert means[2018] == pytest.approx((300 + 22 + 9999) / 30)
    clean = collect(ops.clean_yearly_mean(ops.parse_weather(lines)).where("year = 2018"))
    assert clean == [(2018, pytest.approx(16.1), 2)]


def test_station_readings_truncate_then_deduplicate(readings):
    got = ops.station_readings(readings).collect()
    assert len(got) == 14
    assert [tuple(r) for r in got[:5]] == [
        ("011990-99999", 30, 2018), ("011990-99999", 2, 1950), ("011990-99999", 2, 2018),
        ("011990-99999", 0, 1950), ("011990-99999", -1, 1950),
    ]
    assert [tuple(r) for r in got if r.stationId == "029070-99999"] == [
        ("029070-99999", -5, 1901), ("029070-99999", -6, 1901), ("029070-99999", -7, 1901), ("029070-99999", -9, 1901),
    ]


def test_hottest_per_year_ties_after_truncation(spark, readings):
    got = [tuple(r) for r in ops.hottest_reading_per_year(readings).collect()]
    assert got == [(2018, 30, "011990-99999"), (1950, 2, "011990-99999"), (1949, 11, "012650-99999"),
                   (1902, 2, "029810-99999"), (1901, -5, "029070-99999")]
    tie = fixture_lines(spark, [record("500000-99999", 2018, 309), record("400000-99999", 2018, 301)])
    top = ops.hottest_reading_per_year(ops.parse_weather(tie)).where("Year = 2018").first()
    assert (top.MaxTemp, top.StationId) == (30, "011990-99999")
    tie2 = fixture_lines(spark, [record("500000-99999", 2018, 319), record("400000-99999", 2018, 311)])
    top2 = ops.hottest_reading_per_year(ops.parse_weather(tie2)).where("Year = 2018").first()
    assert (top2.MaxTemp, top2.StationId) == (31, "400000-99999")


def test_merge_partial_averages_is_split_independent_and_idempotent(spark):
    lines = fixture_lines(spark)
    readings = ops.parse_weather(lines)
    whole = dict(collect(ops.yearly_mean(readings)))
    for batches in (1, 3, 7):
        batch = lines.withColumn("file_name", (F.col("line_no") % batches).cast("string"))
        merged = ops.merge_partial_averages(ops.yearly_partial_sums(ops.parse_weather(batch)))
        assert {r.year: r.avg_temp for r in merged.collect()} == pytest.approx(whole)
        again = ops.merge_partial_averages(merged.select("year", "sum_tenths", "n"))
        assert collect(again) == collect(merged)


def test_quality_report_law(spark):
    odd = [record("011990-99999", 1930, 9999, quality="9"), record("011990-99999", 1930, 1, quality="2"), "short"]
    rep = ops.quality_report(ops.parse_weather(fixture_lines(spark, odd))).collect()
    for r in rep:
        assert r.n_lines == r.n_malformed + r.n_missing + r.n_rejected + r.n_valid
    by_year = {r.year: r for r in rep}
    assert (by_year[1930].n_missing, by_year[1930].n_rejected) == (1, 1)
    assert by_year[None].n_malformed == 1


def test_station_sort_order_keeps_duplicates_and_sentinel(spark):
    lines = fixture_lines(spark, [record("029810-99999", 1902, 9999, quality="9")])
    got = [tuple(r) for r in ops.station_sort(ops.parse_weather(lines)).collect()]
    assert len(got) == 21
    assert got[:3] == [("011990-99999", 30.0, 2018), ("011990-99999", 2.2, 2018), ("011990-99999", 2.2, 1950)]
    assert ("029810-99999", 999.9, 1902) in got
    assert got.count(("029810-99999", -0.6, 1902)) == 2


def _write_records(folder, spark):
    os.makedirs(folder)
    by_file = {}
    for r in fixture_lines(spark).collect():
        by_file.setdefault(r.file_name, []).append(r.line)
    for i, (name, lines) in enumerate(sorted(by_file.items())):
        with open(os.path.join(folder, f"part{i}.txt"), "w") as fh:
            fh.write("\n".join(lines) + "\n")


def _text_lines(folder):
    out = []
    for root, _, names in sorted(os.walk(folder)):
        for n in sorted(names):
            if n.startswith("part-"):
                with open(os.path.join(root, n)) as fh:
                    out.extend(fh.read().splitlines())
    return out


def test_avro_jobs_write_schema_order(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    _write_records(src, spark)
    out = os.path.join(tmp_dir, "avro")
    plans.run_station_readings_avro(spark, src, out)
    schema = avro_writer_schema(out)
    assert [(f["name"], f["type"]) for f in schema["fields"]] == [
        ("stationId", "string"), ("temperature", "int"), ("year", "int"),
    ]
    back = read_avro(spark, out).collect()
    assert len(back) == 14
    order = sorted(back, key=lambda r: (r.stationId, -r.temperature, r.year))
    assert [tuple(r) for r in back] == [tuple(r) for r in order]
    hot = os.path.join(tmp_dir, "hot")
    plans.run_hottest_reading_per_year(spark, src, hot)
    assert [r.Year for r in read_avro(spark, hot).collect()] == [2018, 1950, 1949, 1902, 1901]


def test_text_jobs_order_and_routing(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    _write_records(src, spark)
    plans.run_yearly_mean_latest_first(spark, src, os.path.join(tmp_dir, "latest"))
    assert [ln.split("\t")[0] for ln in _text_lines(os.path.join(tmp_dir, "latest"))] == [
        "2018", "1950", "1949", "1902", "1901"]
    plans.run_yearly_mean_routed(spark, src, os.path.join(tmp_dir, "routed"))
    first = [ln.split("\t")[0] for ln in _text_lines(os.path.join(tmp_dir, "routed", "shard=0"))]
    second = [ln.split("\t")[0] for ln in _text_lines(os.path.join(tmp_dir, "routed", "shard=1"))]
    assert (first, second) == (["1901", "1902"], ["1949", "1950", "2018"])
    plans.run_station_sort(spark, src, os.path.join(tmp_dir, "sorted"))
    lines = _text_lines(os.path.join(tmp_dir, "sorted"))
    assert lines[:2] == ["011990-99999 30.0 2018", "011990-99999 2.2 2018"] and len(lines) == 20


def test_station_yearly_extremes(readings):
    got = {(r.station_id, r.year): (r.min_temp, r.max_temp, r.n) for r in ops.station_yearly_extremes(readings).collect()}
    assert got[("029070-99999", 1901)] == (-9, -5, 5)
    assert got[("029810-99999", 1902)] == (0, 2, 8)
    assert len(got) == 5


def test_partial_sums_batches_merge_and_reruns_replace(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    _write_records(src, spark)
    table = os.path.join(tmp_dir, "sums")
    for name in sorted(os.listdir(src)):
        one = os.path.join(tmp_dir, "batches", name)
        os.makedirs(one)
        os.link(os.path.join(src, name), os.path.join(one, name))
        plans.run_yearly_partial_sums(spark, one, table)
    plans.run_yearly_partial_sums(spark, os.path.join(tmp_dir, "batches", sorted(os.listdir(src))[0]), table)
    merged = plans.run_merge_partial_averages(spark, table, os.path.join(tmp_dir, "means"))
    whole = dict(collect(ops.yearly_mean(ops.parse_weather(fixture_lines(spark)))))
    assert {r.year: r.avg_temp for r in merged.collect()} == pytest.approx(whole)
    assert sum(r.n for r in merged.collect()) == 20


def test_station_yearly_mean(readings):
    got = {(r.station_id, r.year): (r.avg_temp, r.n) for r in ops.station_yearly_mean(readings).collect()}
    assert got[("011990-99999", 2018)] == (pytest.approx(16.1), 2)
    assert got[("029070-99999", 1901)] == (pytest.approx(-7.22), 5)
