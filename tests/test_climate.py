"""Climate anomalies and suspect readings against plain-Python versions over invented stations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from statistics import mean, median

import pytest

from furrow.operators import weather as ops
from furrow.plans import weather as plans
from test_weather import record


def made_up_readings():
    """``(station, year, month, day, tenths, quality)``, some of them wrong, missing or rejected."""
    pick = random.Random(8)
    rows = []
    for station in ("000001-00001", "000002-00002", "703165-99999"):
        for _ in range(700):
            year, month = pick.randint(1955, 1995), pick.randint(1, 4)
            rows.append((station, year, month, pick.randint(1, 28), 100 * month + pick.randint(-30, 30), pick.choice("01459")))
    rows += [("000009-00009", 2001, 5, 1, 10, "1"), ("000008-00008", 1970, 1, 1, 50, "1")]  # no normal; one month is enough
    rows += [("000001-00001", 1980, 1, 1, 900, "1"), ("000001-00001", 1980, 1, 1, 9999, "9"), ("000001-00001", 1980, 1, 1, 77, "2")]
    rows += [("000007-00007", 1980, 1, 1 + i, 55, "1") for i in range(25)] + [("000007-00007", 1981, 1, 1, 56, "1")]  # no spread
    return rows + rows[:30]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("isd/f", i, record(s, y, t, q, f"{m:02d}", f"{d:02d}")) for i, (s, y, m, d, t, q) in enumerate(made_up_readings(), 1)]
    rows += [("isd/f", 90_001, "short"), ("isd/f", 90_002, record("000001-00001", 1980, 5, month="13"))]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def valid():
    return [(i, *r) for i, r in enumerate(made_up_readings(), 1) if r[4] != 9999 and r[5] in "01459"]


def test_anomalies_weigh_every_station_month_the_same(spark, lines, tmp_dir):
    months = defaultdict(list)
    for _, station, year, month, _, tenths, _ in valid():
        months[station, month, year].append(tenths / 10)
    means = {key: mean(values) for key, values in months.items()}
    normal_months = defaultdict(list)
    for (station, month, year), value in means.items():
        if 1961 <= year <= 1990:
            normal_months[station, month].append(value)
    years = defaultdict(list)
    for (station, month, year), value in means.items():
        if (station, month) in normal_months:
            years[year].append((value - mean(normal_months[station, month]), station))
    got = plans.climate_series(spark, ops.parse_weather(lines), tmp_dir, 1961, 1990).collect()
    assert {r.year: (r.n_months, r.n_stations) for r in got} == {y: (len(v), len({s for _, s in v})) for y, v in years.items()}
    assert all(math.isclose(r.anomaly, mean(a for a, _ in years[r.year]), abs_tol=1e-9) for r in got)
    assert abs(sum(r.anomaly * r.n_months for r in got if 1961 <= r.year <= 1990)) < 1e-6
    normals = {(r.station_id, r.month): r.normal for r in spark.read.parquet(f"{tmp_dir}/normals").collect()}
    assert normals.keys() == normal_months.keys()


def test_suspects_are_outliers_or_conflicts(lines):
    groups, times = defaultdict(list), defaultdict(set)
    for _, station, year, month, day, tenths, _ in valid():
        groups[station, month].append(tenths)
        times[station, year, month, day].add(tenths)
    want = {}
    for number, station, year, month, day, tenths, _ in valid():
        values = groups[station, month]
        typical = median(values)
        spread = median(abs(v - typical) for v in values)
        outlier = len(values) >= 20 and abs(tenths - typical) > 5 * spread
        conflict = len(times[station, year, month, day]) > 1
        if outlier or conflict:
            want[number] = (typical, spread, outlier, conflict)
    got = {r.line_no: (r.typical, r.spread, r.is_outlier, r.is_conflict) for r in ops.suspect_readings(ops.parse_weather(lines)).collect()}
    assert got == want
    assert Counter((o, c) for *_, o, c in want.values()).keys() == {(True, True), (False, True), (True, False)}


def test_no_readings_at_all(spark, lines, tmp_dir):
    none = ops.parse_weather(lines.where("false"))
    assert plans.climate_series(spark, none, tmp_dir, 1961, 1990).count() == 0 == ops.suspect_readings(none).count()
