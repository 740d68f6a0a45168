"""Site members, visits and profiles: strict parsing, joins, top-k and segment queries."""

from __future__ import annotations

from conftest import lines_df
from furrow.operators import audience as ops
from helpers import collect


def test_member_parsing_is_strict(spark):
    rows = ["Ann,22\r", " Bo,21.5", "Cy, 22", "Di,twenty", "Ed", "", "Fay,30,extra", ",40", "Gus,+7", "Hal,-3\r"]
    got = [tuple(r)[2:] for r in ops.parse_members(lines_df(spark, rows)).orderBy("line_no").collect()]
    assert got == [("Ann", 22), (" Bo", None), ("Cy", None), ("Di", None), ("Ed", None), ("Fay", 30),
                   (None, 40), ("Gus", 7), ("Hal", -3)]


def test_profile_parsing_keeps_zip_text(spark):
    rows = ["1|24|M|technician|85711\r", "2|34.5|F|other|00210", "x|7|M|student|", "4||F|lawyer|A1B2C"]
    got = [tuple(r)[2:] for r in ops.parse_profiles(lines_df(spark, rows)).orderBy("line_no").collect()]
    assert got == [(1, 24, "M", "technician", "85711"), (2, None, "F", "other", "00210"),
                   (None, 7, "M", "student", None), (4, None, "F", "lawyer", "A1B2C")]


def _audience(spark):
    members = ops.parse_members(lines_df(spark, [
        "amy,18", "bob,25", "cat,17", "dan,26", "eve,20", "eve,22", "fox,", ",19",
    ], "users.csv"))
    visits = ops.parse_visits(lines_df(spark, [
        "amy,bing.com", "amy,bing.com", "bob,youtube.com", "eve,youtube.com", "cat,google.com",
        "dan,google.com", "bob,baidu.com", "amy,Bing.com", "zed,bing.com", "eve,", "amy,facebook.com ",
    ], "pages.csv"))
    return members, visits


def test_top_sites_by_age(spark):
    members, visits = _audience(spark)
    got = [tuple(r) for r in ops.top_sites_by_age(members, visits).collect()]
    assert got == [("youtube.com", 3), ("bing.com", 2), ("Bing.com", 1), ("baidu.com", 1), ("facebook.com ", 1)]
    assert ops.top_sites_by_age(members, visits, k=2).count() == 2


def test_reach_plan_counts_nobody_twice(spark):
    members, visits = _audience(spark)
    got = [tuple(r) for r in ops.audience_reach_plan(members, visits).collect()]
    # amy, bob and two people called eve; the sites that only amy or only bob visits add nobody else
    assert got == [(1, "youtube.com", 3, 3, 0.75), (2, "Bing.com", 1, 4, 1.0)]
    assert ops.audience_reach_plan(members, visits, k=1).count() == 1
    assert ops.audience_reach_plan(members, visits, low=90, high=99).count() == 0


def test_member_visits_and_site_counts(spark):
    members, visits = _audience(spark)
    pairs = collect(ops.member_visits(members, visits))
    assert ("eve", 20, "youtube.com") in pairs and ("eve", 22, "youtube.com") in pairs
    assert len([p for p in pairs if p[0] == "amy"]) == 4
    assert not any(p[0] == "zed" for p in pairs)
    counts = dict(collect(ops.site_visit_counts(visits)))
    assert counts["bing.com"] == 3 and counts["Bing.com"] == 1 and None not in counts


def test_segment_queries(spark):
    rows = ["1|40|M|lawyer|1", "2|51|F|lawyer|2", "3|51|F|lawyer|3", "4|60|F|Lawyer|4", "5|70|m|lawyer|5",
            "6|x|F|lawyer|6", "1|40|M|lawyer|1"]
    profiles = ops.parse_profiles(lines_df(spark, rows))
    assert collect(ops.segment_user_count(profiles)) == [(2,)]
    assert collect(ops.segment_user_count(profiles, job="doctor")) == [(0,)]
    assert collect(ops.oldest_segment_user(profiles)) == [(2,)]
    assert ops.oldest_segment_user(profiles, job="doctor").count() == 0
