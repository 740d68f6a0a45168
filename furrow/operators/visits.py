"""Visits to a web site: sessions of requests, and the way from page to page.

A host's request starts a new session when more than the allowed pause has passed since its
previous one. Time is cut into slices as long as that pause: two requests of one slice can't be
farther apart, so a slice never holds the end of a session between two of its requests. Requests
are therefore first reduced to one row per host and slice, with partial results per task, and only
these rows are ordered per host. A crawler with a tenth of all requests has no more slices than
anyone else who is always there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Longest pause within a session, in minutes.
PAUSE_MINUTES = 30
# Defaults of the server alerts: requests an hour needs, and the share of them that may fail.
ALERT_REQUESTS, ALERT_SHARE = 20, 0.05


def utc_time() -> Column:
    """Time of a log entry in UTC, without zone; null where ``log_date`` is.

    A date that parses is followed by ``HH:mm:ss`` and the zone, so both have fixed places
    counted from the end.
    """
    stamp = F.col("date_time")

    def digits(start: int) -> Column:
        return F.substring(stamp, start, 2).try_cast("int")

    minutes = digits(-4) * 60 + digits(-2)
    offset = F.when(F.substring(stamp, -5, 1) == "-", -minutes).otherwise(minutes)
    midnight = F.col("log_date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), digits(-14), digits(-11) - offset, digits(-8))


def _requests(entries: DataFrame, pause_minutes: int) -> DataFrame:
    """Dated requests with ``at``, their place in the host's order, and their ``time_slice``."""
    minutes = F.unix_date(F.to_date("at")) * 1440 + F.hour("at") * 60 + F.minute("at")
    return (
        entries.where(F.col("log_date").isNotNull())
        .select("host", "file_name", "line_no", "endpoint", "content_size", utc_time().alias("at"))
        .withColumns({"place": F.struct("at", "file_name", "line_no"),
                      "time_slice": F.floor(minutes / pause_minutes)})
    )


def _slices(requests: DataFrame, pause_minutes: int) -> DataFrame:
    """One row per host and slice; ``next_endpoint`` is what the session goes on with, if it does."""
    slices = requests.groupBy("host", "time_slice").agg(
        F.min(F.struct("place", "endpoint")).alias("first"),
        F.max(F.struct("place", "endpoint")).alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.sum("content_size").alias("bytes"),
    )
    in_order = Window.partitionBy("host").orderBy("time_slice")
    pause = F.expr(f"INTERVAL '{pause_minutes}' MINUTE")
    following, before = F.lead("first").over(in_order), F.lag("last").over(in_order)
    return slices.withColumns({
        "starts": F.coalesce(F.col("first.place.at") - before["place"]["at"] > pause, F.lit(True)),
        "next_endpoint": F.when(following["place"]["at"] - F.col("last.place.at") <= pause, following["endpoint"]),
    })


def visitor_sessions(entries: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``host, started_at, ended_at, n_requests, n_bytes, entry_page, exit_page`` of every visit.

    ``entries`` are parsed log entries; those without a valid date are left out. Times are UTC, so
    sessions run on across servers, zones, files and midnight.
    """
    so_far = Window.partitionBy("host").orderBy("time_slice").rowsBetween(Window.unboundedPreceding, 0)
    return (
        _slices(_requests(entries, pause_minutes), pause_minutes)
        .withColumn("session", F.count_if("starts").over(so_far))
        .groupBy("host", "session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n").alias("n_requests"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("n_bytes"),
        )
        .select(
            "host",
            F.col("first.place.at").alias("started_at"),
            F.col("last.place.at").alias("ended_at"),
            "n_requests",
            "n_bytes",
            F.col("first.endpoint").alias("entry_page"),
            F.col("last.endpoint").alias("exit_page"),
        )
    )


def page_flow(entries: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``page, next_page, n, share``: where visitors go from each page; null is out of the site.

    A page is an endpoint without its query. Steps within a slice are read off the slice's
    requests, the step out of a slice off the next slice of the host.
    """
    requests = _requests(entries, pause_minutes)
    in_slice = Window.partitionBy("host", "time_slice").orderBy("place")
    within = (
        requests.select("endpoint", F.lead("endpoint").over(in_slice).alias("next_endpoint"))
        .where(F.col("next_endpoint").isNotNull())
    )
    out_of = _slices(requests, pause_minutes).select(F.col("last.endpoint").alias("endpoint"), "next_endpoint")

    def page(endpoint: str) -> Column:
        return F.substring_index(endpoint, "?", 1)

    steps = (
        within.unionByName(out_of)
        .groupBy(page("endpoint").alias("page"), page("next_endpoint").alias("next_page"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return steps.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("page")))


def server_health(entries: DataFrame) -> DataFrame:
    """``server, hour, n_requests, n_errors``: requests per server and UTC hour, and those with status 5xx.

    ``server`` is the top folder of the log file. Works on a stream of entries as well.
    """
    at = utc_time()
    hour = at - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(at), F.second(at))
    return (
        entries.where(F.col("log_date").isNotNull())
        .select(F.substring_index("file_name", "/", 1).alias("server"), hour.alias("hour"), "status")
        .groupBy("server", "hour")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("status").between(500, 599)).alias("n_errors"))
    )
