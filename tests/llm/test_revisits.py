"""Revisits against hand-worked captures (all made up)."""

import datetime as dt

from pyspark.sql import functions as F

from hirebase.llm.revisits import canonical_url, resolve_revisits

CAPTURES = "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, payload_digest string"


def at(day, minute=0):
    return dt.datetime(2024, 1, day, 0, minute)


def test_canonical_url(spark):
    urls = [("HTTP://Ex.org:80/A/?b=2&a=1#top", "http://ex.org/A?a=1&b=2"), ("https://ex.org", "https://ex.org"),
            ("https://ex.org/", "https://ex.org"), ("no address", "no address"), (None, None)]
    df = spark.createDataFrame(urls, "url string, expected string")
    assert [r.got for r in df.select(canonical_url(F.col("url")).alias("got")).collect()] == [e for _, e in urls]


def test_resolve_revisits(spark):
    a, b = "http://ex.org/a", "http://ex.org/b"
    rows = [
        (1, a, at(1), "response", 200, {"ETag": "x", "Age": "1", "Content-Length": "9"}, "d1"),
        (2, a + "#f", at(1, 5), "revisit", 304, {"etag": "W/x", "AGE": "2", "Content-Length": "0"}, None),
        (3, a, at(1, 9), "response", 200, {"ETag": "y"}, "d3"),
        (4, a, at(1, 9), "revisit", 304, {"ETag": "x"}, None),       # the response at the same instant isn't earlier
        (5, a, at(20), "revisit", 304, {"ETag": "x"}, None),         # the latest response has another tag
        (6, a, at(21), "revisit", 304, {}, None),                    # no validator
        (7, b, at(3), "response", 404, {"Last-Modified": "m"}, "d7"),
        (8, b, at(4), "revisit", 304, {"Last-Modified": "m"}, None),  # an error page is no full response
        (9, None, at(4), "revisit", 304, None, None), (10, a, None, "revisit", 304, None, None),
        (2, a + "#f", at(1, 5), "revisit", 304, {"etag": "W/x", "AGE": "2", "Content-Length": "0"}, None),
    ]
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, CAPTURES).withColumn("stored", F.lit(1))).collect()}
    assert {i: (r.outcome, r.refers_to) for i, r in got.items()} == {
        2: ("resolved", 1), 4: ("resolved", 1), 5: ("changed", 3), 6: ("changed", 3), 8: ("missing", None),
        9: ("missing", None), 10: ("missing", None)}
    assert got[2].headers == {"etag": "W/x", "age": "2", "content-length": "9"} and got[2].payload_digest == "d1"
    assert resolve_revisits(spark.createDataFrame([], CAPTURES)).count() == 0


def test_captures_without_an_id_are_records_of_their_own(spark):
    a, b = "http://ex.org/a", "http://ex.org/b"
    revisit = (None, a, at(2), "revisit", 304, {"ETag": "x"}, None)
    rows = [(None, a, at(1), "response", 200, {"ETag": "x"}, "d1"), (None, b, at(1), "response", 200, {"ETag": "y"}, "d2"),
            revisit, revisit, (None, b, at(3), "revisit", 304, {"ETag": "y"}, None), (7, b, at(4), "revisit", 304, {"ETag": "y"}, None)]
    got = resolve_revisits(spark.createDataFrame(rows, CAPTURES)).collect()
    assert sorted((r.record_id or 0, r.url, r.outcome, r.refers_to, r.payload_digest) for r in got) == [
        (0, a, "resolved", None, "d1"), (0, a, "resolved", None, "d1"), (0, b, "resolved", None, "d2"), (7, b, "resolved", None, "d2")]


def test_a_busy_day_of_one_address_is_searched_by_the_minute(spark):
    a = "http://ex.org/a"
    times = [at(1), at(1, 1), at(1, 1) + dt.timedelta(seconds=9), at(1, 30), at(2, 5), at(2, 6)]
    kinds = ["response", "response", "revisit", "revisit", "response", "revisit"]
    rows = [(i, a, time, kind, 200 if kind == "response" else 304, {"Last-Modified": "m"}, None)
            for i, (time, kind) in enumerate(zip(times, kinds, strict=True))] + [(9, a, at(3), "revisit", 304, {"Last-Modified": "n"}, None)]
    found = resolve_revisits(spark.createDataFrame(rows, CAPTURES))
    assert {r.record_id: (r.refers_to, r.outcome) for r in found.collect()} == {
        2: (1, "resolved"), 3: (1, "resolved"), 5: (4, "resolved"), 9: (4, "changed")}
    # the window over single captures is one of a minute
    windows = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window [" in line]
    assert any("RangeFrame" in line and "minute#" in line for line in windows)
