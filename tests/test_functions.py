import csv
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirebase.functions import (
    WHITESPACE_CODEPOINTS, csv_fields, fold_name, is_blank, join_fields, parse_hire_time, parse_int32,
)


def test_whitespace_set_is_pythons():
    assert WHITESPACE_CODEPOINTS == tuple(cp for cp in range(0x110000) if chr(cp).isspace())


def _py_fields(line):
    return [] if line == "" else next(csv.reader([line]))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"\t é', max_size=12), min_size=1, max_size=40))
def test_csv_fields_match_python_csv(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == _py_fields(line), repr(line)


def test_csv_field_edge_cases(spark):
    cases = ['a,"b,""c""",,"d"x,"unclosed, tail', '', ',', '""', '"a""', 'ab"c,d', '1,"",x', '6,']
    df = spark.createDataFrame([(c,) for c in cases], "line string")
    got = [list(r.f) for r in df.select(csv_fields(F.col("line")).alias("f")).collect()]
    assert got == [_py_fields(c) for c in cases]
    text = [r.t for r in df.select(join_fields(csv_fields(F.col("line"))).alias("t")).collect()]
    assert text[-2:] == ["1,,x", "6,"]


def test_blank_test_covers_unicode_whitespace(spark):
    values = [chr(cp) for cp in WHITESPACE_CODEPOINTS] + ["", "  　", "a", " a ", "​"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.b for r in df.select(is_blank(F.col("v")).alias("b")).collect()]
    assert got == [not v.strip() for v in values]


def test_parse_hire_time_rules(spark):
    cases = {
        "2021-02-03T04:05:06Z": dt.datetime(2021, 2, 3, 4, 5, 6),
        "2021-2-3T4:5:6Z": dt.datetime(2021, 2, 3, 4, 5, 6),
        "2024-02-29T23:59:59Z": dt.datetime(2024, 2, 29, 23, 59, 59),
        "2021-02-30T00:00:00Z": None,
        "2021-02-03T04:05:06.5Z": None,
        "2021-02-03T04:05:06+01:00": None,
        "2021-02-03 04:05:06Z": None,
        "2021-02- 3T04:05:06Z": None,
        "2021-02-03T24:00:00Z": None,
        "2021-02-03T04:60:00Z": None,
        "2021-02-03T04:05:60Z": None,
        "0000-01-01T00:00:00Z": None,
        "2021-00-03T04:05:06Z": None,
        "datetime": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_hire_time(F.col("s")).alias("t")).collect()}
    assert got == cases


def test_parse_hire_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2021-03-14T02:30:00Z",), ("2021-11-07T01:30:00Z",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r.t for r in df.select(parse_hire_time(F.col("s")).alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2021, 11, 7, 1, 30)]


def test_parse_int32(spark):
    cases = {"7": 7, "+7": 7, "-7": -7, "007": 7, "2147483647": 2147483647, "-2147483648": -2147483648,
             "2147483648": None, "7.5": None, "x": None, " 7": None, "﻿7": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_int32(F.col("s")).alias("v")).collect()}
    assert got == cases


def test_fold_name(spark):
    df = spark.createDataFrame([(" SALES ",), ("sales",), (" Sales　",), ("Éte",), (None,)], "n string")
    got = [r.k for r in df.select(fold_name(F.col("n")).alias("k")).collect()]
    assert got == ["sales", "sales", "sales", "éte", None]
