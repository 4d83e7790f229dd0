"""Plain-Python statement of the landing-line rules, used as a brute-force check.

It reads whole files with Python's own csv module and datetime constructor,
independently of the Spark expressions under test.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
import sys

ARITY = {"departments.csv": 2, "jobs.csv": 2, "hired_employees.csv": 5}
ID_FIELDS = {"departments.csv": (1,), "jobs.csv": (1,), "hired_employees.csv": (1, 4, 5)}
TABLE = {"departments.csv": "departments", "jobs.csv": "jobs", "hired_employees.csv": "employees"}
_TIME = re.compile(r"(\d{4})-(0?[1-9]|1[0-2])-([ 0]?[1-9]|[12]\d|3[01])T([01]?\d|2[0-3]):([0-5]?\d):([0-5]?\d)Z", re.IGNORECASE)
_ID = re.compile(r"[+-]?[0-9]+")

csv.field_size_limit(sys.maxsize)


def blank(value: str) -> bool:
    return not value.strip()


def parse_time(text: str):
    m = _TIME.fullmatch(text)
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def parse_id(text: str):
    if not _ID.fullmatch(text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def classify(object_name: str, f: list[str]):
    """(status, hire_time, blank_field) of one record's fields."""
    first_blank = next((i + 1 for i, v in enumerate(f) if blank(v)), None)
    if first_blank is not None:
        return "rejected", None, first_blank
    if len(f) != ARITY.get(object_name, -1) or any(parse_id(f[i - 1]) is None for i in ID_FIELDS[object_name]):
        return "malformed", None, None
    t = parse_time(f[2]) if object_name == "hired_employees.csv" else None
    if object_name == "hired_employees.csv" and t is None:
        return "malformed", None, None
    return "valid", t, None


def classify_file(object_name: str, lines: list[str]):
    """(status, field_count, hire_time, blank_field) of every line of a file, in order."""
    reader, done, out = csv.reader(lines), 0, []
    for fields in reader:
        status, time, first_blank = classify(object_name, fields)
        out.append((status, len(fields), time, first_blank))
        out += [(status, 0, None, first_blank)] * (reader.line_num - done - 1)
        done = reader.line_num
    return out
