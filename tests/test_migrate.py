import os

import pytest
from pyspark.sql import functions as F

from hirebase.plans.migrate import (
    loaded_rows, migrate, migration_summary, plan_migration, stored_rejects, write_run_data,
)
from hirebase.schemas import EMPLOYEES
from hirebase.sources.landing import read_landing_files, read_landing_lines
from tests import golden
from tests.conftest import rows_of

# Threshold cases for the above-average report: hires per department id and the
# ids expected above the mean.  Counts are made up for the tests.
THRESHOLD_CASES = [
    ({1: 2, 2: 2}, []),
    ({1: 3, 2: 1, 99: 8}, []),
    ({1: 3, 2: 3, 99: 1}, [1, 2]),
    ({1: 3, 2: 2}, [1]),
    ({1: 2, 2: 2, None: 1}, [1, 2]),
    ({1: 3, 2: 2, 5: 2}, [1]),
    ({}, []),
]


@pytest.mark.parametrize("counts,expected", THRESHOLD_CASES)
def test_above_average_thresholds(spark, counts, expected):
    from hirebase.plans.reports import departments_above_average
    import datetime as dt
    rows, n = [], 0
    for dept, k in counts.items():
        for _ in range(k):
            n += 1
            rows.append((n, f"p{n}", dt.datetime(2021, 6, 1), dept, 1))
    employees = spark.createDataFrame(rows, "id long, name string, datetime timestamp_ntz, department_id long, "
                                            "job_id long")
    departments = spark.createDataFrame([(1, "Engineering"), (2, "Sales"), (3, "Support"), (4, "Legal"),
                                         (5, "Sales")], "id long, department string")
    got = [r.department_id for r in departments_above_average(employees, departments, 2021).collect()]
    assert got == expected


# One hire line per case, appended to the made-up delivery; TS is a valid time.
TS = "2021-02-03T04:05:06Z"
INGEST_CASES = [
    (f'20,"",{TS},1,1', "rejected"),
    (f"20,\t,{TS},1,1", "rejected"),
    (f"20, ,{TS},1,1", "rejected"),
    ("   ", "rejected"),
    (f"20,Al,{TS},1,1,", "rejected"),
    ("20,,junk,1,1", "rejected"),
    (f"20, Al ,{TS},1,1", "valid"),
    (f"20,NULL,{TS},1,1", "valid"),
    (f'20,"A ""B""",{TS},1,1', "valid"),
    ("20,Al,2021-2-3T4:5:6Z,1,1", "valid"),
    (f"20,Al,{TS},1", "malformed"),
    (f"20,Al,{TS},1,1,9", "malformed"),
    ("20,Al,2021-02-30T00:00:00Z,1,1", "malformed"),
    ("20,Al,2021-02-03T04:05:06.1Z,1,1", "malformed"),
    ("20,Al,2021-02-03T04:05:06+00:00,1,1", "malformed"),
    ("id,name,datetime,department_id,job_id", "malformed"),
    ("", "malformed"),
    (f"x,Al,{TS},1,1", "malformed"),
    (f"2147483648,Al,{TS},1,1", "malformed"),
    (f"7.5,Al,{TS},1,1", "malformed"),
    (f"﻿20,Al,{TS},1,1", "malformed"),
    (f"1,Ada again,{TS},1,2", "valid"),
]


def _landing(spark, extra_line: str):
    text = golden.HIRED_EMPLOYEES_CSV + extra_line + "\n"
    rows = [(1, name, i + 1, line) for name, body in (("departments.csv", golden.DEPARTMENTS_CSV),
                                                       ("jobs.csv", golden.JOBS_CSV),
                                                       ("hired_employees.csv", text))
            for i, line in enumerate(body.split("\n")[:-1])]
    return spark.createDataFrame(rows, "batch_id long, object_name string, line_no long, line string") \
        .withColumn("landed_at", F.lit("2021-12-31 00:00:00").cast("timestamp"))


@pytest.mark.parametrize("line,status", INGEST_CASES)
def test_ingest_cases(spark, scratch, line, status):
    landing = _landing(spark, line)
    summary = {r.table_name: r for r in migrate(spark, landing, os.path.join(scratch, "t")).collect()}
    employees = summary["employees"]
    if status == "malformed":
        assert employees.status == "aborted" and employees.loaded == 0
        assert loaded_rows(spark, os.path.join(scratch, "t"), "departments").count() == 0
    else:
        assert employees.status == "loaded"
        assert employees.loaded == 13 + (status == "valid")
        assert employees.rejected == 4 + (status == "rejected")


def test_loaded_values_keep_text(spark, scratch):
    landing = _landing(spark, f'20,"A ""B""",{TS},1,1')
    target = os.path.join(scratch, "t")
    migrate(spark, landing, target)
    row = loaded_rows(spark, target, "employees").where("id = 20").first()
    assert row.name == 'A "B"'


def test_on_malformed_reject_sets_malformed_lines_aside(spark, scratch):
    # made-up lines: a non-integer id (malformed) and a blank name (set aside)
    landing = _landing(spark, f"7.5,Ann,{TS},1,1\n21,,{TS},1,1")
    valid = plan_migration(landing).classified.where("status = 'valid' AND object_name = 'hired_employees.csv'")
    aborted = {r.table_name: r for r in migrate(spark, landing, os.path.join(scratch, "a")).collect()}
    assert aborted["employees"].status == "aborted" and aborted["employees"].loaded == 0
    target = os.path.join(scratch, "r")
    kept = {r.table_name: r for r in migrate(spark, landing, target, on_malformed="reject").collect()}
    assert {r.status for r in kept.values()} == {"loaded"}
    assert kept["employees"].loaded == valid.count()
    assert kept["employees"].rejected == aborted["employees"].rejected + 1
    assert loaded_rows(spark, target, "employees").count() == valid.count()
    reasons = sorted((r.raw_line.split(",")[0], r.reason, r.blank_field)
                     for r in stored_rejects(spark, target).where("table_name = 'employees'").collect()
                     if r.raw_line.split(",")[0] in ("7.5", "21"))
    assert reasons == [("21", "blank field", 2), ("7.5", "malformed", None)]
    with pytest.raises(ValueError):
        plan_migration(landing, on_malformed="skip")


def test_restart_after_stop_appends_each_batch_once(spark, scratch, data_dir):
    landing = read_landing_lines(spark, f"{data_dir}/sf0.001")
    expected = rows_of(plan_migration(landing).rows(EMPLOYEES))
    target = os.path.join(scratch, "t")
    ids = sorted(r.batch_id for r in landing.select("batch_id").distinct().collect())
    migrate(spark, landing, target, batches=ids[:1])
    partial = plan_migration(landing.where(~F.col("batch_id").isin(ids[:1])))
    write_run_data(partial, target, "run-stopped", tables=("employees",))
    assert rows_of(loaded_rows(spark, target, "employees")) != expected
    migrate(spark, landing, target)
    migrate(spark, landing, target)
    assert rows_of(loaded_rows(spark, target, "employees")) == expected
    assert migration_summary(spark, target).count() == landing.select("batch_id", "object_name").distinct().count()
    assert stored_rejects(spark, target).count() == plan_migration(landing).rejects().count()


def test_landing_files_line_numbers_across_splits(spark, scratch):
    lines = [f"{i},name {i},2021-01-01T00:00:00Z,1,1" for i in range(1, 3001)]
    folder = golden.write_delivery(os.path.join(scratch, "landing"), 7, {"hired_employees.csv": "\n".join(lines)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
        got = {(r.line_no, r.line) for r in read_landing_files(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {(i + 1, line) for i, line in enumerate(lines)}


def test_unfinished_commit_counts_for_nothing(spark, scratch, data_dir):
    landing = read_landing_lines(spark, f"{data_dir}/sf0.001")
    target = os.path.join(scratch, "t")
    expected = rows_of(migrate(spark, landing, target))
    rows = rows_of(loaded_rows(spark, target, "employees"))
    # a stop during the commit: one ledger file is missing, and the commit's own file was never made
    ledger_files = sorted(os.path.join(d, f) for d, _, names in os.walk(f"{target}/load_ledger") for f in names
                          if f.endswith(".parquet"))
    os.remove(ledger_files[0])
    for name in os.listdir(f"{target}/load_log"):
        os.remove(f"{target}/load_log/{name}")
    assert rows_of(migrate(spark, landing, target)) == expected
    assert rows_of(loaded_rows(spark, target, "employees")) == rows
