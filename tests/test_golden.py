import os

import pytest

from hirebase.plans import backup as backup_plan
from hirebase.plans import reports
from hirebase.plans.migrate import committed_tables, migrate, stored_rejects
from hirebase.plans.reset import reset
from hirebase.sources.landing import read_landing_files
from tests import golden


@pytest.fixture
def loaded(spark, scratch):
    landing = read_landing_files(spark, golden.write_delivery(os.path.join(scratch, "landing")))
    target = os.path.join(scratch, "target")
    summary = migrate(spark, landing, target)
    return landing, target, summary


def test_golden_load_summary(spark, loaded):
    _, target, summary = loaded
    assert {(r.table_name, r.loaded, r.rejected, r.status) for r in summary.collect()} == golden.SUMMARY
    rejects = stored_rejects(spark, target).collect()
    assert sorted((r.table_name, r.blank_field) for r in rejects) == [
        ("departments", 2), ("employees", 2), ("employees", 3), ("employees", 4), ("employees", 5), ("jobs", 1)]
    assert {r.raw_line for r in rejects if r.table_name == "employees"} >= {'16,"Oz, Pat",2021-05-05T05:05:05Z, ,1'}


def test_golden_reports_in_order(spark, loaded):
    _, target, _ = loaded
    t = committed_tables(spark, target)
    q = reports.quarterly_hires(t["employees"], t["departments"], t["jobs"], 2021)
    assert [tuple(r) for r in q.collect()] == golden.QUARTERLY_2021
    a = reports.departments_above_average(t["employees"], t["departments"], 2021)
    assert [tuple(r) for r in a.collect()] == golden.ABOVE_AVERAGE_2021


def test_golden_reports_under_another_session_zone(spark, loaded):
    _, target, _ = loaded
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        t = committed_tables(spark, target)
        q = reports.quarterly_hires(t["employees"], t["departments"], t["jobs"], 2021)
        assert [tuple(r) for r in q.collect()] == golden.QUARTERLY_2021
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_golden_backup_round_trip_and_reset(spark, loaded, scratch):
    _, target, _ = loaded
    t = committed_tables(spark, target)
    folder, report = backup_plan.backup(spark, t, os.path.join(scratch, "backups"))
    assert {(r.table_name, r.rows, r.blocking_rows, r.written) for r in report.collect()} == {
        ("employees", 13, 0, True), ("departments", 5, 0, True), ("jobs", 3, 0, True)}
    for name, df in t.items():
        back = backup_plan.read_backup(spark, folder, name)
        assert sorted(back.collect()) == sorted(df.collect())
    header = open(next(os.path.join(dp, f) for dp, _, fs in os.walk(f"{folder}/employees")
                       for f in fs if f.endswith(".avro")), "rb").read(2000)
    assert b'"name":"Employee"' in header and b"timestamp-micros" in header

    tables = os.path.join(scratch, "tables")
    for name, df in t.items():
        df.write.parquet(f"{tables}/{name}")
    first = {(r.table_name, r.rows_before, r.rows_after) for r in reset(spark, tables).collect()}
    assert first == {("jobs", 3, 0), ("departments", 5, 0), ("employees", 13, 0)}
    second = {(r.table_name, r.rows_before, r.rows_after) for r in reset(spark, tables).collect()}
    assert second == {("jobs", 0, 0), ("departments", 0, 0), ("employees", 0, 0)}
    assert spark.read.parquet(f"{tables}/employees").schema == t["employees"].schema
