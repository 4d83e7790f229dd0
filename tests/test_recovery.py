"""Undoing, salvaging, reloading and restoring, and the log that orders events; all deliveries are made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hirebase import entrypoints as E
from hirebase.plans import backup, migrate, reset
from hirebase.schemas import HIRING_TABLES, LANDING_LINES
from hirebase.sources import loads
from hirebase.sources.tables import read_hiring_tables, read_table
from tests.conftest import rows_of

GOOD = ['1,"Ann', ' Lee",2021-02-03T04:05:06Z,1,1', "2,Bo,2021-05-03T04:05:06Z,1,2", "3,,2021-05-03T04:05:06Z,1,2"]
FILES = {
    (1, "departments.csv"): ["1,Sales", "2,Ops"], (1, "jobs.csv"): ["1,Clerk", "2,Cook"],
    (2, "hired_employees.csv"): GOOD, (3, "hired_employees.csv"): ["4,Di,2021-05-03T04:05:06Z,2,2", "x,Ed,2021-05-03T04:05:06Z,2,2", "5,Flo,,1,1"],
    (4, "hired_employees.csv"): GOOD, (5, "hired_employees.csv"): GOOD[2:],
}


def delivered(spark, *batches):
    rows = [(batch, name, i + 1, line, dt.datetime(2021, 6, batch)) for (batch, name), lines in FILES.items()
            for i, line in enumerate(lines) if not batches or batch in batches]
    return spark.createDataFrame(rows, LANDING_LINES)


def hires(spark, target):
    return sorted((r.batch_id, r.line_no, r.id) for r in migrate.loaded_rows(spark, target, "employees").collect())


def test_copies_are_taken_back_once_and_for_all(spark, scratch):
    landing = delivered(spark)
    migrate.migrate(spark, landing, scratch)
    assert hires(spark, scratch) == [(2, 1, 1), (2, 3, 2), (4, 1, 1), (4, 3, 2), (5, 1, 2)]
    rejects = migrate.stored_rejects(spark, scratch).count()
    for _ in range(2):
        migrate.undo_redelivered_loads(spark, landing, scratch)
        migrate.migrate(spark, landing, scratch)
        assert hires(spark, scratch) == [(2, 1, 1), (2, 3, 2), (5, 1, 2)]
    assert migrate.stored_rejects(spark, scratch).count() == rejects
    assert {(r.batch_id, r.status) for r in loads.ledger(spark, scratch).collect()} == {
        (1, "loaded"), (2, "loaded"), (3, "aborted"), (4, "withdrawn"), (5, "loaded")}


def test_salvage_loads_the_good_records_of_refused_batches(spark, scratch):
    landing = delivered(spark, 1, 3)
    migrate.migrate(spark, landing, scratch)
    assert [r.batch_id for r in migrate.salvage(spark, landing, scratch).collect()] == [3]
    set_aside = [(3, 2, "malformed"), (3, 3, "blank field")]
    for _ in range(2):
        assert hires(spark, scratch) == [(3, 1, 4)]
        assert sorted((r.batch_id, r.line_no, r.reason) for r in migrate.stored_rejects(spark, scratch).collect()) == set_aside
        assert migrate.salvage(spark, landing, scratch).count() == 0
        migrate.migrate(spark, landing, scratch)


def test_order_does_not_depend_on_clocks(spark, scratch, monkeypatch):
    """Names of later runs sort before earlier ones, as if their drivers' clocks were behind."""
    names = iter([f"run-{i}" for i in range(9, 0, -1)])
    monkeypatch.setattr(loads, "new_run_id", lambda: next(names))
    landing = delivered(spark, 1, 2)
    migrate.migrate(spark, landing, scratch)
    first, before = hires(spark, scratch), loads.snapshot(spark, scratch)
    reset.reset(spark, scratch)
    empty = read_hiring_tables(spark, scratch)
    assert all(df.count() == 0 and df.schema == HIRING_TABLES[name].stored for name, df in empty.items())
    for _ in range(2):
        migrate.migrate(spark, landing, scratch)
        assert hires(spark, scratch) == first
    assert hires(spark, before) == first and read_table(spark, before, "jobs").count() == 2


def test_restore_replaces_all_tables_or_none(spark, scratch, data_dir):
    folder = f"{scratch}/tables"
    for name, df in read_hiring_tables(spark, f"{data_dir}/sf0.001").items():
        backup.writable_rows(df, name).write.parquet(f"{folder}/{name}")
    before = {name: rows_of(df) for name, df in read_hiring_tables(spark, folder).items()}
    saved, _ = backup.backup(spark, read_hiring_tables(spark, folder), f"{scratch}/backups")
    partial, _ = backup.backup(spark, read_hiring_tables(spark, folder), f"{scratch}/backups", ("employees", "jobs"))
    reset.reset(spark, folder)
    with pytest.raises(backup.RestoreRefused, match="departments"):
        backup.restore(spark, partial, folder)
    assert all(df.count() == 0 for df in read_hiring_tables(spark, folder).values())
    for _ in range(2):
        restored = E.restore_tables(spark, saved, folder)
        assert {name: rows_of(df) for name, df in restored.items()} == before
    reset.reset(spark, folder)
    assert read_table(spark, folder, "employees").count() == 0


def test_reports_and_backup_show_one_state(spark, scratch):
    delivered(spark).write.parquet(f"{scratch}/landing_lines")
    stored = {"departments": [(1, "Sales"), (9, None)], "jobs": [(2, "Cook"), (2, "Cook"), (2**40, "Far")]}
    for name, rows in stored.items():
        spark.createDataFrame(rows, HIRING_TABLES[name].stored).write.parquet(f"{scratch}/{name}")
    for run in range(2):
        done = E.migrate_report_backup(spark, scratch, f"{scratch}/target", report_root=f"{scratch}/reports-{run}").collect()
        # of five hires in department 1, which is there twice, two have job 1 and three job 2, which is there three times
        assert {r.output: (r.rows, r.hires) for r in done} == {
            "quarterly_hires": (2, 2 * 2 + 3 * 2 * 3), "above_average": (1, 5 * 2), "employees": (5, None), "departments": (3, None),
            "jobs": (4, None)}


def test_landed_hires_that_never_got_in(spark):
    stored = spark.createDataFrame([(5,)], "id long")
    plan = migrate.plan_migration(delivered(spark))
    got = [tuple(r) for r in migrate.landed_hires_never_loaded(plan, stored).orderBy("id").collect()]
    assert got == [(3, 3, 3, 0, 5, 2), (4, 1, 0, 0, 3, 1)]
    assert migrate.landed_hires_never_loaded(plan, stored.where(F.lit(False))).count() == 3
