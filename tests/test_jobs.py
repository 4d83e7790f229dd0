"""Reset of a migration target, in-place merge safety and backup isolation."""

import os

import pytest
from pyspark.sql import functions as F

from hirebase import entrypoints as E
from hirebase.plans import backup as backup_plan
from hirebase.plans.migrate import loaded_rows, migrate
from hirebase.plans.reset import reset
from hirebase.plans.upsert import replace_table
from hirebase.sources.landing import read_landing_files
from hirebase.sources.tables import read_table
from tests import golden
from tests.conftest import rows_of


def test_reset_of_a_migration_target_and_reload(spark, scratch):
    landing = read_landing_files(spark, golden.write_delivery(os.path.join(scratch, "landing")))
    target = os.path.join(scratch, "target")
    migrate(spark, landing, target)
    got = {(r.table_name, r.rows_before, r.rows_after) for r in reset(spark, target).collect()}
    assert got == {("jobs", 3, 0), ("departments", 5, 0), ("employees", 13, 0)}
    again = {(r.table_name, r.rows_before, r.rows_after) for r in reset(spark, target).collect()}
    assert again == {("jobs", 0, 0), ("departments", 0, 0), ("employees", 0, 0)}
    assert loaded_rows(spark, target, "employees").count() == 0
    assert read_table(spark, target, "employees").dtypes == [
        ("id", "bigint"), ("name", "string"), ("datetime", "timestamp_ntz"), ("department_id", "bigint"), ("job_id", "bigint")]
    migrate(spark, landing, target)
    assert [read_table(spark, target, t).count() for t in ("employees", "departments", "jobs")] == [13, 5, 3]


def test_reset_refuses_other_tables(spark, scratch):
    with pytest.raises(ValueError):
        reset(spark, scratch, names=("landing_lines",))


def test_merge_replaces_table_in_place(spark, scratch, data_dir):
    table = os.path.join(scratch, "employees")
    spark.read.parquet(f"{data_dir}/sf0.001/employees.parquet").write.parquet(table)
    tables = {"employees": table, "landing_lines": f"{data_dir}/sf0.001/landing_lines.parquet"}
    merged = rows_of(E.upsert_employees_from_landing(spark, tables, target=table))
    assert merged == rows_of(spark.read.parquet(table))
    # merging the same landing again changes nothing
    again = rows_of(E.upsert_employees_from_landing(spark, tables, target=table))
    assert again == merged


def test_failed_merge_leaves_table_unchanged(spark, scratch):
    table = os.path.join(scratch, "t")
    spark.range(5).write.parquet(table)
    failing = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("made-up failure")))
                                    .otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        replace_table(spark, failing, table)
    assert sorted(r.id for r in spark.read.parquet(table).collect()) == [0, 1, 2, 3, 4]


def test_refused_backup_keeps_previous_backup(spark, scratch):
    good = {
        "employees": spark.createDataFrame([(1, "Ada", None, 1, 1)], "id long, name string, "
                                           "datetime timestamp_ntz, department_id long, job_id long")
        .withColumn("datetime", F.expr("TIMESTAMP_NTZ'2021-01-01 00:00:00'")),
        "departments": spark.createDataFrame([(1, "Engineering")], "id long, department string"),
        "jobs": spark.createDataFrame([(1, "Analyst")], "id long, job string"),
    }
    root = os.path.join(scratch, "backups")
    first, _ = backup_plan.backup(spark, good, root)
    bad = {**good, "departments": spark.createDataFrame([(1, None), (3000000000, "Big")], "id long, department string")}
    with pytest.raises(backup_plan.BackupRefused) as refused:
        backup_plan.backup(spark, bad, root)
    assert [(t, w) for t, _, _, w in refused.value.report] == [("employees", True), ("departments", False),
                                                              ("jobs", False)]
    assert refused.value.report[1][2] == 2
    assert backup_plan.read_backup(spark, first, "departments").collect() == good["departments"].collect()
    with pytest.raises(ValueError):
        backup_plan.backup(spark, good, root, names=("employees", "landing_lines"))


def test_table_is_put_back_when_the_second_move_fails(spark, scratch, monkeypatch):
    from hirebase.sources import fs
    table, move = os.path.join(scratch, "t"), fs.rename
    spark.range(5).write.parquet(table)

    def failing(session, source, destination):
        if ".staged-" in source:
            raise OSError("made-up failure")
        move(session, source, destination)

    monkeypatch.setattr(fs, "rename", failing)
    with pytest.raises(OSError):
        replace_table(spark, spark.range(9), table)
    assert spark.read.parquet(table).count() == 5


def test_table_missing_after_a_stop_is_recovered(spark, scratch):
    from hirebase.plans.upsert import recover_table
    table = os.path.join(scratch, "t")
    spark.range(5).write.parquet(f"{table}.replaced-20210101T000000-00000000")
    recover_table(spark, table)
    assert spark.read.parquet(table).count() == 5


def test_reports_on_a_target_ignore_a_stopped_run(spark, scratch):
    from hirebase.plans.migrate import plan_migration, write_run_data
    landing = read_landing_files(spark, golden.write_delivery(os.path.join(scratch, "landing")))
    clean, stopped = os.path.join(scratch, "clean"), os.path.join(scratch, "stopped")
    migrate(spark, landing, clean)
    write_run_data(plan_migration(landing), stopped, "run-stopped")
    migrate(spark, landing, stopped)
    for report in (E.hires_per_year, E.quarterly_hires_all_years, E.departments_above_average_all_years):
        assert rows_of(report(spark, stopped)) == rows_of(report(spark, clean))
    copies = [backup_plan.backup(spark, E.read_hiring_tables(spark, t), os.path.join(scratch, "b"))[0] for t in (stopped, clean)]
    assert rows_of(backup_plan.read_backup(spark, copies[0], "employees")) == rows_of(
        backup_plan.read_backup(spark, copies[1], "employees"))
