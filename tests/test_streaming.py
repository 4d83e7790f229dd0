"""The streaming migration equals the batch migration, across restarts and trigger sizes."""

import os

import pytest
from pyspark.sql import functions as F

from hirebase.plans import migrate as migrate_plan
from hirebase.plans.migrate import loaded_rows, migrate, migration_summary, stored_rejects
from hirebase.streaming import migration as stream_migration
from hirebase.streaming import monitor, views
from tests import golden
from tests.conftest import rows_of


def _landing(spark):
    """Three made-up deliveries: the golden one, a clean hire file and one with a malformed line."""
    good = golden.HIRED_EMPLOYEES_CSV.replace("2021-", "2022-") + "40,Uma,2022-11-20T08:00:00Z,3,1\n"
    bad = "30,Ray,2021-08-01T10:00:00Z,2,1\n31,Sam,2021-08-02T10:00:00Z,1,\n32,Tom,2021-02-30T10:00:00Z,1,1\n"
    parts = [(1, "2021-12-01 10:00:00", golden.DEPARTMENTS_CSV, "departments.csv"),
             (1, "2021-12-01 10:00:00", golden.JOBS_CSV, "jobs.csv"),
             (1, "2021-12-01 10:00:00", golden.HIRED_EMPLOYEES_CSV, "hired_employees.csv"),
             (2, "2022-12-01 10:00:00", good, "hired_employees.csv"),
             (3, "2023-01-01 10:00:00", bad, "hired_employees.csv")]
    rows = [(b, name, i + 1, line, ts) for b, ts, text, name in parts
            for i, line in enumerate(text.split("\n")[:-1])]
    return spark.createDataFrame(rows, "batch_id long, object_name string, line_no long, line string, ts string") \
        .withColumn("landed_at", F.col("ts").cast("timestamp")).drop("ts")


def _deliver(landing, source, files):
    keys = landing.select("landed_at", "batch_id", "object_name").distinct().orderBy(
        "landed_at", "batch_id", "object_name").collect()
    for i in files:
        k = keys[i]
        part = landing.where((F.col("batch_id") == k.batch_id) & (F.col("object_name") == k.object_name))
        part.coalesce(1).write.parquet(f"{source}-staging/{i:03d}")
        for name in os.listdir(f"{source}-staging/{i:03d}"):
            if name.endswith(".parquet"):
                os.makedirs(source, exist_ok=True)
                os.link(f"{source}-staging/{i:03d}/{name}", f"{source}/{i:03d}.parquet")
                os.utime(f"{source}/{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return len(keys)


@pytest.mark.parametrize("files_per_trigger", [1, None])
def test_stream_equals_batch_across_restart(spark, scratch, files_per_trigger):
    landing = _landing(spark)
    batch_target = os.path.join(scratch, "batch")
    expected_summary = rows_of(migrate(spark, landing, batch_target))
    source, target, checkpoint = (os.path.join(scratch, n) for n in ("source", "target", "checkpoint"))
    derived = views.all_views()
    for files in ([0, 1], [2, 3, 4]):
        _deliver(landing, source, files)
        stream = stream_migration.read_landing_stream(spark, source, files_per_trigger)
        stream_migration.start(stream, target, checkpoint, derived).awaitTermination()
    # the last batch cannot be proven complete until the input is known to be over
    assert {r.batch_id for r in migration_summary(spark, target).collect()} == {1, 2}
    stream_migration.finish(spark, target, derived)
    assert rows_of(migration_summary(spark, target)) == expected_summary
    for table in ("employees", "departments", "jobs"):
        assert rows_of(loaded_rows(spark, target, table)) == rows_of(loaded_rows(spark, batch_target, table))
    assert rows_of(stored_rejects(spark, target)) == rows_of(stored_rejects(spark, batch_target))
    first = {r.id: r.batch_id for r in views.first_landing_per_id(spark, target).collect()}
    assert first[1] == 1 and first[13] == 1 and 30 not in first
    daily = {(str(r.day), r.department_id): (r.hires, r.late) for r in
             views.daily_hires_with_lateness(spark, target).collect()}
    assert daily[("2021-01-01", 1)] == (0, 1) and daily[("2022-11-20", 3)] == (1, 0)
    assert daily[("2022-02-10", 2)] == (0, 1)


def test_a_load_counts_the_lines_of_its_batches_once(spark, scratch, monkeypatch):
    landing, read = _landing(spark), spark.sparkContext.accumulator(0)

    @F.udf("long")
    def seen(batch_id):
        read.add(1)
        return batch_id

    expected = rows_of(migrate(spark, landing, os.path.join(scratch, "plain")))
    watched = landing.withColumn("batch_id", seen.asNondeterministic()("batch_id"))
    assert rows_of(migrate(spark, watched, os.path.join(scratch, "watched"))) == expected
    # to count the lines of each batch, to look for open quotes, and to load
    assert read.value == 3 * landing.count()

    def counted_again(lines):
        raise AssertionError("staged lines are counted when they are staged")

    monkeypatch.setattr(migrate_plan, "batch_lines", counted_again)
    source, target = os.path.join(scratch, "source"), os.path.join(scratch, "target")
    landing.write.parquet(source)
    stream_migration.start(stream_migration.read_landing_stream(spark, source), target, f"{target}-checkpoint").awaitTermination()
    stream_migration.finish(spark, target)
    assert rows_of(migration_summary(spark, target)) == expected


def test_staged_lines_of_a_few_batches_are_filtered_in_the_scan(spark, scratch):
    landing = _landing(spark)
    stream_migration.stage(landing.where("batch_id < 3"), scratch, 0)
    stream_migration.stage(landing.where("batch_id > 1"), scratch, 1)
    for ids in ([2], [1, 3], [3]):
        wanted = spark.createDataFrame([(i,) for i in ids], "batch_id long")
        found = stream_migration.staged_lines(spark, scratch, wanted, 1)
        twice = landing.where("batch_id = 2").union(landing)
        assert rows_of(found.select(landing.columns)) == rows_of(twice.where(F.col("batch_id").isin(ids)))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert f"GreaterThanOrEqual(batch_id,{ids[0]})" in plan and f"LessThanOrEqual(batch_id,{ids[-1]})" in plan
    assert stream_migration.staged_lines(spark, scratch, spark.createDataFrame([(9,)], "batch_id long"), 1) is None


@pytest.mark.parametrize("compact_between", [False, True])
def test_reject_monitor_counts_per_hour(spark, scratch, compact_between):
    landing = _landing(spark)
    source, output, checkpoint = (os.path.join(scratch, n) for n in ("source", "out", "checkpoint"))
    for files in ([0, 1, 2], [3, 4]):
        _deliver(landing, source, files)
        monitor.start(stream_migration.read_landing_stream(spark, source, 1), output, checkpoint).awaitTermination()
        if compact_between:
            upto = monitor.compact(spark, output)
            assert upto is not None and monitor.compact(spark, output) == upto
    got = {(r.object_name, str(r.hour)): (r.lines, r.rejected, r.malformed)
           for r in monitor.current(spark, output).collect()}
    assert got[("hired_employees.csv", "2021-12-01 10:00:00")] == (17, 4, 0)
    assert got[("hired_employees.csv", "2023-01-01 10:00:00")] == (3, 1, 1)
    assert got[("departments.csv", "2021-12-01 10:00:00")] == (6, 1, 0)


def test_files_that_land_after_their_batch_was_judged(spark, scratch):
    landing = _landing(spark)
    # batch 1's hire file comes last, after batches 2 and 3 have landed
    late = (F.col("batch_id") == 1) & (F.col("object_name") == "hired_employees.csv")
    expected = os.path.join(scratch, "batch")
    migrate(spark, landing, expected)
    source, target, checkpoint, output = (os.path.join(scratch, n) for n in ("source", "target", "checkpoint", "out"))
    for part in (landing.where(~late), landing.where(late)):
        part.write.mode("append").parquet(source)
        stream = stream_migration.read_landing_stream(spark, source)
        stream_migration.start(stream, target, checkpoint, views.all_views()).awaitTermination()
        monitor.start(stream_migration.read_landing_stream(spark, source), output, f"{output}-checkpoint").awaitTermination()
    stream_migration.finish(spark, target, views.all_views())
    assert rows_of(migration_summary(spark, target)) == rows_of(migration_summary(spark, expected))
    assert rows_of(loaded_rows(spark, target, "employees")) == rows_of(loaded_rows(spark, expected, "employees"))
    # the monitor counts the late lines too, though they are more than a year behind
    assert sum(r.lines for r in monitor.current(spark, output).collect()) == landing.count()
