"""Landed lines as records against Python's csv module over whole files; the files are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from hirebase.operators import records
from hirebase.operators.classify import bind_rows, classify_lines, without_spent_text
from hirebase.schemas import DEPARTMENTS, EMPLOYEES
from hirebase.sources.landing import read_landing_lines
from tests import line_rules

SCHEMA = "batch_id long, object_name string, line_no long, line string"
PARTS = ['"', '""', ",", "a", " ", "", '"x"', "7", '7,"Ann', 'Lee",2021-2-3T4:5:6z,1,2', '7,"A, B",2021-02-03T04:05:06Z,1,2']
TIMES = ["2021-02-03T04:05:06Z", "2021-2- 3t4:5:6z", "٢٠٢١-2-٣0T1:1:1Z", "2021-1-٣1T1:1:1Z", "2021-1-1٣T٠1:1:1Z", "𝟚𝟘𝟚𝟙-1-1T1:1:1Z",
         "2021-00-01T1:1:1Z", "0000-1-1T1:1:1Z", "2021-02-30T1:1:1Z", "2021-1-1T24:0:0Z", "2021-1-1T1:1:1Z ", "2021-1-1T1:1:60Z"]


def found(lines, **sizes):
    rows = classify_lines(lines, **sizes).select("batch_id", "object_name", "line_no", "status", "field_count", "hire_time", "blank_field")
    return {tuple(r)[:3]: tuple(r)[3:] for r in rows.collect()}


def expected(rows):
    files = {}
    for batch, name, number, line in sorted(rows):
        files.setdefault((batch, name), []).append((number, line))
    return {(*file, number): judged for file, lines in files.items()
            for (number, _), judged in zip(lines, line_rules.classify_file(file[1], [line for _, line in lines]), strict=True)}


@pytest.mark.parametrize("chunk_lines", [1, 3, 65_536])
def test_records_are_those_of_the_csv_module(spark, chunk_lines):
    draw = random.Random(5)
    rows = [(batch, "hired_employees.csv", 2 * number, "".join(draw.choices(PARTS, k=draw.randrange(4))))
            for batch in range(300) for number in range(draw.randrange(1, 25))]
    rows += [(-1, "jobs.csv", i, line) for i, line in enumerate(['1,"two', 'lines"', "", "2,plain", '3,"open', "", "to the end"])]
    lines = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert found(lines, chunk_lines=chunk_lines, max_chunks=1000) == expected(rows)


def test_hire_times_that_loads_accept(spark):
    rows = [(1, "hired_employees.csv", i, f"7,Ann,{time},1,2") for i, time in enumerate(TIMES)]
    assert found(spark.createDataFrame(rows, SCHEMA)) == expected(rows)


def test_a_record_over_two_lines_is_one_row(spark):
    rows = [(1, "hired_employees.csv", 1, '7,"Ann'), (1, "hired_employees.csv", 2, ' Lee",2021-02-03T04:05:06Z,1,2')]
    bound = bind_rows(classify_lines(spark.createDataFrame(rows, SCHEMA)), EMPLOYEES, ["line_no"]).collect()
    assert [(r.line_no, r.id, r.name) for r in bound] == [(1, 7, "Ann Lee")]


def test_only_files_with_an_open_quote_are_gone_through_in_order(spark, monkeypatch):
    rows = [(1, "jobs.csv", 1, '1,"Cook'), (1, "jobs.csv", 2, 'ing"'), (2, "jobs.csv", 1, '1,"Cook"'), (3, "jobs.csv", 1, "1,Cook")]
    chained, open_chunks = [], records.open_chunks

    def noted(lines, *sizes):
        chained.extend(r.batch_id for r in lines.collect())
        return open_chunks(lines, *sizes)

    monkeypatch.setattr(records, "open_chunks", noted)
    assert found(spark.createDataFrame(rows, SCHEMA)) == expected(rows)
    assert chained == [1, 1]


def test_lines_kept_for_loading_give_the_same_rows_without_their_text(spark):
    rows = [(1, "hired_employees.csv", 1, '7,"Ann'), (1, "hired_employees.csv", 2, ' Lee",2021-02-03T04:05:06Z,1,2'),
            (1, "hired_employees.csv", 3, "8,Bo,2021-02-03T04:05:06Z,,2"), (1, "departments.csv", 1, "1,Sales"), (1, "departments.csv", 2, "x,Ops")]
    classified = classify_lines(spark.createDataFrame(rows, SCHEMA))
    kept = without_spent_text(classified)
    for table in (EMPLOYEES, DEPARTMENTS):
        assert bind_rows(kept, table, ["line_no"]).collect() == bind_rows(classified, table, ["line_no"]).collect() != []
    assert {r.line for r in kept.collect()} == {None, "8,Bo,2021-02-03T04:05:06Z,,2", "x,Ops"}


def test_an_endless_record_is_malformed_and_the_lines_before_it_are_not(spark):
    rows = [(1, "jobs.csv", 0, "1,plain"), (1, "jobs.csv", 1, '2,"open'), *((1, "jobs.csv", i, "x") for i in range(2, 40))]
    got = found(spark.createDataFrame(rows, SCHEMA), chunk_lines=4, max_chunks=3)
    assert got.pop((1, "jobs.csv", 0))[0] == "valid" and {status for status, *_ in got.values()} == {"malformed"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_tables_are_classified_as_the_csv_module_reads_them(spark, data_dir, folder):
    lines = read_landing_lines(spark, f"{data_dir}/{folder}").drop("landed_at")
    assert found(lines) == expected([tuple(r) for r in lines.select(*(F.col(c) for c in SCHEMA.replace(",", "").split()[::2])).collect()])


def test_lines_of_other_files_are_not_read(spark, scratch):
    # a made-up quote that its file's last line leaves open
    rows = [(1, "hired_employees.csv", 1, '7,"Ann'), (2, "hired_employees.csv", 1, "7,Ann,2021-02-03T04:05:06Z,1,2"), (2, "jobs.csv", 1, "1,Cook")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/lines")
    jobs = classify_lines(spark.read.parquet(f"{scratch}/lines")).where("object_name = 'jobs.csv'")
    plan = jobs._jdf.queryExecution().executedPlan().toString()
    scans = [part.splitlines()[0] for part in plan.split("FileScan parquet")[1:]]
    assert scans and all("EqualTo(object_name,jobs.csv)" in scan for scan in scans)
    assert [(r.batch_id, r.status) for r in jobs.collect()] == [(2, "valid")]
