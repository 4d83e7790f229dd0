"""Changes between monthly issues of the quarterly report; the delivery is made up for the test."""

import datetime as dt

from hirebase.operators.classify import classify_lines
from hirebase.plans import migrate, reports, restatements
from hirebase.schemas import HIRING_TABLES, LANDING_LINES

DELIVERY = [
    (1, "hired_employees.csv", dt.datetime(2021, 3, 9), ["1,Ann,2021-02-03T04:05:06Z,1,1", "2,Bo,2021-02-03T04:05:06Z,2,1", "3,Cy,2020-02-03T04:05:06Z,1,1"]),
    (2, "hired_employees.csv", dt.datetime(2021, 5, 1), ["4,Di,2021-03-31T23:59:59Z,1,1"]),  # lands at the very start of a month
    (3, "departments.csv", dt.datetime(2021, 5, 1, 0, 0, 1), ["2,Ops", "1,"]),  # shows a hire that was there already
    (4, "hired_employees.csv", dt.datetime(2021, 6, 2), ["5,Ed,2021-02-03T04:05:06Z,1,1", "x,Flo,2021-02-03T04:05:06Z,1,1"]),  # refused
]


def test_each_issue_shows_what_loaded_before_it(spark):
    landing = spark.createDataFrame([(batch, name, i + 1, line, at) for batch, name, at, lines in DELIVERY for i, line in enumerate(lines)],
                                    LANDING_LINES)
    stored = {"employees": [(9, "Gil", dt.datetime(2021, 1, 1), 1, 1)], "departments": [(1, "Sales")], "jobs": [(1, None), (1, None)]}
    tables = {name: spark.createDataFrame(rows, HIRING_TABLES[name].stored) for name, rows in stored.items()}
    plan = migrate.plan_migration(landing)
    changes = restatements.quarterly_report_restatements(tables, plan, landing).collect()
    # the job is stored twice, so each hire counts twice
    assert sorted(map(tuple, changes)) == [
        (dt.date(2021, 4, 1), "Sales", None, 1, 2, 4),
        (dt.date(2021, 6, 1), "Ops", None, 1, 0, 2),
        (dt.date(2021, 6, 1), "Sales", None, 1, 4, 6)]
    last = reports.quarterly_hires(*migrate.tables_after_load(tables, plan).values())
    assert {(r.department, r.Q1) for r in last.collect()} == {("Sales", 6), ("Ops", 2)}
    assert restatements.quarterly_report_restatements(tables, migrate.plan_migration(landing.limit(0)), landing.limit(0)).count() == 0


def test_hires_are_counted_and_batches_judged_in_one_pass(spark):
    landing = spark.createDataFrame([(batch, name, i + 1, line, at) for batch, name, at, lines in DELIVERY for i, line in enumerate(lines)],
                                    LANDING_LINES)
    passes = spark.sparkContext.accumulator(0)
    counted = landing.rdd.map(lambda row: passes.add(1) or row).toDF(landing.schema)
    plan = migrate.MigrationPlan(classify_lines(counted))
    before = passes.value
    counts = plan.hire_counts(2021)
    assert sorted(map(tuple, counts.collect())) == [(1, 1, 1, 1, 1), (1, 2, 1, 1, 1), (2, 1, 1, 1, 1)]
    assert {r.batch_id: r.malformed_lines for r in plan.verdicts.collect()} == {1: 0, 2: 0, 3: 0, 4: 1}
    assert passes.value - before == landing.count()
