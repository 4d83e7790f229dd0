"""Profile and quality views on a small made-up company, worked out by hand.

It has a year without hires, ties, hires without a department, job or time, an
unknown department and repeated dimension rows.
"""

import datetime as dt

import pytest

from hirebase.plans import profiles, quality
from tests.conftest import rows_of

HIRES = [
    (1, dt.datetime(2019, 2, 1), 1, 1),
    (2, dt.datetime(2021, 1, 5), 1, 1),
    (3, dt.datetime(2021, 4, 5), 1, 2),
    (4, dt.datetime(2021, 4, 5), 2, 1),
    (5, dt.datetime(2021, 7, 1), 2, 1),
    (6, dt.datetime(2021, 7, 1), None, 1),
    (7, dt.datetime(2021, 8, 1), 9, 1),
    (8, None, 1, None),
    (9, dt.datetime(2022, 3, 1), 1, 1),
]


@pytest.fixture(scope="module")
def employees(spark):
    return spark.createDataFrame([(i, f"name {i}", *rest) for i, *rest in HIRES],
                                 "id long, name string, datetime timestamp_ntz, department_id long, job_id long")


@pytest.fixture(scope="module")
def departments(spark):
    return spark.createDataFrame([(1, "Ops"), (1, "Ops"), (2, " ops"), (3, "Idle")], "id long, department string")


@pytest.fixture(scope="module")
def jobs(spark):
    return spark.createDataFrame([(1, "Dev"), (2, "DBA"), (2, "DBA"), (5, "Clerk")], "id long, job string")


def in_order(df):
    return [tuple(row) for row in df.collect()]


def test_growth_compares_with_the_calendar_year_before(employees):
    assert in_order(profiles.hiring_yoy_growth(employees)) == [
        (1, 2019, 1, 0, None), (1, 2021, 2, 0, None), (1, 2022, 1, 2, -0.5), (2, 2021, 2, 0, None), (9, 2021, 1, 0, None)]


def test_tied_departments_and_jobs_share_a_rank(employees, departments, jobs):
    assert in_order(profiles.department_hiring_rank(employees, departments)) == [
        (2019, 1, 1, 1), (2021, 1, 2, 1), (2021, 2, 2, 1), (2022, 1, 1, 1)]
    assert in_order(profiles.top_jobs_per_department(employees, departments, jobs, top=1)) == [
        (1, 1, 1, 1), (1, 2, 1, 1), (2, 1, 2, 1)]


def test_shares_count_every_hire_of_the_year(employees):
    assert in_order(profiles.department_hiring_share(employees).where("year = 2021")) == [
        (2021, None, 1, 6, 1 / 6), (2021, 1, 2, 6, 2 / 6), (2021, 2, 2, 6, 2 / 6), (2021, 9, 1, 6, 1 / 6)]


def test_running_totals_go_on_across_years(employees):
    assert in_order(profiles.cumulative_quarterly_hires(employees).where("department_id = 1")) == [
        (1, 2019, 1, 1, 1), (1, 2021, 1, 1, 2), (1, 2021, 2, 1, 3), (1, 2022, 1, 1, 4)]


def test_longest_gaps(employees):
    first, second, third = (HIRES[i][1] for i in (0, 1, 3))
    assert in_order(profiles.longest_hiring_gap(employees)) == [
        (1, (second - first).total_seconds(), first, second),
        (2, (HIRES[4][1] - third).total_seconds(), third, HIRES[4][1]), (9, None, None, None)]


def test_rows_without_a_counterpart(employees, departments, jobs):
    orphans = quality.orphan_hires(employees, departments, jobs).select("id", "department_missing", "job_missing")
    assert rows_of(orphans) == [(6, True, False), (7, True, False), (8, False, True)]
    assert in_order(profiles.idle_departments(employees, departments)) == [(3, "Idle")]
    assert in_order(profiles.unused_jobs(employees, jobs)) == [(5, "Clerk")]


def test_names_collide_once_case_and_padding_are_ignored(departments, jobs):
    assert in_order(quality.department_name_collisions(departments)) == [("ops", [1, 2], [" ops", "Ops"])]
    assert in_order(quality.job_title_collisions(jobs)) == []
