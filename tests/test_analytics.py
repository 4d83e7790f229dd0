"""Approximate, graph and forecasting queries against brute-force statements."""

import collections
import datetime as dt

import duckdb
import pytest

from hirebase import entrypoints as E
from hirebase.plans.forecast import hires_forecast_next_quarter
from hirebase.plans.identity import employee_identity_clusters


def _employees(folder):
    return duckdb.sql(f"SELECT id, name, datetime, department_id, job_id FROM '{folder}/employees.parquet'").fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_names_within_bounds(spark, data_dir, folder):
    exact = collections.defaultdict(set)
    for _, name, _, dep, _ in _employees(f"{data_dir}/{folder}"):
        exact[dep]
        if name is not None:
            exact[dep].add(name)
    got = {r.department_id: r.distinct_names
           for r in E.approx_distinct_names_per_department(spark, f"{data_dir}/{folder}").collect()}
    assert set(got) == set(exact)
    for dep, names in exact.items():
        n = len(names)
        assert got[dep] == n if n < 100 else abs(got[dep] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_median_rank_within_tolerance(spark, data_dir, folder):
    times = collections.defaultdict(list)
    for _, _, t, dep, _ in _employees(f"{data_dir}/{folder}"):
        if t is not None and dep is not None:
            times[dep].append(t)
    got = {r.department_id: r.median_hire for r in E.approx_median_hire_time(spark, f"{data_dir}/{folder}").collect()}
    assert set(got) == set(times)
    for dep, values in times.items():
        values.sort()
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == got[dep]]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_key = {}
    for i, *_ in rows:
        parent.setdefault(i, i)
    for i, name, t, *_ in rows:
        if name is None or t is None or not name.strip():
            continue
        key = (name.strip().lower(), t)
        if key in first_by_key:
            a, b = find(i), find(first_by_key[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_by_key[key] = i
    roots = {i: find(i) for i in parent}
    sizes = collections.Counter(roots.values())
    return {i: (r, sizes[r]) for i, r in roots.items()}


def test_identity_clusters_small_chain(spark):
    t = dt.datetime(2021, 1, 1, 9)
    # Made-up rows: 5-3 share a folded name and time, 3-9 another, so 3, 5 and 9
    # form one cluster through two hops; 7 repeats its own id only.
    rows = [(5, "Ann Lee", t, 1, 1), (3, " ann lee\t", t, 2, 1), (3, "Bo", t, 2, 1), (9, "BO", t, 4, 4),
            (7, "Cy", t, 1, 1), (7, "Cy", None, 1, 1), (11, "  ", t, 1, 1), (12, "　", t, 1, 1),
            (13, None, t, 1, 1)]
    df = spark.createDataFrame(rows, "id long, name string, datetime timestamp_ntz, department_id long, job_id long")
    got = {r.id: (r.cluster_id, r.cluster_ids) for r in employee_identity_clusters(df).collect()}
    assert got == _union_find_clusters(rows)
    assert got[9] == (3, 3)


def test_identity_clusters_match_union_find(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {r.id: (r.cluster_id, r.cluster_ids) for r in E.employee_identity_clusters(spark, folder).collect()}
    assert got == _union_find_clusters(_employees(folder))


def test_forecast_and_its_test_on_a_hand_worked_history(spark):
    # Made-up history: department 1 hires 10, 20, 40 in three quarters, department 2 has 5 in the first.
    rows, n = [], 0
    for month, department, hires in ((1, 1, 10), (4, 1, 20), (7, 1, 40), (1, 2, 5)):
        for _ in range(hires):
            n += 1
            rows.append((n, "x", dt.datetime(2020, month, 15), department, 1))
    rows.append((n + 1, "no time", None, 1, 1))
    employees = spark.createDataFrame(rows, "id long, name string, datetime timestamp_ntz, department_id long, job_id long")
    departments = spark.createDataFrame([(1, "A"), (1, "A"), (2, "B"), (3, "C")], "id long, department string")
    got = {r.department_id: r for r in hires_forecast_next_quarter(employees, departments).collect()}
    assert {(r.year, r.quarter) for r in got.values()} == {(2020, 4)} and set(got) == {1, 2, 3}
    assert got[1].forecast == pytest.approx((40 + 20 / 2 + 10 / 4) / 1.75)
    assert got[2].forecast == pytest.approx(5 / 4 / 1.75) and got[3].forecast == 0
    assert (got[1].test_hires, got[1].previous_hires) == (40, 20)
    assert got[1].test_forecast == pytest.approx((20 + 10 / 2) / 1.5)
    # the forecast made just before the busiest quarter is the tested one
    earlier = hires_forecast_next_quarter(employees, departments, last_quarter=2020 * 4 + 1).collect()
    assert {r.department_id: r.forecast for r in earlier} == {k: r.test_forecast for k, r in got.items()}
    assert hires_forecast_next_quarter(employees.limit(0), departments).count() == 0


def test_forecast_is_near_a_held_out_quarter(spark, data_dir):
    from hirebase import entrypoints
    rows = entrypoints.hires_forecast_next_quarter(spark, f"{data_dir}/sf0.01").collect()
    error = sum(abs(r.test_forecast - r.test_hires) for r in rows) / len(rows)
    naive = sum(abs(r.previous_hires - r.test_hires) for r in rows) / len(rows)
    assert error <= 2 * naive + 1


def test_approximate_names_count_an_empty_one(spark):
    from hirebase.plans.sketches import approx_distinct_names_per_department
    rows = spark.createDataFrame([("", 1), ("a", 1), ("b", 1), ("b", 1), (None, 1)], "name string, department_id long")
    assert approx_distinct_names_per_department(rows).first().distinct_names == 3


def test_a_long_chain_is_one_component(spark):
    from hirebase.operators.components import min_label_components
    nodes = spark.range(301).withColumnRenamed("id", "node")
    links = nodes.where("node < 300").selectExpr("node as key", "explode(array(node, node + 1)) as node")
    labels = min_label_components(nodes, links.select("node", "key")).collect()
    assert len(labels) == 301 and {r.label for r in labels} == {0}


def test_versions_carry_their_validity(spark):
    from hirebase.plans.upsert import employee_change_history
    rows = [(1, "A", 1, 1), (1, "A", 2, 1), (1, "B", 3, 1), (1, "A", 4, 1)]  # made-up landings of one id
    landed = spark.createDataFrame(rows, "id long, name string, batch_id long, line_no long").selectExpr(
        "id", "name", "TIMESTAMP_NTZ'2021-01-01 00:00:00' datetime", "1L department_id", "1L job_id",
        "timestamp_seconds(batch_id) landed_at", "batch_id", "line_no")
    got = [(r.name, r.valid_from.second, r.valid_to and r.valid_to.second, r.is_current)
           for r in employee_change_history(landed).orderBy("version_no").collect()]
    assert got == [("A", 1, 3, False), ("B", 3, 4, False), ("A", 4, None, True)]


def test_redelivered_batches_exact(spark):
    from hirebase.plans.landing import redelivered_batches
    base = ["1,A,2021-01-01T00:00:00Z,1,1", "2,B,2021-01-02T00:00:00Z,1,1", "3,C,2021-01-03T00:00:00Z,1,1"]
    # Made-up deliveries: 2 and 5 copy 1; 3 differs in one line; 4 has the lines in
    # another order; 6 and 7 land at the same instant with equal files.
    files = {1: ("2021-01-01", base), 2: ("2021-02-01", base), 3: ("2021-03-01", base[:2] + ["3,C,x,1,1"]),
             4: ("2021-04-01", [base[1], base[0], base[2]]), 5: ("2021-05-01", base),
             6: ("2021-06-01", ["9,Z,2021-01-01T00:00:00Z,1,1"]), 7: ("2021-06-01", ["9,Z,2021-01-01T00:00:00Z,1,1"])}
    rows = [(b, "hired_employees.csv", i + 1, line, ts) for b, (ts, lines) in files.items()
            for i, line in enumerate(lines)]
    landing = spark.createDataFrame(rows, "batch_id long, object_name string, line_no long, line string, ts string") \
        .selectExpr("batch_id", "object_name", "line_no", "line", "CAST(ts AS TIMESTAMP) AS landed_at")
    got = {(r.batch_id, r.copy_of, r.lines) for r in redelivered_batches(landing).collect()}
    assert got == {(2, 1, 3), (5, 1, 3), (7, 6, 1)}


@pytest.mark.parametrize("chunk_lines", [1_000_000, 3, 1])
def test_change_history_across_batches_matches_brute_force(spark, chunk_lines):
    from hirebase.plans.upsert import employee_change_history
    import random
    rnd = random.Random(7)
    base = dt.datetime(2022, 1, 1)
    # Made-up landed lines: a few ids, values flipping between versions (a NULL
    # name among them) and back, spread over batches that land in an order
    # different from their ids; small chunk sizes split an id's lines of one file.
    rows = []
    landed_at = {b: dt.datetime(2022, 1, 1) + dt.timedelta(days=(b * 7) % 11) for b in range(1, 9)}
    for b in range(1, 9):
        for line_no in range(1, 13):
            i = rnd.choice([1, 2, 3])
            name = rnd.choice(["Ann", "Bea", None])
            rows.append((i, name, base, 1, rnd.choice([1, 2]), landed_at[b], b, line_no))
    schema = ("id int, name string, datetime timestamp_ntz, department_id int, job_id int, landed_at timestamp, "
              "batch_id long, line_no long")
    df = spark.createDataFrame(rows, schema)
    got = sorted((r.id, r.version_no, r.name, r.job_id, r.is_current) for r in employee_change_history(df, chunk_lines).collect())
    expected = []
    for i in (1, 2, 3):
        lines = sorted((r for r in rows if r[0] == i), key=lambda r: (r[5], r[6], r[7]))
        versions = []
        for r in lines:
            if not versions or versions[-1] != (r[1], r[4]):
                versions.append((r[1], r[4]))
        expected += [(i, n + 1, name, job, n == len(versions) - 1) for n, (name, job) in enumerate(versions)]
    assert got == sorted(expected)
