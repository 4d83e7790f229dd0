"""Laws that hold for any input: counts add up, partitioning changes nothing, catalog tables reset."""

import datetime as dt
import os

from pyspark.sql import functions as F

from hirebase.plans import reports
from hirebase.plans.landing import classify_landing_lines
from hirebase.plans.migrate import plan_migration
from hirebase.plans.reset import reset
from hirebase.sources.landing import read_landing_lines
from hirebase.sources.tables import read_hiring_tables
from tests.conftest import rows_of


def test_summary_accounts_for_every_line(spark, data_dir):
    landing = read_landing_lines(spark, f"{data_dir}/odd")
    plan = plan_migration(landing)
    summary = plan.summary().groupBy("batch_id", "table_name").agg(F.sum("loaded").alias("l"),
                                                                    F.sum("rejected").alias("r"))
    lines = plan.classified.groupBy("batch_id", "table_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "malformed").alias("m"),
        F.count_if(F.col("status") == "valid").alias("v"))
    for r in summary.join(lines, ["batch_id", "table_name"]).collect():
        assert r.r + r.v + r.m == r.n
        assert r.l in (0, r.v)


def test_quarters_add_up_to_the_joined_hires(spark, data_dir):
    t = read_hiring_tables(spark, f"{data_dir}/odd")
    q = reports.quarterly_hires(t["employees"], t["departments"], t["jobs"], 2021)
    total = q.agg(F.sum(F.col("Q1") + F.col("Q2") + F.col("Q3") + F.col("Q4"))).first()[0]
    joined = reports.hires_star_join(t["employees"], t["departments"], t["jobs"]).where(
        F.year("datetime") == 2021).count()
    assert total == joined


def test_repartitioning_changes_nothing(spark, data_dir):
    t = read_hiring_tables(spark, f"{data_dir}/odd")
    base = rows_of(reports.quarterly_hires(t["employees"], t["departments"], t["jobs"]))
    for n in (1, 3, 13):
        shuffled = t["employees"].repartition(n)
        assert rows_of(reports.quarterly_hires(shuffled, t["departments"], t["jobs"])) == base
    landing = read_landing_lines(spark, f"{data_dir}/odd")
    assert rows_of(classify_landing_lines(landing.repartition(5))) == rows_of(classify_landing_lines(landing))


def test_collation_merges_case_variants(spark):
    # Made-up rows: 'Sales' and 'sales' are two department ids.
    employees = spark.createDataFrame(
        [(1, "a", dt.datetime(2021, 2, 1), 2, 1), (2, "b", dt.datetime(2021, 5, 1), 20, 1)],
        "id long, name string, datetime timestamp_ntz, department_id long, job_id long")
    departments = spark.createDataFrame([(2, "Sales"), (20, "sales")], "id long, department string")
    jobs = spark.createDataFrame([(1, "Analyst")], "id long, job string")
    exact = reports.quarterly_hires(employees, departments, jobs)
    assert exact.count() == 2
    merged = reports.quarterly_hires(employees, departments, jobs, collation="UTF8_LCASE").collect()
    assert len(merged) == 1 and (merged[0].Q1, merged[0].Q2) == (1, 1)


def test_reset_of_external_catalog_tables(spark, scratch):
    for name, ddl in (("jobs", "id BIGINT, job STRING"), ("departments", "id BIGINT, department STRING"),
                      ("employees", "id BIGINT, name STRING, datetime TIMESTAMP_NTZ, department_id BIGINT, "
                                    "job_id BIGINT")):
        path = os.path.join(scratch, name)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{path}'")
    spark.sql("INSERT INTO jobs VALUES (1, 'Analyst'), (2, 'Engineer')")
    spark.sql("INSERT INTO departments VALUES (1, 'Engineering')")
    got = {(r.table_name, r.rows_before, r.rows_after) for r in reset(spark, "catalog:default").collect()}
    assert got == {("jobs", 2, 0), ("departments", 1, 0), ("employees", 0, 0)}
    assert spark.table("jobs").columns == ["id", "job"]
    for name in ("jobs", "departments", "employees"):
        spark.sql(f"DROP TABLE {name}")


def test_collated_report_keeps_totals_and_merges_accents(spark, data_dir):
    t = read_hiring_tables(spark, f"{data_dir}/odd")
    exact = reports.quarterly_hires(t["employees"], t["departments"], t["jobs"])
    collated = reports.quarterly_hires(t["employees"], t["departments"], t["jobs"], collation="UNICODE_CI_AI")
    total = F.sum(F.col("Q1") + F.col("Q2") + F.col("Q3") + F.col("Q4"))
    assert exact.agg(total).first()[0] == collated.agg(total).first()[0]
    assert collated.count() <= exact.count()
    # Made-up rows: two spellings of one department differing in case and accents.
    employees = spark.createDataFrame(
        [(1, "a", dt.datetime(2021, 2, 1), 21, 1), (2, "b", dt.datetime(2021, 8, 1), 50, 1)],
        "id long, name string, datetime timestamp_ntz, department_id long, job_id long")
    departments = spark.createDataFrame([(21, "Recherche & Développement"), (50, "recherche & developpement")],
                                        "id long, department string")
    jobs = spark.createDataFrame([(1, "Analyst")], "id long, job string")
    rows = reports.quarterly_hires(employees, departments, jobs, collation="UNICODE_CI_AI").collect()
    assert [tuple(r) for r in rows] == [("Recherche & Développement", "Analyst", 1, 0, 1, 0)]


def test_migration_ledger_records_each_batch_once(spark, data_dir, scratch):
    from hirebase import entrypoints
    target = os.path.join(scratch, "t")
    first = entrypoints.migration_ledger(spark, f"{data_dir}/sf0.001", target)
    again = entrypoints.migration_ledger(spark, f"{data_dir}/sf0.001", target)
    keys = [(r.batch_id, r.table_name) for r in again.collect()]
    assert len(keys) == len(set(keys)) == first.count()
    assert again.select("load_run").distinct().count() == 1
