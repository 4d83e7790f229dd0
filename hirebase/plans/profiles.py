"""Hiring analytics per year, month, quarter and department.

Every query aggregates the employee table first (partial aggregation inside
each input partition, then one shuffle of the partial results) and applies
windows only to the aggregated rows, which number departments x periods, not
hires.  Dimension joins use a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirebase.functions import in_year
from hirebase.operators.gaps import longest_gap
from hirebase.operators.joins import checked_broadcast
from hirebase.plans.reports import year_hires


def _known_ids(dim: DataFrame, name: str) -> DataFrame:
    """Distinct ids of a dimension, renamed to the fact's key column."""
    return checked_broadcast(dim.select(F.col("id").alias(name)).distinct())


def hires_per_year(employees: DataFrame) -> DataFrame:
    """Rows and distinct ids per calendar year of the hire time; NULL times form one row."""
    return (employees.groupBy(F.year("datetime").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("hires"), F.count_distinct("id").alias("distinct_ids"))
            .orderBy(F.col("year").asc_nulls_first()))


def monthly_hires_per_department(employees: DataFrame) -> DataFrame:
    """Hires per calendar month (first day) and raw department id."""
    month = F.trunc(F.to_date("datetime"), "month")
    return (employees.where(F.col("datetime").isNotNull())
            .groupBy(month.alias("month"), "department_id").agg(F.count(F.lit(1)).alias("hires"))
            .orderBy("month", F.col("department_id").asc_nulls_first()))


def _department_year_counts(employees: DataFrame) -> DataFrame:
    return (year_hires(employees, None).where(F.col("department_id").isNotNull())
            .groupBy("department_id", "year").agg(F.count(F.lit(1)).alias("hires")))


def hiring_yoy_growth(employees: DataFrame) -> DataFrame:
    """Per department id and year: hires, the previous calendar year's hires and the growth."""
    counts = _department_year_counts(employees)
    by_department = Window.partitionBy("department_id").orderBy("year")
    before = F.lag(F.struct("year", "hires")).over(by_department)
    joined = counts.withColumn("_before", before)
    prev_hires = F.when(F.col("_before.year") == F.col("year") - 1, F.col("_before.hires")).otherwise(
        F.lit(0).cast("long"))
    return (joined.select(
        "department_id", F.col("year").cast("int").alias("year"), "hires", prev_hires.alias("prev_hires"),
        F.when(prev_hires != 0, (F.col("hires") - prev_hires) / prev_hires).alias("growth"))
        .orderBy("department_id", "year"))


def department_hiring_rank(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Dense rank of each known department by hires within each year."""
    counts = (year_hires(employees, None)
              .groupBy("year", "department_id").agg(F.count(F.lit(1)).alias("hires"))
              .join(_known_ids(departments, "department_id"), "department_id", "left_semi"))
    by_year = Window.partitionBy("year").orderBy(F.desc("hires"))
    return (counts.select(F.col("year").cast("int").alias("year"), "department_id", "hires",
                          F.dense_rank().over(by_year).cast("int").alias("rank"))
            .orderBy("year", "rank", "department_id"))


def top_jobs_per_department(employees: DataFrame, departments: DataFrame, jobs: DataFrame,
                            year: int = 2021, top: int = 3) -> DataFrame:
    """The ``top`` most-hired jobs of each known department in ``year``, ties kept."""
    counts = (employees.where(in_year(F.col("datetime"), year))
              .groupBy("department_id", "job_id").agg(F.count(F.lit(1)).alias("hires"))
              .join(_known_ids(departments, "department_id"), "department_id", "left_semi")
              .join(_known_ids(jobs, "job_id"), "job_id", "left_semi")
              .select("department_id", "job_id", "hires"))
    by_department = Window.partitionBy("department_id").orderBy(F.desc("hires"))
    ranked = counts.withColumn("rank", F.rank().over(by_department).cast("int"))
    return ranked.where(F.col("rank") <= top).orderBy("department_id", "rank", "job_id")


def department_hiring_share(employees: DataFrame) -> DataFrame:
    """Each department id's share of the year's hires (NULL and unknown ids included)."""
    counts = (year_hires(employees, None)
              .groupBy("year", "department_id").agg(F.count(F.lit(1)).alias("hires")))
    year_total = F.sum("hires").over(Window.partitionBy("year"))
    return (counts.select(F.col("year").cast("int").alias("year"), "department_id", "hires",
                          year_total.alias("year_hires"))
            .withColumn("share", F.col("hires") / F.col("year_hires"))
            .orderBy("year", F.col("department_id").asc_nulls_first()))


def cumulative_quarterly_hires(employees: DataFrame) -> DataFrame:
    """Running total of hires per department id by quarter, across years."""
    counts = (year_hires(employees, None).where(F.col("department_id").isNotNull())
              .groupBy("department_id", "year", F.quarter("datetime").alias("quarter"))
              .agg(F.count(F.lit(1)).alias("hires")))
    running = Window.partitionBy("department_id").orderBy("year", "quarter").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (counts.select("department_id", F.col("year").cast("int").alias("year"),
                          F.col("quarter").cast("int").alias("quarter"), "hires",
                          F.sum("hires").over(running).alias("cumulative_hires"))
            .orderBy("department_id", "year", "quarter"))


def longest_hiring_gap(employees: DataFrame) -> DataFrame:
    """Longest stretch without a hire per department id (see ``operators.gaps``)."""
    return longest_gap(employees, "department_id", "datetime").orderBy("department_id")


def department_hiring_profile(employees: DataFrame) -> DataFrame:
    """Per department id: rows, distinct employee ids, distinct jobs, first and last hire."""
    return (employees.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("hires"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("job_id").alias("distinct_jobs"),
        F.min("datetime").alias("first_hire"),
        F.max("datetime").alias("last_hire"),
    ).orderBy(F.col("department_id").asc_nulls_first()))


def idle_departments(employees: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    """Distinct (id, name) departments with no hire in ``year``."""
    hired = (employees.where(in_year(F.col("datetime"), year) & F.col("department_id").isNotNull())
             .select(F.col("department_id").alias("id")).distinct())
    return (departments.select("id", "department").distinct()
            .join(hired, "id", "left_anti")
            .select(F.col("id").alias("department_id"), "department")
            .orderBy("department_id", F.col("department").asc_nulls_first()))


def unused_jobs(employees: DataFrame, jobs: DataFrame) -> DataFrame:
    """Distinct (id, title) jobs that no employee row uses, in any year."""
    used = employees.where(F.col("job_id").isNotNull()).select(F.col("job_id").alias("id")).distinct()
    return (jobs.select("id", "job").distinct()
            .join(used, "id", "left_anti")
            .select(F.col("id").alias("job_id"), "job")
            .orderBy("job_id", F.col("job").asc_nulls_first()))
