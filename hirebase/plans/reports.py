"""Hiring reports: hires per quarter and departments hiring above average.

Both reports filter hires to a calendar year of the wall-clock hire time and
join them to the department (and job) dimension.  The fact table is first
reduced to counts per department id, job id and quarter, and only those
counts meet the dimensions: the join then handles a few thousand rows instead
of every hire, and a department holding a large share of all hires costs no
more than any other, because partial aggregation combines its rows inside each
input partition before anything is shuffled.

Semantics kept from the hiring database's SQL:

* the quarterly report groups by department *name* and job *title* as stored,
  so ids sharing a name merge; unknown or NULL ids drop out of the inner joins;
  a dimension id stored twice matches twice;
* the above-average mean is taken per raw ``department_id`` *before* the join,
  so unknown ids and NULL form groups of their own, departments without hires
  that year do not, and the comparison is strict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirebase.functions import fold_name, in_year
from hirebase.operators.joins import checked_broadcast
from hirebase.sources.records import read_records, write_records
from hirebase.sources.tables import TableLocation, read_hiring_tables

QUARTERS = ("Q1", "Q2", "Q3", "Q4")

QUARTERLY_SCHEMA = T.StructType(
    [T.StructField("department", T.StringType()), T.StructField("job", T.StringType())]
    + [T.StructField(q, T.LongType()) for q in QUARTERS]
)
ABOVE_AVERAGE_SCHEMA = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department_name", T.StringType()),
    T.StructField("employees_hired", T.LongType()),
])


# --------------------------------------------------------------------------- helpers

def year_hires(employees: DataFrame, year: int | None) -> DataFrame:
    """Employee rows hired in ``year`` (all years when None), with a ``year`` column.

    Rows with a NULL hire time drop in both cases.
    """
    dt = F.col("datetime")
    rows = employees.where(in_year(dt, year)) if year is not None else employees.where(dt.isNotNull())
    return rows.withColumn("year", F.year(dt))


def quarter_counts(hires: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: rows hired in each calendar quarter (zero when none)."""
    quarter = F.quarter("datetime")
    return hires.groupBy(*keys).agg(*[F.count_if(quarter == i + 1).alias(q) for i, q in enumerate(QUARTERS)])


def sum_quarters(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(*[F.sum(q).alias(q) for q in QUARTERS])


def department_names(departments: DataFrame, fold: bool = False) -> DataFrame:
    """Department id and name (folded when ``fold``), ready to join."""
    name = fold_name(F.col("department")) if fold else F.col("department")
    return checked_broadcast(departments.select(F.col("id").alias("department_id"), name.alias("department")))


def job_titles(jobs: DataFrame, fold: bool = False) -> DataFrame:
    """Job id and title (folded when ``fold``), ready to join."""
    title = fold_name(F.col("job")) if fold else F.col("job")
    return checked_broadcast(jobs.select(F.col("id").alias("job_id"), title.alias("job")))


def _name_order(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def _pre_counts(employees: DataFrame, year: int | None, by_year: bool) -> DataFrame:
    """Quarter counts per (year,) department id and job id: the input of every quarterly join."""
    keys = (["year"] if by_year else []) + ["department_id", "job_id"]
    hires = year_hires(employees, year).where(F.col("department_id").isNotNull() & F.col("job_id").isNotNull())
    return quarter_counts(hires, keys)


# --------------------------------------------------------------------------- quarterly reports

def quarterly_hires(employees: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021,
                    collation: str | None = None) -> DataFrame:
    """Hires per department name and job title in each quarter of ``year``.

    Columns: department, job, Q1..Q4.  Sorted by department, then job, by code
    point with NULL first.  Names group and sort exactly as stored unless a
    Spark collation is named (for example ``UNICODE_CI_AI``, close to a
    case- and accent-insensitive database default), in which case names equal
    under it form one group.
    """
    if collation:
        return _quarterly_collated(employees, departments, jobs, year, collation)
    return _quarterly_of_counts(_pre_counts(employees, year, by_year=False), departments, jobs)


def _quarterly_of_counts(counts: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    joined = counts.join(department_names(departments), "department_id").join(job_titles(jobs), "job_id")
    return sum_quarters(joined, ["department", "job"]).orderBy(*_name_order("department", "job"))


def quarterly_hires_with_counts(employees: DataFrame, more: DataFrame, departments: DataFrame, jobs: DataFrame,
                                year: int = 2021) -> DataFrame:
    """``quarterly_hires`` over ``employees`` and further hires of the year that are counted already.

    ``more`` has counts ``n`` by ``department_id``, ``job_id`` and ``quarter``.
    """
    quarters = [F.when(F.col("quarter") == i + 1, F.col("n")).otherwise(0).alias(q) for i, q in enumerate(QUARTERS)]
    counts = _pre_counts(employees, year, by_year=False).unionByName(more.select("department_id", "job_id", *quarters))
    return _quarterly_of_counts(counts, departments, jobs)


def _quarterly_collated(employees: DataFrame, departments: DataFrame, jobs: DataFrame, year: int,
                        collation: str) -> DataFrame:
    """Quarterly report grouped by names equal under ``collation``; each group is
    labelled with its smallest stored spelling (by code point), so output is stable."""
    d = checked_broadcast(departments.select(
        F.col("id").alias("department_id"), F.collate(F.col("department"), collation).alias("_d"),
        F.col("department").alias("_d_label")))
    j = checked_broadcast(jobs.select(
        F.col("id").alias("job_id"), F.collate(F.col("job"), collation).alias("_j"), F.col("job").alias("_j_label")))
    joined = _pre_counts(employees, year, by_year=False).join(d, "department_id").join(j, "job_id")
    report = joined.groupBy("_d", "_j").agg(F.min("_d_label").alias("department"), F.min("_j_label").alias("job"),
                                            *[F.sum(q).alias(q) for q in QUARTERS])
    return report.select("department", "job", *QUARTERS).orderBy(*_name_order("department", "job"))


def quarterly_hires_all_years(employees: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """The quarterly report for every hire year at once, with the year as a column."""
    joined = (_pre_counts(employees, None, by_year=True)
              .join(department_names(departments), "department_id")
              .join(job_titles(jobs), "job_id"))
    report = sum_quarters(joined, ["year", "department", "job"])
    return report.select("year", "department", "job", *QUARTERS).orderBy(
        "year", *_name_order("department", "job"))


def quarterly_hires_by_ids(employees: DataFrame, departments: DataFrame, jobs: DataFrame,
                           year: int = 2021) -> DataFrame:
    """Quarterly hires keyed by department and job id, so shared names stay apart."""
    joined = (_pre_counts(employees, year, by_year=False)
              .join(department_names(departments), "department_id")
              .join(job_titles(jobs), "job_id"))
    keys = ["department_id", "department", "job_id", "job"]
    return sum_quarters(joined, keys).select(*keys, *QUARTERS).orderBy("department_id", "job_id", *_name_order(
        "department", "job"))


def quarterly_hires_casefold(employees: DataFrame, departments: DataFrame, jobs: DataFrame,
                             year: int = 2021) -> DataFrame:
    """Quarterly hires where names differing only in case or surrounding whitespace are one."""
    joined = (_pre_counts(employees, year, by_year=False)
              .join(department_names(departments, fold=True), "department_id")
              .join(job_titles(jobs, fold=True), "job_id"))
    return sum_quarters(joined, ["department", "job"]).orderBy(*_name_order("department", "job"))


def quarterly_hires_by_job(employees: DataFrame, jobs: DataFrame, year: int = 2021) -> DataFrame:
    """Hires per job title in each quarter of ``year``, over all departments."""
    hires = year_hires(employees, year).where(F.col("job_id").isNotNull())
    joined = quarter_counts(hires, ["job_id"]).join(job_titles(jobs), "job_id")
    return sum_quarters(joined, ["job"]).orderBy(*_name_order("job"))


# --------------------------------------------------------------------------- above-average reports

def hires_per_year_department_id(employees: DataFrame) -> DataFrame:
    """Hires per calendar year and raw department id (NULL and unknown ids included)."""
    return (year_hires(employees, None)
            .groupBy("year", "department_id").agg(F.count(F.lit(1)).alias("hires"))
            .select(F.col("year").cast("int").alias("year"), "department_id", "hires"))


def mean_department_hires(employees: DataFrame) -> DataFrame:
    """Per hire year: department-id groups, hires and the mean hires per group."""
    per_group = hires_per_year_department_id(employees)
    return (per_group.groupBy("year")
            .agg(F.count(F.lit(1)).alias("groups"), F.sum("hires").alias("hires"))
            .select("year", "groups", "hires", (F.col("hires") / F.col("groups")).alias("mean_hires")))


def _above_average(employees: DataFrame, departments: DataFrame, year: int | None) -> DataFrame:
    # One scan of the fact: counts per (year, raw department id), then the mean
    # of those counts as a window over them (a few rows per year), before any join.
    counts = (year_hires(employees, year)
              .groupBy("year", "department_id").agg(F.count("id").alias("n"))
              .withColumn("mean", F.avg("n").over(Window.partitionBy("year"))))
    dims = checked_broadcast(departments.select(F.col("id").alias("department_id"),
                                                F.col("department").alias("department_name")))
    joined = (counts.join(dims, "department_id")
              .groupBy("year", "department_id", "department_name", "mean")
              .agg(F.sum("n").alias("employees_hired")))
    return (joined
            .where(F.col("employees_hired") > F.col("mean"))
            .select(F.col("year").cast("int").alias("year"), "department_id", "department_name",
                    "employees_hired"))


def departments_above_average(employees: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    """Departments whose hires in ``year`` exceed the mean hires per department id.

    Columns: department_id, department_name, employees_hired; sorted by hires
    descending, then department id.
    """
    return (_above_average(employees, departments, year).drop("year")
            .orderBy(F.desc("employees_hired"), "department_id", F.col("department_name").asc_nulls_first()))


def departments_above_average_all_years(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """The above-average report for every hire year, each year against its own mean."""
    return _above_average(employees, departments, None).orderBy(
        "year", F.desc("employees_hired"), "department_id", F.col("department_name").asc_nulls_first())


# --------------------------------------------------------------------------- joins and reconciliation

def hires_star_join(employees: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Employee rows with department name and job title attached (inner joins)."""
    joined = (employees
              .join(department_names(departments), "department_id")
              .join(job_titles(jobs), "job_id"))
    return joined.select("id", "name", "datetime", "department_id", "department", "job_id", "job")


def report_total_reconciliation(employees: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per year: hires, both reports' totals, and the rows lost to unknown departments or jobs.

    Dimension multiplicities (rows per id) are joined to per-id counts, so a
    department stored twice shows up as a factor of two in the joined totals.
    """
    pre = (year_hires(employees, None)
           .groupBy("year", "department_id", "job_id")
           .agg(F.count(F.lit(1)).alias("n"), F.count("id").alias("n_ids")))
    dept_rows = checked_broadcast(departments.groupBy(F.col("id").alias("department_id"))
                                  .agg(F.count(F.lit(1)).alias("dept_rows")))
    job_rows = checked_broadcast(jobs.groupBy(F.col("id").alias("job_id")).agg(F.count(F.lit(1)).alias("job_rows")))
    both = pre.join(dept_rows, "department_id", "left").join(job_rows, "job_id", "left")
    zero = F.lit(0).cast("long")
    return (both.groupBy("year").agg(
        F.sum("n").alias("hires"),
        F.coalesce(F.sum(F.col("n") * F.col("dept_rows") * F.col("job_rows")), zero).alias("quarterly_total"),
        F.coalesce(F.sum(F.col("n_ids") * F.col("dept_rows")), zero).alias("department_joined"),
        F.coalesce(F.sum(F.when(F.col("dept_rows").isNull(), F.col("n"))), zero).alias("no_department"),
        F.coalesce(F.sum(F.when(F.col("job_rows").isNull(), F.col("n"))), zero).alias("no_job"),
    ).select(F.col("year").cast("int").alias("year"), "hires", "quarterly_total", "department_joined",
             "no_department", "no_job").orderBy("year"))


# --------------------------------------------------------------------------- runners

def quarterly_hires_job(spark: SparkSession, tables: TableLocation, output: str, year: int = 2021) -> DataFrame:
    """Compute the quarterly report over the tables at ``tables``, store it as JSON
    records in the new folder ``output`` and return the stored rows."""
    t = read_hiring_tables(spark, tables)
    write_records(quarterly_hires(t["employees"], t["departments"], t["jobs"], year), output)
    return read_records(spark, output, QUARTERLY_SCHEMA).orderBy(*_name_order("department", "job"))


def departments_above_average_job(spark: SparkSession, tables: TableLocation, output: str,
                                  year: int = 2021) -> DataFrame:
    """Compute the above-average report over the tables at ``tables``, store it as
    JSON records in the new folder ``output`` and return the stored rows."""
    t = read_hiring_tables(spark, tables)
    write_records(departments_above_average(t["employees"], t["departments"], year), output)
    return read_records(spark, output, ABOVE_AVERAGE_SCHEMA).orderBy(F.desc("employees_hired"), "department_id")


__all__ = [
    "QUARTERS", "quarterly_hires", "quarterly_hires_with_counts", "quarterly_hires_all_years", "quarterly_hires_by_ids",
    "quarterly_hires_casefold", "quarterly_hires_by_job", "hires_per_year_department_id",
    "mean_department_hires", "departments_above_average", "departments_above_average_all_years",
    "hires_star_join", "report_total_reconciliation", "quarterly_hires_job", "departments_above_average_job",
]
