"""Data-quality views of the hiring tables.

These show what the reports silently drop or merge: hires with unknown
departments or jobs, repeated rows and ids, names that collide once case and
padding are ignored, NULL values, and suspicious employee names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirebase.functions import fold_name, is_blank, trim_whitespace
from hirebase.operators.joins import checked_broadcast

EMPLOYEE_COLUMNS = ["id", "name", "datetime", "department_id", "job_id"]

# Names longer than this many code points are reported as 'long'.
LONG_NAME_CHARS = 200


def _id_flags(dim: DataFrame, key: str) -> DataFrame:
    """Distinct ids of a dimension as ``key`` with a constant ``True`` marker."""
    return checked_broadcast(dim.select(F.col("id").alias(key)).distinct().withColumn(f"_{key}_known", F.lit(True)))


def orphan_hires(employees: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Employee rows whose department or job id is NULL or matches no dimension row."""
    flagged = (employees
               .join(_id_flags(departments, "department_id"), "department_id", "left")
               .join(_id_flags(jobs, "job_id"), "job_id", "left"))
    department_missing = F.col("_department_id_known").isNull()
    job_missing = F.col("_job_id_known").isNull()
    return (flagged.where(department_missing | job_missing)
            .select(*EMPLOYEE_COLUMNS, department_missing.alias("department_missing"),
                    job_missing.alias("job_missing")))


def repeated_employee_ids(employees: DataFrame) -> DataFrame:
    """Ids stored in two or more rows, with their number of distinct versions.

    Versions are distinct (name, datetime, department_id, job_id) combinations,
    NULL equal to NULL; grouping on the columns gives exactly that equality.
    """
    versions = employees.groupBy(*EMPLOYEE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy("id").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") >= 2))


def repeated_employee_rows(employees: DataFrame) -> DataFrame:
    """Distinct employee rows stored at least twice, with their number of copies."""
    return (employees.groupBy(*EMPLOYEE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def _collisions(dim: DataFrame, label: str, key_name: str) -> DataFrame:
    named = dim.where(F.col(label).isNotNull()).select("id", label).distinct()
    return (named.groupBy(fold_name(F.col(label)).alias(key_name))
            .agg(F.array_sort(F.collect_set("id")).alias("ids"),
                 F.array_sort(F.collect_set(label)).alias("spellings"))
            .where(F.size("ids") >= 2).orderBy(key_name))


def department_name_collisions(departments: DataFrame) -> DataFrame:
    """Department names carried by two or more ids once case and padding are ignored."""
    return _collisions(departments, "department", "name_key")


def job_title_collisions(jobs: DataFrame) -> DataFrame:
    """Job titles carried by two or more ids once case and padding are ignored."""
    return _collisions(jobs, "job", "title_key")


def null_field_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and NULL count of every column of every table given (one scan per table)."""
    parts = []
    for table_name, df in tables.items():
        cols = df.columns
        counts = df.agg(F.count(F.lit(1)).alias("rows"),
                        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
        pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
        parts.append(counts.selectExpr(f"'{table_name}' AS table_name", "rows",
                                       f"stack({len(cols)}, {pairs}) AS (column_name, nulls)"))
    return reduce(DataFrame.unionByName, parts).select("table_name", "column_name", "rows", "nulls")


def name_quality_issues(employees: DataFrame) -> DataFrame:
    """One row per employee row and name issue: missing, blank, padded, null_text, long."""
    name = F.col("name")
    blank = is_blank(name) & name.isNotNull()
    issues = F.array_compact(F.array(
        F.when(name.isNull(), F.lit("missing")),
        F.when(blank, F.lit("blank")),
        F.when(~blank & (trim_whitespace(name) != name), F.lit("padded")),
        F.when(F.upper(trim_whitespace(name)) == "NULL", F.lit("null_text")),
        F.when(F.char_length(name) > LONG_NAME_CHARS, F.lit("long")),
    ))
    return (employees.select("id", "name", issues.alias("issues"))
            .where(F.size("issues") > 0)
            .select("id", "name", F.explode("issues").alias("issue")))
