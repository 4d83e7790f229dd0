"""How later loads changed a report that is issued every month.

A row counts in every issue after its load, so a hire shows in a group from the first
issue that has the hire, its department and its job.  The changes of all issues therefore
come from one pass over the tables: hires are counted by the issue that first shows
them, and a group's counts add up over its issues.  No issue is computed anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirebase.functions import ntz_from_utc_instant
from hirebase.operators.joins import checked_broadcast
from hirebase.plans.migrate import MigrationPlan
from hirebase.plans.reports import year_hires
from hirebase.schemas import HIRING_TABLES


def next_issue(loaded_at: Column) -> Column:
    """The first month's start (UTC) after an instant; what loads at the very start of a month waits for the next."""
    return F.add_months(F.trunc(ntz_from_utc_instant(loaded_at).cast("date"), "month"), 1)


def quarterly_report_restatements(tables: dict[str, DataFrame], plan: MigrationPlan, landing: DataFrame, year: int = 2021) -> DataFrame:
    """Groups of the quarterly report for ``year`` whose count an issue changed, with the counts before and after.

    The tables start as stored.  Each batch that loads adds its rows when its last line
    has landed.  What was stored before any load is no change.
    """
    issues = landing.groupBy("batch_id").agg(next_issue(F.max("landed_at")).alias("issued")).checkpoint()

    def since(name: str) -> DataFrame:
        """A table's stored and loaded rows with the first issue that has them, NULL for stored ones."""
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in HIRING_TABLES[name].stored.fields]
        loaded = plan.rows(HIRING_TABLES[name]).join(checked_broadcast(issues), "batch_id").select(*columns, "issued")
        return tables[name].select(*columns, F.lit(None).cast("date").alias("issued")).unionByName(loaded)

    def names(table: str, key: str, name: str) -> DataFrame:
        rows = since(table).groupBy(F.col("id").alias(key), name, F.col("issued").alias(f"{name}_issued"))
        return checked_broadcast(rows.agg(F.count(F.lit(1)).alias(f"{name}_rows")))

    keys = ["department_id", "job_id", "quarter", "issued"]
    loaded_hires = plan.hire_counts(year).join(checked_broadcast(issues), "batch_id").groupBy(*keys).agg(F.sum("n").alias("n"))
    stored_hires = (year_hires(tables["employees"], year).withColumns({"quarter": F.quarter("datetime"), "issued": F.lit(None).cast("date")})
                    .groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
    hires = stored_hires.unionByName(loaded_hires)
    group = ["department", "job", "quarter"]
    added = (hires.join(names("departments", "department_id", "department"), "department_id").join(names("jobs", "job_id", "job"), "job_id")
             .groupBy(*group, F.greatest("issued", "department_issued", "job_issued").alias("issued"))
             .agg(F.sum(F.col("n") * F.col("department_rows") * F.col("job_rows")).alias("added")))
    total = F.sum("added").over(Window.partitionBy(*group).orderBy(F.col("issued").asc_nulls_first()))
    return (added.withColumn("hires", total).where("issued is not null")
            .select("issued", *group, (F.col("hires") - F.col("added")).alias("previous_hires"), "hires"))
