"""Views kept current by the streaming migration.

Each view is a *derived output* of a migration run (see
``plans.migrate.write_run_data``): a small per-batch aggregate written with
the run's rows and made visible by the same ledger entry.  Reading a view sums
or reduces those deltas, which are far smaller than the rows they describe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirebase.functions import epoch_micros
from hirebase.plans import migrate as migrate_plan
from hirebase.plans import reports
from hirebase.sources import fs, loads

QUARTERLY = "quarterly_counts"
DAILY = "daily_hires"
FIRST = "first_landing"

QUARTERLY_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("department_id", T.IntegerType()), T.StructField("job_id", T.IntegerType()),
    *[T.StructField(q, T.LongType()) for q in reports.QUARTERS],
])
DAILY_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("department_id", T.IntegerType()), T.StructField("hires", T.LongType()),
    T.StructField("late", T.LongType()),
])
FIRST_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("id", T.IntegerType()),
    T.StructField("first", T.StructType([
        T.StructField("landed_at", T.TimestampType()), T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()), T.StructField("department_id", T.IntegerType()),
        T.StructField("job_id", T.IntegerType())])),
])

DEFAULT_LATENESS_DAYS = 30


def quarterly_deltas(hires: DataFrame) -> DataFrame:
    rows = hires.where(F.col("department_id").isNotNull() & F.col("job_id").isNotNull()
                       & F.col("datetime").isNotNull()).withColumn("year", F.year("datetime"))
    return reports.quarter_counts(rows, ["batch_id", "year", "department_id", "job_id"])


def daily_deltas(lateness_days: int = DEFAULT_LATENESS_DAYS):
    def build(hires: DataFrame) -> DataFrame:
        lag = F.unix_micros(F.col("landed_at")) - epoch_micros(F.col("datetime"))
        late = lag > F.lit(lateness_days * 86_400 * 1_000_000)
        return (hires.groupBy("batch_id", F.to_date("datetime").alias("day"), "department_id")
                .agg(F.count_if(~late).alias("hires"), F.count_if(late).alias("late")))
    return build


def first_landing_deltas(hires: DataFrame) -> DataFrame:
    first = F.min(F.struct("landed_at", "batch_id", "line_no", "name", "datetime", "department_id", "job_id"))
    return hires.groupBy("batch_id", "id").agg(first.alias("first"))


def all_views(lateness_days: int = DEFAULT_LATENESS_DAYS) -> dict:
    """Every view's delta builder, to pass as ``derived`` to the streaming migration."""
    return {QUARTERLY: quarterly_deltas, DAILY: daily_deltas(lateness_days), FIRST: first_landing_deltas}


def quarterly_report(spark: SparkSession, target: str, departments: DataFrame, jobs: DataFrame,
                     year: int = 2021) -> DataFrame:
    """The quarterly report over the committed loads only, joined to the dimensions plus loaded ones."""
    counts = (migrate_plan.derived_rows(spark, target, QUARTERLY, QUARTERLY_SCHEMA)
              .where(F.col("year") == year).drop("batch_id", "year"))
    dims = {"departments": departments, "jobs": jobs}
    loaded = {name: migrate_plan.loaded_rows(spark, target, name).select(*df.columns) for name, df in dims.items()}
    d = departments.unionByName(loaded["departments"].select(*[F.col(c).cast(t) for c, t in departments.dtypes]))
    j = jobs.unionByName(loaded["jobs"].select(*[F.col(c).cast(t) for c, t in jobs.dtypes]))
    joined = (counts.join(reports.department_names(d), "department_id").join(reports.job_titles(j), "job_id"))
    return reports.sum_quarters(joined, ["department", "job"]).orderBy(
        F.col("department").asc_nulls_first(), F.col("job").asc_nulls_first())


def store_quarterly_report(spark: SparkSession, target: str, departments: DataFrame, jobs: DataFrame,
                           year: int = 2021) -> None:
    """Write the quarterly report as of the loads so far; the newest complete one counts."""
    earlier = fs.list_children(spark, f"{target}/load_reports")
    number = int(earlier[-1]) + 1 if earlier else 0
    quarterly_report(spark, target, departments, jobs, year).write.parquet(f"{target}/load_reports/{number:012d}")


def stored_quarterly_report(spark: SparkSession, target: str) -> DataFrame:
    """The newest quarterly report that was stored completely."""
    folder = f"{target}/load_reports"
    complete = [name for name in fs.list_children(spark, folder) if fs.exists(spark, f"{folder}/{name}/_SUCCESS")]
    return spark.read.parquet(f"{folder}/{complete[-1]}").orderBy(
        F.col("department").asc_nulls_first(), F.col("job").asc_nulls_first())


def daily_hires_with_lateness(spark: SparkSession, target: str) -> DataFrame:
    rows = migrate_plan.derived_rows(spark, target, DAILY, DAILY_SCHEMA)
    return (rows.groupBy("day", "department_id")
            .agg(F.sum("hires").alias("hires"), F.sum("late").alias("late"))
            .orderBy("day", F.col("department_id").asc_nulls_first()))


def first_landing_per_id(spark: SparkSession, target: str) -> DataFrame:
    rows = migrate_plan.derived_rows(spark, target, FIRST, FIRST_SCHEMA)
    first = rows.groupBy("id").agg(F.min("first").alias("f"))
    return first.select("id", *[F.col(f"f.{c}").alias(c) for c in
                                ("batch_id", "line_no", "name", "datetime", "department_id", "job_id")])
