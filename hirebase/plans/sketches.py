"""Approximate per-department statistics from mergeable sketches.

Both aggregates keep a fixed-size sketch per group that partial aggregation
merges across partitions, so a department holding a large share of all rows
costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirebase.functions import epoch_micros

# HyperLogLog precision: 2^16 registers give a relative standard error of about
# 0.4%, so the 5% bound is more than ten standard errors away; below a few
# thousand distinct values the sketch still holds exact coupons.
HLL_LG_K = 16
# Rank accuracy of the median: the returned value's rank is within n / 10000.
MEDIAN_ACCURACY = 10_000


def approx_distinct_names_per_department(employees: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct non-null names per department id (NULL id one group)."""
    # The sketch skips empty strings; with a character before it, an empty name counts like any other.
    name = F.concat(F.lit("="), F.col("name"))
    return (employees.groupBy("department_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(name, lg_k)).alias("distinct_names"))
            .orderBy(F.col("department_id").asc_nulls_first()))


def approx_median_hire_time(employees: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median hire time per department id; always a time present in the data."""
    micros = epoch_micros(F.col("datetime"))
    median = F.percentile_approx(micros, 0.5, accuracy)
    return (employees.where(F.col("datetime").isNotNull() & F.col("department_id").isNotNull())
            .groupBy("department_id").agg(median.alias("m"))
            .select("department_id",
                    F.timestamp_add("MICROSECOND", F.col("m"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
                    .alias("median_hire"))
            .orderBy("department_id"))
