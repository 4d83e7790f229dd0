"""Next-quarter hires per department, learned from its whole quarterly history.

The forecast is exponential smoothing: the mean of the department's hires over
all quarters, each quarter weighing ``DECAY`` times the one after it; a quarter
without hires counts as 0.  Only quarters with hires need a row for that, so no
grid of departments and quarters is built.

Beside each forecast stands a test of the method: what it would have said for
the busiest quarter from the quarters before it, and what that quarter brought.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebase.operators.joins import join_small

DECAY = 0.5


def quarter_index(ts) -> Column:
    """Quarters since year 0."""
    return F.year(ts) * 4 + F.quarter(ts) - 1


def hires_forecast_next_quarter(employees: DataFrame, departments: DataFrame,
                                last_quarter: int | None = None, decay: float = DECAY) -> DataFrame:
    """One row per known department: forecast for the quarter after ``last_quarter``, and the test.

    ``last_quarter`` (year * 4 + quarter - 1) is the latest quarter with a hire
    by default.  Columns: department_id, year, quarter, forecast, test_forecast
    (for the busiest quarter up to ``last_quarter``), test_hires (its hires) and
    previous_hires (those of the quarter before it).  Hires without a time don't
    count.  No rows come out when no employee has a hire time.
    """
    counts = (employees.where("datetime is not null")
              .groupBy("department_id", quarter_index(F.col("datetime")).alias("q"))
              .agg(F.count(F.lit(1)).alias("hires")).checkpoint())
    first, latest = counts.agg(F.min("q"), F.max("q")).first()
    known = departments.where("id is not null").select(F.col("id").alias("department_id")).distinct()
    if first is None:
        first = latest = last_quarter or 0
        known = known.limit(0)
    last = latest if last_quarter is None else last_quarter
    busiest = (counts.where(F.col("q") <= last).groupBy("q").agg(F.sum("hires").alias("n"))
               .orderBy(F.desc("n"), "q").select("q").first())
    tested = busiest.q if busiest else last

    def smoothed(end: int) -> Column:
        """Weighted mean of the hires from the first quarter of the data to ``end``."""
        weights = (1 - decay ** (end - first + 1)) / (1 - decay) if end >= first else 1.0
        recent = F.when(F.col("q") <= end, F.col("hires") * F.pow(F.lit(decay), F.lit(end) - F.col("q")))
        return F.coalesce(F.sum(recent), F.lit(0.0)) / weights

    def hires_in(quarter: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("q") == quarter, F.col("hires"))), F.lit(0)).cast("long")

    fitted = counts.groupBy("department_id").agg(
        smoothed(last).alias("forecast"), smoothed(tested - 1).alias("test_forecast"),
        hires_in(tested).alias("test_hires"), hires_in(tested - 1).alias("previous_hires"))
    return (join_small(known, fitted, "department_id", "left")
            .select("department_id", F.lit((last + 1) // 4).alias("year"), F.lit((last + 1) % 4 + 1).alias("quarter"),
                    *(F.coalesce(c, F.lit(0)).alias(c) for c in ("forecast", "test_forecast", "test_hires", "previous_hires")))
            .orderBy("department_id"))
