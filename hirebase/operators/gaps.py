"""Longest stretch between consecutive distinct times per key.

A window over all of a key's times would send a key holding a third of the
data to a single task.  Hire times are whole seconds, so one key has at most
86,400 distinct times per day: times are bucketed by day, consecutive gaps are
found inside each (key, day) bucket, and the gaps *between* buckets are found
on the per-bucket minimum and maximum, a table with one row per key and day.
No task ever holds more than one day of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirebase.functions.time import epoch_micros


def longest_gap(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Per ``key``: the longest gap between consecutive distinct ``ts`` values.

    Columns: key, gap_seconds, gap_start, gap_end; the earliest of equal
    longest gaps; all three NULL when a key has fewer than two distinct times.
    One scan: distinct times, one window per (key, day) bucket, then an
    aggregate on the same partitioning and a window over one row per key and day.
    """
    times = (df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(key, ts).distinct()
             .withColumn("_day", F.to_date(F.col(ts))))
    in_day = Window.partitionBy(key, "_day").orderBy(ts)
    gap = F.timestamp_diff("SECOND", F.col("_prev"), F.col(ts))
    rank = F.struct(gap.alias("s"), (-epoch_micros(F.col("_prev"))).alias("e"))
    days = (times.withColumn("_prev", F.lag(ts).over(in_day))
            .groupBy(key, "_day")
            .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                 F.max_by(F.struct(gap.alias("gap_seconds"), F.col("_prev").alias("gap_start"),
                                   F.col(ts).alias("gap_end")),
                          F.when(F.col("_prev").isNotNull(), rank)).alias("_inner")))
    across = Window.partitionBy(key).orderBy("_day")
    prev_last = F.lag("_last").over(across)
    between = F.when(prev_last.isNotNull(), F.struct(
        F.timestamp_diff("SECOND", prev_last, F.col("_first")).alias("gap_seconds"),
        prev_last.alias("gap_start"), F.col("_first").alias("gap_end")))
    candidates = days.select(key, F.col("_inner").alias("_a"), between.alias("_b"))
    gaps = candidates.select(key, F.explode(F.array("_a", "_b")).alias("g"))
    order = F.when(F.col("g").isNotNull(),
                   F.struct(F.col("g.gap_seconds"), -epoch_micros(F.col("g.gap_start"))))
    best = gaps.groupBy(key).agg(F.max_by("g", order).alias("g"))
    return best.select(key, F.col("g.gap_seconds").alias("gap_seconds"),
                       F.col("g.gap_start").alias("gap_start"), F.col("g.gap_end").alias("gap_end"))
