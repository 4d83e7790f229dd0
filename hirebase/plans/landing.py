"""Views of the landed CSV lines: classification, hire-time parsing, file profiles,
repeated lines, re-delivered files and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirebase.functions import epoch_micros, parse_hire_time
from hirebase.operators.classify import MALFORMED, REJECTED, VALID, classify_lines
from hirebase.operators.joins import checked_broadcast
from hirebase.schemas import EMPLOYEES

HIRE_FILE = EMPLOYEES.landing_file
MICROS_PER_DAY = 86_400 * 1_000_000


def classify_landing_lines(landing: DataFrame) -> DataFrame:
    """Status of every landed line: valid, rejected (set aside) or malformed."""
    return classify_lines(landing).select("batch_id", "object_name", "line_no", "status", "field_count",
                                          "hire_time")


def parse_hire_times(landing: DataFrame) -> DataFrame:
    """Hire time of every complete five-field hire line under the strict format."""
    fields = classify_lines(landing.where(F.col("object_name") == HIRE_FILE))
    complete = fields.where((F.col("field_count") == 5) & F.col("blank_field").isNull())
    raw = F.get(F.col("fields"), 2)
    parsed = parse_hire_time(raw)
    return complete.select("batch_id", "line_no", raw.alias("raw_time"), parsed.alias("hire_time"),
                           parsed.isNotNull().alias("ok"))


def landing_file_profile(landing: DataFrame) -> DataFrame:
    """Per landed file: lines by status, distinct line texts and landing instant."""
    status = F.col("status")
    return (classify_lines(landing).groupBy("batch_id", "object_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(status == VALID).alias("valid"),
        F.count_if(status == REJECTED).alias("rejected"),
        F.count_if(status == MALFORMED).alias("malformed"),
        F.count_distinct("line").alias("distinct_lines"),
        F.max("landed_at").alias("landed_at"),
    ).orderBy("batch_id", "object_name"))


def rejects_by_blank_field(landing: DataFrame) -> DataFrame:
    """Set-aside lines per table and position of the first blank field."""
    return (classify_lines(landing).where(F.col("status") == REJECTED)
            .groupBy("table_name", "blank_field").agg(F.count(F.lit(1)).alias("lines"))
            .orderBy("table_name", "blank_field"))


def landing_repeated_lines(landing: DataFrame) -> DataFrame:
    """Hire-line texts that land more than once, within a file or across batches."""
    first = F.min_by("batch_id", F.struct("landed_at", "batch_id", "line_no"))
    return (landing.where(F.col("object_name") == HIRE_FILE)
            .groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"),
                                 F.count_distinct("batch_id").alias("batches"),
                                 first.alias("first_batch_id"))
            .where(F.col("occurrences") >= 2))


def redelivered_batches(landing: DataFrame) -> DataFrame:
    """Batches whose hire file is a line-for-line copy of a file that landed earlier.

    Files are grouped by a fingerprint (line count and two order-independent
    sums of per-line hashes of line number and text), so no pair of files is
    ever formed.  The lines of files in groups of two or more are then tagged
    with their group in one pass; a window over each (group, line number)
    carries the earliest file's text to the others, and a file is a copy when
    every one of its lines equals it.  This exact check removes any
    fingerprint collision.  The groups (one row per candidate file) are
    checkpointed, so the fingerprint pass runs once although the size check
    of their broadcast and the join both read them.
    """
    hire = landing.where(F.col("object_name") == HIRE_FILE).select("batch_id", "line_no", "line", "landed_at")
    h1 = F.xxhash64("line_no", "line")
    h2 = F.xxhash64(F.lit("second"), "line", "line_no")
    files = hire.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("landed_at").alias("landed_at"),
        F.bit_xor(h1).alias("fp1"),
        F.sum(h2.cast("decimal(38,0)")).alias("fp2"),
    )
    same_print = Window.partitionBy("lines", "fp1", "fp2")
    grouped = (files.select("batch_id", "lines",
                            F.min_by("batch_id", F.struct("landed_at", "batch_id")).over(same_print).alias("copy_of"),
                            F.count(F.lit(1)).over(same_print).alias("members"))
               .where(F.col("members") >= 2).drop("members")
               .checkpoint())
    tagged = hire.join(checked_broadcast(grouped), "batch_id")
    per_line = Window.partitionBy("copy_of", "line_no")
    original = F.max(F.when(F.col("batch_id") == F.col("copy_of"), F.col("line"))).over(per_line)
    compared = tagged.withColumn("_original", original).where(F.col("batch_id") != F.col("copy_of"))
    matched = (compared.groupBy("batch_id", "copy_of", "lines")
               .agg(F.count_if(F.col("line") == F.col("_original")).alias("equal_lines")))
    return (matched.where(F.col("equal_lines") == F.col("lines"))
            .select("batch_id", "copy_of", "lines").orderBy("batch_id"))


def late_landing_hires(landing: DataFrame, days: int = 30) -> DataFrame:
    """Valid hire lines landing more than ``days`` days after their hire time (read as UTC)."""
    valid = classify_lines(landing.where(F.col("object_name") == HIRE_FILE)).where(F.col("status") == VALID)
    lag = F.unix_micros(F.col("landed_at")) - epoch_micros(F.col("hire_time"))
    return (valid.where(lag > F.lit(days * MICROS_PER_DAY))
            .select("batch_id", "line_no", F.get(F.col("fields"), 0).try_cast("int").alias("id"), "hire_time",
                    "landed_at", F.floor(lag / F.lit(MICROS_PER_DAY)).cast("int").alias("lag_days")))


__all__ = [
    "classify_landing_lines", "parse_hire_times", "landing_file_profile", "rejects_by_blank_field",
    "landing_repeated_lines", "redelivered_batches", "late_landing_hires",
]
