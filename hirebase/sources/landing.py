"""Landed CSV lines.

Two inputs give the same landing-line columns (batch_id, object_name,
line_no, line, landed_at):

* ``read_landing_lines`` reads a table of raw lines (Parquet);
* ``read_landing_files`` reads the files themselves, laid out as
  ``<folder>/batch_id=<n>/<object_name>``, landed_at being the file's
  modification time.  Lines are split on CR or LF before any CSV parsing.

Line numbers of files are computed without sending a file to one task: each
file split is read in order inside one partition, so a line's position in its
split follows from a monotonically increasing id, and the split's offset in
the file from the line counts of the earlier splits (a small aggregate,
checkpointed so that its size check and the join share one pass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirebase.operators.joins import checked_broadcast
from hirebase.operators.partitioning import spread_for_cpu
from hirebase.sources.tables import TableLocation, table_path


def read_landing_lines(spark: SparkSession, location: TableLocation, spread: bool = True) -> DataFrame:
    """The ``landing_lines`` table of a table location.

    With ``spread`` (for jobs that parse the lines), a scan arriving in fewer
    partitions than there are cores is dealt across the cores.
    """
    lines = spark.read.parquet(table_path(spark, location, "landing_lines")).select(
        "batch_id", "object_name", "line_no", "line", "landed_at")
    return spread_for_cpu(lines) if spread else lines


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV files under ``folder`` as landing lines (see module docstring)."""
    raw = (spark.read.text(f"{folder.rstrip('/')}/batch_id=*/*")
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.col("_metadata.file_modification_time").alias("landed_at"),
                   F.monotonically_increasing_id().alias("_seq")))
    blocks = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")).checkpoint()
    numbered = raw.join(checked_broadcast(offsets), ["_file", "_block"])
    return numbered.select(
        F.regexp_extract("_file", r"batch_id=(-?[0-9]+)/", 1).cast("long").alias("batch_id"),
        F.regexp_extract("_file", r"([^/]+)$", 1).alias("object_name"),
        (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).alias("line_no"),
        "line",
        "landed_at",
    )
