"""The migration as a Structured Streaming job.

Landed lines arrive as a stream (files of raw lines, in landing order).  Each
micro-batch

1. stages its lines under ``<target>/staged_lines/epoch=<id>`` (a re-run of the
   same epoch after a failure replaces that folder, so staging is idempotent);
2. finds the batches that are complete: every batch whose landing instant is
   earlier than the latest instant seen, since files stream in landing order
   and all lines of a file share its instant (a one-row-per-batch index of
   the staged epochs answers this without reading staged lines);
3. migrates those batches with ``plans.migrate.migrate``, which skips batches
   already judged with all their lines, so re-running an epoch appends nothing
   twice.  A file that lands after its batch was judged makes the whole batch be
   judged again, with all its staged lines.

The stream's own checkpoint records which input files each epoch consumed, so
a restart resumes without loss.  ``finish`` judges the batches still waiting
when the input is known to be complete (their completeness cannot be proven
from later landings, because there are none).

Views kept current with the loads (quarterly report, daily hires with
lateness, first landing per id) are written as per-batch deltas inside the
same migration run, so they count each committed batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hirebase.operators.joins import checked_broadcast
from hirebase.operators.partitioning import spread_for_cpu
from hirebase.plans import migrate as migrate_plan
from hirebase.schemas import LANDING_LINES
from hirebase.sources import fs, loads

STAGED = "staged_lines"
STAGED_INDEX = "staged_index"
INDEX_EVERY = 64

INDEX_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("landed", T.TimestampType()),
    T.StructField("lines", T.LongType()),
    T.StructField("epoch", T.LongType()),
])


def read_landing_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None,
                        glob: str | None = None) -> DataFrame:
    """Landed lines under ``folder`` (Parquet files) as a stream with the fixed landing schema."""
    reader = spark.readStream.schema(LANDING_LINES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def stage(lines: DataFrame, target: str, epoch_id: int) -> DataFrame:
    """Keep one micro-batch's lines, and a one-row-per-batch index of them, under its epoch; returns the index.

    Re-running the same epoch replaces both folders, so staging is idempotent.  Every
    ``INDEX_EVERY`` epochs the index so far is written as one, for readers to start from.
    """
    spark = lines.sparkSession
    folder, index = f"{target}/{STAGED}/epoch={epoch_id}", f"{target}/{STAGED_INDEX}/epoch={epoch_id}"
    lines.write.mode("overwrite").parquet(folder)
    (spark.read.schema(LANDING_LINES).parquet(folder)
     .groupBy("batch_id").agg(F.max("landed_at").alias("landed"), F.count(F.lit(1)).alias("lines"))
     .select("*", F.lit(epoch_id).cast("long").alias("epoch"))
     .write.mode("overwrite").parquet(index))
    if epoch_id % INDEX_EVERY == INDEX_EVERY - 1:
        staged_index(spark, target, epoch_id).write.mode("overwrite").parquet(f"{target}/{STAGED_INDEX}_upto/{epoch_id}")
    return spark.read.schema(INDEX_SCHEMA).parquet(index)


def staged_index(spark: SparkSession, target: str, epoch_id: int) -> DataFrame:
    """(batch_id, landed, lines, epoch) of every batch staged up to an epoch and the epochs that hold its lines."""
    path, summary = f"{target}/{STAGED_INDEX}", (epoch_id + 1) // INDEX_EVERY * INDEX_EVERY - 1
    while summary >= 0 and not fs.exists(spark, f"{path}_upto/{summary}/_SUCCESS"):
        summary -= INDEX_EVERY
    folders = [f"{path}_upto/{summary}"] if summary >= 0 else []
    folders += [folder for n in range(max(summary, -1) + 1, epoch_id + 1) if fs.exists(spark, folder := f"{path}/epoch={n}")]
    return spark.read.schema(INDEX_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], INDEX_SCHEMA)


def newest_epoch(spark: SparkSession, target: str) -> int:
    """The last epoch that was staged, -1 if there is none."""
    return max((int(name.split("=")[1]) for name in fs.list_children(spark, f"{target}/{STAGED_INDEX}") if "=" in name), default=-1)


def staged_lines(spark: SparkSession, target: str, batches: DataFrame, epoch_id: int) -> DataFrame | None:
    """All staged lines of ``batches``, read from the epochs that hold them; None without any.

    Lines are staged in landing order, so the range of the ids lets the scan skip most
    of an epoch of which only a few batches are left.
    """
    index = staged_index(spark, target, epoch_id)
    held = (index.join(checked_broadcast(batches), "batch_id", "left_semi")
            .groupBy("epoch").agg(F.min("batch_id").alias("low"), F.max("batch_id").alias("high")).orderBy("epoch").collect())
    if not held:
        return None
    staged = (spark.read.schema(LANDING_LINES).parquet(*[f"{target}/{STAGED}/epoch={e.epoch}" for e in held])
              .where(F.col("batch_id").between(min(e.low for e in held), max(e.high for e in held))))
    return spread_for_cpu(staged).join(checked_broadcast(batches), "batch_id", "left_semi")


def judge_complete_batches(spark: SparkSession, target: str, epoch_id: int, derived=None, everything: bool = False,
                           after_load=None) -> None:
    """Migrate the staged batches that are complete (all of them when ``everything``).

    Only the index (one row per batch and epoch) is scanned to find them and to count
    their lines, and only the epochs holding their lines are read.  ``after_load`` is called with
    the target after each migration, to refresh reports that follow the loads.
    """
    index = staged_index(spark, target, epoch_id)
    judged = loads.judged_lines(spark, target).withColumnRenamed("lines", "judged")
    batches = (index.groupBy("batch_id").agg(F.max("landed").alias("landed"), F.sum("lines").alias("lines"))
               .join(judged, "batch_id", "left").where("judged is null or lines > judged"))
    if not everything:
        latest = index.agg(F.max("landed").alias("latest"))
        batches = batches.join(latest, F.col("landed") < F.col("latest"))
    complete = batches.select("batch_id", "lines").checkpoint()
    lines = staged_lines(spark, target, complete, epoch_id)
    if lines is None:
        return
    migrate_plan.migrate(spark, lines, target, derived=derived, landed=complete)
    if after_load:
        after_load(target)


def start(landing_stream: DataFrame, target: str, checkpoint: str, derived=None,
          available_now: bool = True, processing_time: str | None = None, after_load=None) -> StreamingQuery:
    """Start the streaming migration of ``landing_stream`` into ``target``."""

    def each_batch(lines: DataFrame, epoch_id: int) -> None:
        stage(lines, target, epoch_id)
        judge_complete_batches(lines.sparkSession, target, epoch_id, derived, after_load=after_load)

    writer = landing_stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def finish(spark: SparkSession, target: str, derived=None, after_load=None) -> DataFrame:
    """Judge every staged batch still waiting (input known complete); return the summary."""
    judge_complete_batches(spark, target, newest_epoch(spark, target), derived, everything=True, after_load=after_load)
    return migrate_plan.migration_summary(spark, target)
