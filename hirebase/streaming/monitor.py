"""Landed, set-aside and malformed lines per file type and landing hour, as lines stream in.

A line's status can depend on the lines before it in its file, so each micro-batch keeps
its lines and judges the files that it touches with all of their lines so far.  The
counts of those files are written under ``<output>/epoch=<id>`` (a re-run epoch replaces
its folder), and the latest row of every file counts, however late its lines land.

``compact`` writes the current rows as a snapshot under
``<output>/_snapshots/upto=<epoch>``; later reads take the newest complete
snapshot plus only the epoch folders after it, so a long-running monitor neither
lists nor reads its whole history.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirebase.operators.classify import MALFORMED, REJECTED, classify_lines
from hirebase.sources import fs
from hirebase.streaming.migration import stage, staged_lines

# Folder under the output for snapshots; a leading underscore keeps it out of
# the partition discovery of the epoch folders.
SNAPSHOTS = "_snapshots"
STAGED = "_staged"
KEY = ["batch_id", "object_name", "hour"]
COUNTS = ["lines", "rejected", "malformed"]


def file_counts(lines: DataFrame) -> DataFrame:
    """Lines by status of every file, given all of its lines so far."""
    return (classify_lines(lines).groupBy("batch_id", "object_name", F.date_trunc("hour", "landed_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("status") == REJECTED).alias("rejected"),
                 F.count_if(F.col("status") == MALFORMED).alias("malformed")))


def start(landing_stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def each_batch(lines: DataFrame, epoch_id: int) -> None:
        spark, staged = lines.sparkSession, f"{output}/{STAGED}"
        touched = stage(lines, staged, epoch_id).select("batch_id").checkpoint()
        found = staged_lines(spark, staged, touched, epoch_id)
        if found is not None:
            file_counts(found).write.mode("overwrite").parquet(f"{output}/epoch={epoch_id}")

    writer = landing_stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _latest(rows: DataFrame) -> DataFrame:
    """The row of the highest epoch per key (a partial aggregation, no sort of all rows)."""
    return (rows.groupBy(*KEY)
            .agg(F.max_by(F.struct(*COUNTS), "epoch").alias("_v"), F.max("epoch").alias("epoch"))
            .select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in COUNTS], "epoch"))


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    return [int(name[len(prefix):]) for name in fs.list_children(spark, folder) if name.startswith(prefix)]


def _newest_snapshot(spark: SparkSession, output: str) -> int | None:
    """Epoch of the newest snapshot whose write completed, if any."""
    done = [n for n in _numbered(spark, f"{output}/{SNAPSHOTS}", "upto=")
            if fs.exists(spark, f"{output}/{SNAPSHOTS}/upto={n}/_SUCCESS")]
    return max(done) if done else None


def _state(spark: SparkSession, output: str, upto: int | None = None) -> DataFrame:
    """Latest row per key over the newest snapshot and the epochs after it (up to ``upto``)."""
    snapshot = _newest_snapshot(spark, output)
    if snapshot is not None and upto is not None and snapshot > upto:
        snapshot = None
    epochs = [n for n in _numbered(spark, output, "epoch=") if n > (-1 if snapshot is None else snapshot) and (upto is None or n <= upto)]
    parts = [spark.read.option("basePath", output).parquet(*(f"{output}/epoch={n}" for n in epochs))] if epochs else []
    if snapshot is not None:
        parts.append(spark.read.parquet(f"{output}/{SNAPSHOTS}/upto={snapshot}"))
    return _latest(functools.reduce(DataFrame.unionByName, parts))


def compact(spark: SparkSession, output: str) -> int | None:
    """Snapshot the current rows up to the latest written epoch; returns that epoch.

    Epochs written while the snapshot is taken are newer than it and stay
    visible; a snapshot counts only once its write has completed.
    """
    epochs = _numbered(spark, output, "epoch=")
    if not epochs:
        return None
    upto = max(epochs)
    if _newest_snapshot(spark, output) == upto:
        return upto
    _state(spark, output, upto).write.mode("overwrite").parquet(f"{output}/{SNAPSHOTS}/upto={upto}")
    return upto


def current(spark: SparkSession, output: str) -> DataFrame:
    """The counts of every file type and landing hour over all lines so far."""
    return (_state(spark, output).groupBy("object_name", "hour").agg(*(F.sum(name).alias(name) for name in COUNTS))
            .orderBy("object_name", "hour"))
