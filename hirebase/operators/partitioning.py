"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Give CPU-bound per-row work at least one partition per core.

    Inputs read from a few large files (or one row group) arrive in fewer
    partitions than the cluster has cores; those are dealt round-robin across
    the cores.  Inputs already split finer are left as they are, so at scale
    this adds no shuffle.  Streams are left alone.

    Call it on a file scan (optionally filtered or projected), as the table
    readers do: finding the partition count of a plan that holds a shuffle or
    broadcast would run that part of the plan once more.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
