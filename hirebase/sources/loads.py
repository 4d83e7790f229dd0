"""Storage of a migration target: loaded rows under runs, and what makes them visible.

Layout under a target folder ``T``::

    T/<table>/load_run=<run>/...        rows appended by a run
    T/load_rejects/load_run=<run>/...   lines that it set aside
    T/load_views/<view>/load_run=<run>/...
    T/load_ledger/load_run=<run>/...    one row per batch and file that it judged
    T/load_withdrawals/load_run=<run>/  loads that it takes back, by run, batch and table
    T/load_log/<number>                 ``commit <run>``, ``withdraw <run>`` or ``reset <table>``

An entry of the log is one file, so a run counts whole or not at all, wherever it
stopped.  A batch that is judged again (because more of its lines landed, or after a
reset) belongs to its newest committed run; rows of older runs are no longer seen.
Nothing is ever overwritten.

Readers take a target's folder, or a ``Snapshot`` of it, which later events don't change.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirebase.operators.joins import checked_broadcast
from hirebase.schemas import HIRING_TABLES
from hirebase.sources import fs, load_log

RUN_COLUMN = "load_run"
LINEAGE_FIELDS = [T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.LongType())]
LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("loaded", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


STATE_SCHEMA = T.StructType([*LEDGER_SCHEMA.fields, T.StructField(RUN_COLUMN, T.StringType()),
                             T.StructField("entry", T.LongType()), T.StructField("withdrawn", T.BooleanType())])
WITHDRAWALS_SCHEMA = T.StructType([T.StructField("loaded_by", T.StringType()), T.StructField("batch_id", T.LongType()),
                                   T.StructField("table_name", T.StringType())])


class Snapshot(NamedTuple):
    """A target as it stood at one moment: its folder and the ledger rows in force then."""

    target: str
    state: DataFrame


Target = str | Snapshot


def new_run_id() -> str:
    """Name of a new run; the log, not the name, says which run is newer."""
    return f"run-{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def is_target(spark: SparkSession, location) -> bool:
    """True if a table location is the target of a migration."""
    return isinstance(location, Snapshot) or (isinstance(location, str) and not location.startswith("catalog:")
            and fs.exists(spark, f"{location.rstrip('/')}/load_ledger"))


def append(df: DataFrame, path: str, run_id: str) -> None:
    """Add rows under a run; they stay unseen until it is committed."""
    df.withColumn(RUN_COLUMN, F.lit(run_id)).write.mode("append").partitionBy(RUN_COLUMN).parquet(path)


def commit(spark: SparkSession, target: str, run_id: str, kind: str = "commit") -> None:
    """Make everything that a run has written count, in one step."""
    number = load_log.add(spark, f"{target}/load_log", kind, run_id)
    if number % load_log.SUMMARY_EVERY == 0:
        summarise(spark, target, number)


def void_table(spark: SparkSession, target: str, table: str) -> None:
    """Make all rows that a table holds so far unseen; its batches can be loaded again."""
    commit(spark, target, table, "reset")


def withdraw(spark: SparkSession, target: str, loads: DataFrame) -> None:
    """Take back loads (``load_run, batch_id, table_name`` of ledger rows) without voiding their batches.

    Their rows are no longer seen, and no later run loads the same lines again.
    """
    run_id = new_run_id()
    append(loads.select(F.col(RUN_COLUMN).alias("loaded_by"), "batch_id", "table_name"), f"{target}/load_withdrawals", run_id)
    commit(spark, target, run_id, "withdraw")


def read_runs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows under ``path``, committed or not, with their run."""
    full = T.StructType(schema.fields + [T.StructField(RUN_COLUMN, T.StringType())])
    if not fs.exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def _of_runs(spark: SparkSession, path: str, schema: T.StructType, runs: list[str]) -> DataFrame:
    """Rows of some runs, of which only the folders are listed."""
    full = T.StructType(schema.fields + [T.StructField(RUN_COLUMN, T.StringType())])
    folders = [folder for run in runs if fs.exists(spark, folder := f"{path}/{RUN_COLUMN}={run}")]
    return spark.read.schema(full).option("basePath", path).parquet(*folders) if folders else spark.createDataFrame([], full)


def _state(spark: SparkSession, target: str) -> tuple[DataFrame, dict[str, int], load_log.Position]:
    """Ledger rows of each batch's newest run, the number of each table's last reset, and the log's position."""
    log = f"{target}/load_log"
    at = load_log.position(spark, log)
    commits = {entry.subject: entry.number for entry in at.entries if entry.kind == "commit"}
    resets = dict(at.remarks.get("resets", {}))
    for entry in at.entries:
        if entry.kind == "reset":
            resets[entry.subject] = max(entry.number, resets.get(entry.subject, 0))
    numbers = F.create_map(*(F.lit(x) for item in commits.items() for x in item)) if commits else F.create_map()
    rows = (_of_runs(spark, f"{target}/load_ledger", LEDGER_SCHEMA, list(commits))
            .withColumn("entry", numbers[F.col(RUN_COLUMN)].cast("long") if commits else F.lit(0).cast("long"))
            .withColumn("withdrawn", F.lit(False)))
    if at.summary:
        rows = rows.unionByName(spark.read.schema(STATE_SCHEMA).parquet(load_log.summary_folder(log, at.summary)))
    newest = F.max("entry").over(Window.partitionBy("batch_id"))
    rows = rows.withColumn("_newest", newest).where(F.col("entry") == F.col("_newest")).drop("_newest")
    withdrawals = [entry.subject for entry in at.entries if entry.kind == "withdraw"]
    if withdrawals:
        taken = (_of_runs(spark, f"{target}/load_withdrawals", WITHDRAWALS_SCHEMA, withdrawals)
                 .select(F.col("loaded_by").alias(RUN_COLUMN), "batch_id", "table_name", F.lit(True).alias("_taken")).distinct())
        rows = (rows.join(taken, [RUN_COLUMN, "batch_id", "table_name"], "left")
                .withColumn("withdrawn", F.col("withdrawn") | F.coalesce("_taken", F.lit(False))))
    return rows.select(*STATE_SCHEMA.fieldNames()), resets, at


def summarise(spark: SparkSession, target: str, number: int) -> None:
    """Write down the ledger in force after the log's entries up to ``number``, for readers to start from."""
    rows, resets, at = _state(spark, target)
    if any(entry.number > number for entry in at.entries) or number in at.missing:
        return  # others write already; the next summary covers these entries
    folder = load_log.summary_folder(f"{target}/load_log", number)
    rows.write.mode("overwrite").parquet(folder)
    load_log.publish_summary(spark, f"{target}/load_log", number, {"resets": resets, "missing": at.missing})


def _in_force(spark: SparkSession, target: Target) -> DataFrame:
    """Ledger rows of each batch's newest committed run, with ``live``: not void by a reset."""
    if isinstance(target, Snapshot):
        return target.state
    rows, resets, _ = _state(spark, target)
    live = F.lit(True)
    for table, number in resets.items():
        live = live & ((F.col("table_name") != table) | (F.col("entry") > number))
    return rows.withColumn("live", live)


def snapshot(spark: SparkSession, target: Target) -> Snapshot:
    """The target as it stands now; whatever happens to it later, readers of the snapshot see the same rows."""
    return Snapshot(folder_of(target), _in_force(spark, target).checkpoint())


def folder_of(target: Target) -> str:
    return target.target if isinstance(target, Snapshot) else target.rstrip("/")


def ledger(spark: SparkSession, target: Target) -> DataFrame:
    """Ledger rows in force: batch, file, counts, status, number of lines, commit time and run.

    A load that was taken back has status ``withdrawn`` and no loaded rows.
    """
    rows = _in_force(spark, target).where("live")
    return rows.withColumns({"loaded": F.when(F.col("withdrawn"), 0).otherwise(F.col("loaded")),
                             "status": F.when(F.col("withdrawn"), "withdrawn").otherwise(F.col("status"))}).select(
        *LEDGER_SCHEMA.fieldNames(), RUN_COLUMN)


def judged_lines(spark: SparkSession, target: Target) -> DataFrame:
    """``batch_id, lines``: how many lines of a batch its run in force has judged; a void batch is left out."""
    return (_in_force(spark, target).groupBy("batch_id")
            .agg(F.sum("lines").alias("lines"), F.bool_and("live").alias("live")).where("live").drop("live"))


def committed(spark: SparkSession, target: Target, rows: DataFrame, table: str | None = None) -> DataFrame:
    """The rows of ``rows`` whose run is in force for their batch and table, without their run.

    Without ``table`` the rows name their own and are no loaded ones, so withdrawals don't concern them.
    """
    keys = [RUN_COLUMN, "batch_id"] + (["table_name"] if table is None else [])
    runs = _in_force(spark, target).where("live")
    if table is not None:
        runs = runs.where((F.col("table_name") == table) & ~F.col("withdrawn"))
    return rows.join(checked_broadcast(runs.select(keys).distinct()), keys, "left_semi").drop(RUN_COLUMN)


def loaded_rows(spark: SparkSession, target: Target, table: str) -> DataFrame:
    """Rows in force of one table, with batch_id and line_no."""
    schema = T.StructType(LINEAGE_FIELDS + HIRING_TABLES[table].loaded.fields)
    return committed(spark, target, read_runs(spark, f"{folder_of(target)}/{table}", schema), table)


def stored_rows(spark: SparkSession, target: Target, table: str) -> DataFrame:
    """Rows in force of one table, with the columns and types of the hiring tables."""
    return loaded_rows(spark, target, table).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in HIRING_TABLES[table].stored.fields])
