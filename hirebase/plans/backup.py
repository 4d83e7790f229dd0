"""Backup of the hiring tables to Avro, and the rows that would block it.

Each table is written whole under its named Avro record (``Employee``,
``Department``, ``Job``) whose fields are all required 32-bit ints, strings or
a ``timestamp-micros`` long.  A NULL, or an integer outside the 32-bit range,
cannot be written, so such *blocking* rows are counted before each write and
the first table that has any stops the backup: it and the tables after it are
not written.  Every backup goes to a new folder, so a failed one never touches
the previous backup.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirebase.functions import fits_int32, ntz_from_utc_instant, utc_instant
from hirebase.schemas import HIRING_TABLES, spec
from hirebase.sources import fs
from hirebase.sources.avro import read_avro, write_avro
from hirebase.sources.tables import replace_tables

BACKUP_ORDER = ("employees", "departments", "jobs")

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("blocking_rows", T.LongType()),
    T.StructField("written", T.BooleanType()),
])


class BackupRefused(RuntimeError):
    """Raised when a table holds values its Avro record cannot take."""

    def __init__(self, table: str, blocking: int, report: list[tuple]):
        super().__init__(f"backup stopped at {table}: {blocking} row(s) hold NULL or out-of-range values")
        self.table = table
        self.report = report


def _blocking_columns(df: DataFrame, table: str) -> list[tuple[str, Column]]:
    """(column, condition) pairs: the value in that column cannot be backed up."""
    out = []
    for field in spec(table).stored.fields:
        c = F.col(field.name)
        bad = c.isNull()
        if isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType)):
            bad = bad | ~fits_int32(c)
        out.append((field.name, bad))
    return out


def blocking_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table row and column whose value blocks the backup (table_name, id, column_name)."""
    parts = []
    for table in BACKUP_ORDER:
        df = tables[table]
        checks = _blocking_columns(df, table)
        flagged = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
        parts.append(df.select(F.lit(table).alias("table_name"), F.col("id").cast("long").alias("id"),
                               F.explode(flagged).alias("column_name")))
    return reduce(DataFrame.unionByName, parts)


def writable_rows(df: DataFrame, table: str) -> DataFrame:
    """The rows of a table that a backup can hold."""
    blocked = F.lit(False)
    for _, cond in _blocking_columns(df, table):
        blocked = blocked | cond
    return df.where(~blocked)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Columns of the table's Avro record, cast to its types; hire times read as UTC."""
    cols = []
    for field in spec(table).stored.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(utc_instant(c).alias(field.name))
        elif isinstance(field.dataType, (T.LongType, T.IntegerType)):
            cols.append(c.cast("int").alias(field.name))
        else:
            cols.append(c.alias(field.name))
    return df.select(*cols)


def restore_view(df: DataFrame, table: str) -> DataFrame:
    """Rows read back from a backup, with the table's stored column types."""
    cols = []
    for field in spec(table).stored.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(ntz_from_utc_instant(c).alias(field.name))
        else:
            cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def new_backup_folder(root: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/backup-{stamp}-{uuid.uuid4().hex[:12]}"


def backup(spark: SparkSession, tables: dict[str, DataFrame], root: str,
           names: tuple[str, ...] = BACKUP_ORDER) -> tuple[str, DataFrame]:
    """Back up ``names`` (hiring tables only) to a new folder under ``root``.

    Returns the backup folder and the report (table_name, rows, blocking_rows,
    written).  Raises ``BackupRefused`` (carrying the report) at the first
    table with a blocking row.
    """
    for name in names:
        if name not in HIRING_TABLES:
            raise ValueError(f"not a hiring table: {name!r}")
    folder = new_backup_folder(root)
    report: list[tuple] = []
    stopped: tuple[str, int] | None = None
    for name in names:
        df = tables[name]
        blocked = F.lit(False)
        for _, cond in _blocking_columns(df, name):
            blocked = blocked | cond
        counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(blocked).alias("blocking")).first()
        written = False
        if stopped is None and counts["blocking"] == 0:
            write_avro(conform(df, name), f"{folder}/{name}", spec(name).avro_schema_json)
            written = True
        elif stopped is None:
            stopped = (name, counts["blocking"])
        report.append((name, counts["rows"], counts["blocking"], written))
    if stopped is not None:
        raise BackupRefused(stopped[0], stopped[1], report)
    return folder, spark.createDataFrame(report, REPORT_SCHEMA)


def backup_report(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Run a backup and return its report whether or not a table blocked it."""
    try:
        return backup(spark, tables, root)[1]
    except BackupRefused as refused:
        return spark.createDataFrame(refused.report, REPORT_SCHEMA)


def read_backup(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a backup folder, with its stored column types."""
    return restore_view(read_avro(spark, f"{folder}/{table}"), table)


class RestoreRefused(RuntimeError):
    """Raised when a backup lacks a table; nothing has been changed then."""


def restore(spark: SparkSession, folder: str, location: str) -> None:
    """Replace the three hiring tables in the folder ``location`` by those of a backup, all in one step.

    The backup must be complete: a table whose write didn't finish counts as missing.
    """
    missing = [name for name in BACKUP_ORDER if not fs.exists(spark, f"{folder}/{name}/_SUCCESS")]
    if missing:
        raise RestoreRefused(f"the backup {folder} lacks {', '.join(missing)}")
    replace_tables(spark, location, {name: read_backup(spark, folder, name) for name in BACKUP_ORDER})
