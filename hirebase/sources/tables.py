"""Reading and writing the hiring tables.

A *table location* is either a folder holding one Parquet table per hiring
table (``<folder>/<name>.parquet`` or ``<folder>/<name>``), a mapping from
table name to path, or ``catalog:<database>`` for tables in the session
catalog.  Tables are read with their stored schema.  The folder may also be the
target of a migration, or a snapshot of one; then only committed rows are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hirebase.schemas import HIRING_TABLES, spec
from hirebase.sources import fs, load_log, loads

TableLocation = str | Mapping[str, str] | loads.Snapshot


TABLE_LOG = "table_log"


def replace_tables(spark: SparkSession, location: str, tables: dict[str, DataFrame]) -> None:
    """Give hiring tables of a folder new content, all in one step.

    The new tables are written whole into a folder of their own; an entry in the
    folder's log then makes readers turn to it.  Whatever stops before that entry
    leaves all tables as they were.  Tables not named here keep their content.
    """
    base = location.rstrip("/")
    version = f"tables-{uuid.uuid4().hex}"
    current = read_hiring_tables(spark, base)
    for name, rows in {**current, **tables}.items():
        rows.write.parquet(f"{base}/{version}/{name}")
    load_log.add(spark, f"{base}/{TABLE_LOG}", "tables", version)


def _version(spark: SparkSession, base: str) -> str | None:
    """The folder that the last complete replacement of the tables wrote, if there was one."""
    log = f"{base}/{TABLE_LOG}"
    for number in range(load_log.newest(spark, log), 0, -1):
        if entry := load_log.read(spark, log, number):
            return f"{base}/{entry.subject}"
    return None


def table_path(spark: SparkSession, location: TableLocation, name: str) -> str:
    """Path of one table inside a table location."""
    if isinstance(location, Mapping):
        return location[name]
    base = location.rstrip("/")
    if name in HIRING_TABLES and (version := _version(spark, base)):
        return f"{version}/{name}"
    for candidate in (f"{base}/{name}.parquet", f"{base}/{name}"):
        if fs.exists(spark, candidate):
            return candidate
    return f"{base}/{name}"


def read_table(spark: SparkSession, location: TableLocation, name: str) -> DataFrame:
    """One table of a table location, with its stored columns only."""
    if name in HIRING_TABLES and loads.is_target(spark, location):
        return loads.stored_rows(spark, location if isinstance(location, loads.Snapshot) else location.rstrip("/"), name)
    if isinstance(location, str) and location.startswith("catalog:"):
        database = location.split(":", 1)[1]
        df = spark.table(f"{database}.{name}" if database else name)
    else:
        df = spark.read.parquet(table_path(spark, location, name))
    if name in HIRING_TABLES:
        df = df.select(*spec(name).stored.fieldNames())
    return df


def scan_hiring_table(spark: SparkSession, location: TableLocation, name: str) -> DataFrame:
    """Every row and column of one hiring table; any other table name is refused."""
    spec(name)
    return read_table(spark, location, name)


def read_hiring_tables(spark: SparkSession, location: TableLocation) -> dict[str, DataFrame]:
    """The three hiring tables of a location, by name."""
    return {name: scan_hiring_table(spark, location, name) for name in HIRING_TABLES}
