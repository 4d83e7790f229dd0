"""Emptying the hiring tables while keeping their definitions.

Tables are emptied one after another in the order jobs, departments,
employees; the reset is not atomic across them, and repeating it is harmless.
Only the three hiring tables can be named.  In the target of a migration the
rows of a table become void; the same delivery can then be loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hirebase.schemas import spec
from hirebase.sources import fs, loads
from hirebase.sources.tables import TableLocation, read_table, table_path

RESET_ORDER = ("jobs", "departments", "employees")

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_before", T.LongType()),
    T.StructField("rows_after", T.LongType()),
])


def _catalog_name(location: str, name: str) -> str:
    database = location.split(":", 1)[1]
    return f"{database}.{name}" if database else name


def _data_entries(spark: SparkSession, path: str) -> list[str]:
    """Entries of a table folder that hold data (not markers such as _SUCCESS)."""
    return [c for c in fs.list_children(spark, path) if not c.startswith(("_", "."))]


def _empty(spark: SparkSession, location: TableLocation, name: str) -> None:
    if isinstance(location, str) and location.startswith("catalog:"):
        table = _catalog_name(location, name)
        if spark.catalog.getTable(table).tableType == "MANAGED":
            spark.sql(f"TRUNCATE TABLE {table}")
        else:
            # external tables refuse TRUNCATE; overwriting with no rows empties them
            empty = spark.createDataFrame([], spark.table(table).schema)
            empty.write.insertInto(table, overwrite=True)
        return
    if loads.is_target(spark, location):
        loads.void_table(spark, location.rstrip("/"), name)
        return
    path = table_path(spark, location, name)
    entries = _data_entries(spark, path)
    if not entries:
        return
    schema = spark.read.parquet(path).schema
    partitions = sorted({e.split("=", 1)[0] for e in entries if "=" in e})
    writer = spark.createDataFrame([], schema).write.mode("overwrite")
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(path)


def _count(spark: SparkSession, location: TableLocation, name: str) -> int:
    if isinstance(location, str) and location.startswith("catalog:"):
        return spark.table(_catalog_name(location, name)).count()
    if loads.is_target(spark, location):
        return read_table(spark, location, name).count()
    path = table_path(spark, location, name)
    if not _data_entries(spark, path):
        return 0
    return spark.read.parquet(path).count()


def reset(spark: SparkSession, location: TableLocation, names: tuple[str, ...] = RESET_ORDER) -> DataFrame:
    """Empty the named hiring tables at ``location`` in order; report rows before and after."""
    for name in names:
        spec(name)  # refuses anything but the hiring tables
    report = []
    for name in names:
        before = _count(spark, location, name)
        _empty(spark, location, name)
        report.append((name, before, _count(spark, location, name)))
    return spark.createDataFrame(report, REPORT_SCHEMA)
