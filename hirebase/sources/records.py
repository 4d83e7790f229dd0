"""Report export: rows written as JSON records, one object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_records(report: DataFrame, folder: str) -> str:
    """Store report rows as JSON records in a new folder and return it.

    NULL values are written as explicit ``null`` so each record names every
    column.  The folder must not exist yet: a report never replaces another.
    """
    report.write.mode("errorifexists").option("ignoreNullFields", "false").json(folder)
    return folder


def read_records(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Read stored report records back with the report's schema."""
    return spark.read.schema(schema).json(folder)
