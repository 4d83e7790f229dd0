"""The hiring tables: names, column types, landing files and Avro records.

One ``TableSpec`` per table drives loading, backup and reset, so the three jobs
agree on names, column order and types.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str                 # table name in the hiring database
    landing_file: str         # name of the CSV file that lands for it
    stored: T.StructType      # column types as the hiring tables store them
    loaded: T.StructType      # column types of rows the migration appends
    id_fields: tuple[int, ...]  # 1-based CSV positions that hold integer ids
    time_field: int | None    # 1-based CSV position of the hire time, if any
    avro_record: dict         # Avro record schema of the table's backup

    @property
    def arity(self) -> int:
        return len(self.loaded.fields)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.loaded.fields]

    @property
    def avro_schema_json(self) -> str:
        return json.dumps(self.avro_record)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Avro record schemas of the backups; every field is required (not nullable).
EMPLOYEE_RECORD = {
    "type": "record",
    "name": "Employee",
    "fields": [
        {"name": "id", "type": "int"},
        {"name": "name", "type": "string"},
        {"name": "datetime", "type": {"type": "long", "logicalType": "timestamp-micros"}},
        {"name": "department_id", "type": "int"},
        {"name": "job_id", "type": "int"},
    ],
}
DEPARTMENT_RECORD = {
    "type": "record",
    "name": "Department",
    "fields": [
        {"name": "id", "type": "int"},
        {"name": "department", "type": "string"},
    ],
}
JOB_RECORD = {
    "type": "record",
    "name": "Job",
    "fields": [
        {"name": "id", "type": "int"},
        {"name": "job", "type": "string"},
    ],
}

EMPLOYEES = TableSpec(
    name="employees",
    landing_file="hired_employees.csv",
    stored=_struct(("id", T.LongType()), ("name", T.StringType()), ("datetime", T.TimestampNTZType()),
                   ("department_id", T.LongType()), ("job_id", T.LongType())),
    loaded=_struct(("id", T.IntegerType()), ("name", T.StringType()), ("datetime", T.TimestampNTZType()),
                   ("department_id", T.IntegerType()), ("job_id", T.IntegerType())),
    id_fields=(1, 4, 5),
    time_field=3,
    avro_record=EMPLOYEE_RECORD,
)
DEPARTMENTS = TableSpec(
    name="departments",
    landing_file="departments.csv",
    stored=_struct(("id", T.LongType()), ("department", T.StringType())),
    loaded=_struct(("id", T.IntegerType()), ("department", T.StringType())),
    id_fields=(1,),
    time_field=None,
    avro_record=DEPARTMENT_RECORD,
)
JOBS = TableSpec(
    name="jobs",
    landing_file="jobs.csv",
    stored=_struct(("id", T.LongType()), ("job", T.StringType())),
    loaded=_struct(("id", T.IntegerType()), ("job", T.StringType())),
    id_fields=(1,),
    time_field=None,
    avro_record=JOB_RECORD,
)

# The three hiring tables, in the order the backup writes them.
HIRING_TABLES: dict[str, TableSpec] = {s.name: s for s in (EMPLOYEES, DEPARTMENTS, JOBS)}
# Landing file name -> table it loads into.
LANDING_FILES: dict[str, TableSpec] = {s.landing_file: s for s in HIRING_TABLES.values()}

LANDING_LINES = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("object_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
])


def spec(name: str) -> TableSpec:
    """The spec of a hiring table; any other name is refused."""
    try:
        return HIRING_TABLES[name]
    except KeyError:
        raise ValueError(f"not a hiring table: {name!r} (expected one of {sorted(HIRING_TABLES)})") from None
