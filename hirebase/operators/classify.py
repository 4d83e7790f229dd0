"""Classify landed CSV lines and bind valid records to typed rows.

A file's lines form records, mostly one each (see ``operators.records``); every line has
its record's status:

* ``rejected``  a field is empty or only whitespace (tested first, as the
  load sets such records aside and carries on);
* ``malformed`` otherwise, when the field count differs from the file's, an id
  field is not a 32-bit integer, the hire time is not a real one, or the text is
  not valid UTF-8; an empty line has no fields and is malformed; a malformed
  record refuses its whole batch;
* ``valid``     everything else.

What belongs to the record as a whole stands on its first line; the others have no
fields and no hire time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebase.functions import blank_field_position, csv_fields, parse_int32, parse_loaded_time
from hirebase.functions.text import may_have_blank_field
from hirebase.operators.records import CHUNK_LINES, FILE, MAX_CHUNKS, records_of
from hirebase.schemas import LANDING_FILES, TableSpec

VALID, REJECTED, MALFORMED = "valid", "rejected", "malformed"
# What is found in the text of a record.
JUDGED = ["fields", "field_count", "ids", "blank_field", "hire_time", "table_name", "status"]


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i - 1)


def _case_by_file(values: dict[str, Column], default: Column | None = None) -> Column:
    expr = None
    for object_name, value in values.items():
        cond = F.col("object_name") == object_name
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(default) if default is not None else expr


def _ids(spec: TableSpec) -> Column:
    return F.array(*[parse_int32(_field(i)) for i in spec.id_fields])


def _ids_ok(spec: TableSpec) -> Column:
    checks = [F.get("ids", place).isNotNull() for place in range(len(spec.id_fields))]
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return ok


def _settled(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with some of its columns computed exactly once per row.

    The values pass through a one-element generator, which the optimizer does
    not inline into later filters or projections; without it a filter on a
    derived column would evaluate the whole derivation again.  Only finished
    columns go in, since Spark interprets what stands within a generator and
    compiles what stands before it.
    """
    return df.select(*[c for c in df.columns if c not in columns], F.inline(F.array(F.struct(*columns))))


def classify_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES, max_chunks: int = MAX_CHUNKS) -> DataFrame:
    """Add ``fields``, ``field_count``, ``ids``, ``blank_field``, ``hire_time``, ``table_name``, ``status`` and ``continues``.

    ``lines`` has at least ``batch_id``, ``object_name``, ``line_no`` and ``line``, and all
    lines of each file in it.  ``ids`` are the id fields of a record as integers, in the
    order of its fields (NULL without the right number of fields).  ``continues`` tells whether a line begins within a quoted
    field.  Lines of files that are not hiring files are malformed, and so are those of a
    record of more than about a million lines, which isn't put together.  A filter on
    ``batch_id`` or ``object_name`` reaches the scan, so no other file's lines are parsed.
    """
    records, others = records_of(lines, chunk_lines, max_chunks)
    single = _judge(others, F.col("line")).select("*", F.lit(False).alias("continues"))
    if records is None:
        return single
    judged = _judge(records, F.coalesce("record", F.lit(""))).select(*FILE, *JUDGED, F.posexplode("members").alias("_place", "_row"))
    first = F.col("_place") == 0
    of_record = {"fields": F.when(first, F.col("fields")).otherwise(F.array().cast("array<string>")),
                 "field_count": F.when(first, F.col("field_count")).otherwise(0), "ids": F.when(first, F.col("ids")),
                 "hire_time": F.when(first, F.col("hire_time"))}
    members = judged.select(*(F.col(name if name in FILE else f"_row.{name}") for name in lines.columns),
                            *(of_record.get(name, F.col(name)).alias(name) for name in JUDGED), (~first).alias("continues"))
    return members.unionByName(single)


def _judge(records: DataFrame, line: Column) -> DataFrame:
    """``records`` with what ``classify_lines`` finds in the text ``line``.

    Parsing is CPU-bound; the landing readers spread a scan that arrives in fewer
    partitions than there are cores.
    """
    parsed = records.withColumn("fields", csv_fields(line))

    specs = LANDING_FILES
    arity = _case_by_file({f: F.lit(s.arity) for f, s in specs.items()})
    ids = _case_by_file({f: _ids(s) for f, s in specs.items()})
    ids_ok = _case_by_file({f: _ids_ok(s) for f, s in specs.items()}, F.lit(False))
    time_specs = {f: s for f, s in specs.items() if s.time_field}
    hire_time = _case_by_file({f: parse_loaded_time(_field(s.time_field)) for f, s in time_specs.items()})
    needs_time = F.col("object_name").isin(list(time_specs))
    field_count = F.size("fields").cast("int")
    shape_ok = F.coalesce(field_count == arity, F.lit(False))

    checked = parsed.withColumns({
        "field_count": field_count,
        "blank_field": F.when(may_have_blank_field(line), blank_field_position(F.col("fields"))),
        "ids": F.when(shape_ok, ids),
        "_time": F.when(shape_ok & needs_time, hire_time),
        "table_name": _case_by_file({f: F.lit(s.name) for f, s in specs.items()}),
    })
    well_formed = (F.col("ids").isNotNull() & ids_ok & (~needs_time | F.col("_time").isNotNull()) & F.is_valid_utf8(line))
    status = (F.when(F.col("blank_field").isNotNull(), F.lit(REJECTED))
              .when(well_formed, F.lit(VALID))
              .otherwise(F.lit(MALFORMED)))
    judged = checked.withColumn("status", status).withColumn("hire_time", F.when(F.col("status") == VALID, F.col("_time")))
    return _settled(judged.drop("_time"), JUDGED)


def without_spent_text(classified: DataFrame) -> DataFrame:
    """Classified lines with what loading them takes, small enough to keep.

    Valid lines lose their raw text and the fields after their last text field, whose
    values ``ids`` and ``hire_time`` hold; all others lose their fields.
    """
    valid = F.col("status") == VALID
    texts = max(i for s in LANDING_FILES.values() for i in range(1, s.arity + 1) if i not in s.id_fields and i != s.time_field)
    return classified.withColumns({"line": F.when(~valid, F.col("line")),
                                   "fields": F.when(valid, F.slice("fields", 1, texts))}).drop("field_count")


def bind_rows(classified: DataFrame, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
    """Typed rows of the valid records of one landing file, plus the ``keep`` columns of their first lines.

    Names keep their padding and the text NULL stays text; ids become 32-bit
    integers and hire times wall-clock timestamps.
    """
    keep = keep or []
    rows = classified.where((F.col("object_name") == spec.landing_file) & (F.col("status") == VALID) & ~F.col("continues"))
    values = []
    for i, field in enumerate(spec.loaded.fields, start=1):
        if i in spec.id_fields:
            values.append(F.get("ids", spec.id_fields.index(i)).alias(field.name))
        elif spec.time_field == i:
            values.append(F.col("hire_time").alias(field.name))
        else:
            values.append(_field(i).alias(field.name))
    return rows.select(*keep, *values)
