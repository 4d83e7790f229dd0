"""Column expressions used across the jobs; all built from ``pyspark.sql.functions``."""

from hirebase.functions.text import (
    WHITESPACE_CODEPOINTS,
    blank_field_position,
    csv_fields,
    fold_name,
    has_blank_field,
    is_blank,
    join_fields,
    trim_whitespace,
)
from hirebase.functions.time import (
    HIRE_TIME_PATTERN,
    epoch_micros,
    hire_year,
    in_year,
    ntz_from_utc_instant,
    ntz_literal,
    parse_hire_time,
    parse_loaded_time,
    utc_instant,
)
from hirebase.functions.ids import parse_int32, fits_int32

__all__ = [
    "WHITESPACE_CODEPOINTS", "blank_field_position", "csv_fields", "fold_name", "has_blank_field",
    "is_blank", "join_fields", "trim_whitespace", "HIRE_TIME_PATTERN", "epoch_micros", "hire_year", "in_year",
    "ntz_from_utc_instant", "ntz_literal", "parse_hire_time", "parse_loaded_time", "utc_instant", "parse_int32", "fits_int32",
]
