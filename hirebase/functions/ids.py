"""Integer ids written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# An id is an optionally signed run of ASCII digits.
_ID_TEXT = r"\A[+-]?[0-9]+\z"


def parse_int32(text: Column) -> Column:
    """The value of an id written as text, NULL unless it is a 32-bit integer."""
    return F.when(text.rlike(_ID_TEXT), text.try_cast("int"))


def fits_int32(value: Column) -> Column:
    """True when a non-null integer lies in the signed 32-bit range."""
    return value.between(INT32_MIN, INT32_MAX)
