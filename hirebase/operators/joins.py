"""Joins against dimension-sized tables.

A side is broadcast only after a bounded read proves that it holds at most
``max_rows`` rows and ``MAX_TEXT_BYTES`` of text; otherwise the join is left to
the planner, which shuffles both sides on the key (and, with adaptive execution,
splits skewed keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side we broadcast: a million rows of ids, with labels or digests of
# about a hundred bytes each.
DEFAULT_BROADCAST_ROWS = 1_000_000
MAX_TEXT_BYTES = 100_000_000


def is_small(df: DataFrame, max_rows: int, max_text_bytes: int = MAX_TEXT_BYTES) -> bool:
    """True when ``df`` is within both limits; reads at most one row more than ``max_rows``."""
    text = F.lit(0).cast("long")
    for name, kind in df.dtypes:
        if kind.startswith(("string", "binary")):
            text += F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0))
    rows, text_bytes = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(text)).first()
    return rows <= max_rows and (text_bytes or 0) <= max_text_bytes


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it is proven small, else unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` when its size is proven."""
    return large.join(checked_broadcast(small, max_rows), on, how)
