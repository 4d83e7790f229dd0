"""Records of landed CSV files whose quoted line breaks spread them over several lines.

Whether a line continues a quoted field depends on all lines before it.  Each line
maps the state before it (in a quoted field or not) to the state after it, and such
maps can be put together, so the states of a file are found in parallel: every chunk of
lines is summed up as one map, the chunks' maps are chained, and each chunk is then
gone through on its own.  Only lines with a quote change anything, and only files in
which a line leaves a quote open take part, which are looked for first; all others keep
one record a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirebase.functions.text import leaves_quote_open
from hirebase.operators.joins import DEFAULT_BROADCAST_ROWS, checked_broadcast, is_small

FILE = ["batch_id", "object_name"]
CHUNK_LINES = 65_536
# Longest record that is put together, in chunks that it covers: about a million lines.
MAX_CHUNKS = 16


def _odd(turns: Column) -> Column:
    return turns % 2 == 1


def _open_before(rows: DataFrame, part: list[str], order: str, start: Column) -> DataFrame:
    """``rows`` with ``open``: the state before each, from ``start`` before the first of its part.

    A row's map is ``fresh``, the state after it when entered outside quotes, and
    ``inside``, that when entered within them.  The state is what the last constant map
    gave, or else ``start``, turned over as often as a map since then swaps both.
    """
    upto = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = upto.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_turns", F.sum((F.col("fresh") & ~F.col("inside")).cast("int")).over(upto))
    fixed = F.when(F.col("fresh") == F.col("inside"), F.struct(F.col("fresh").alias("open"), F.col("_turns").alias("turns")))
    turns = F.coalesce(F.max("_turns").over(before), F.lit(0))
    return (rows.withColumn("_fixed", F.last(fixed, ignorenulls=True).over(before)).withColumn("_turned", turns)
            .withColumn("open", F.when(F.col("_fixed").isNull(), start != _odd(F.col("_turned")))
                        .otherwise(F.col("_fixed.open") != _odd(F.col("_turned") - F.col("_fixed.turns"))))
            .drop("_turns", "_fixed", "_turned"))


def _maps(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    quoted = line.contains('"')
    return lines.withColumns({"fresh": quoted & leaves_quote_open(line),
                              "inside": ~quoted | leaves_quote_open(F.concat(F.lit('"'), line))})


def open_files(lines: DataFrame) -> DataFrame:
    """``batch_id, object_name`` of the files in which a line leaves a quote open."""
    line = F.col("line")
    return lines.where(line.contains('"') & leaves_quote_open(line)).select(*FILE).distinct()


def open_chunks(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``batch_id, object_name, chunk, open, since`` for each chunk of the files of ``lines``.

    ``open`` is the state before the chunk, ``since`` the line where the record began that it continues.
    """
    step = F.struct("line_no", "fresh", "inside")
    chunks = (_maps(lines).groupBy(*FILE, F.floor(F.col("line_no") / chunk_lines).alias("chunk"))
              .agg(F.array_sort(F.collect_list(F.when(F.col("fresh") | ~F.col("inside"), step))).alias("steps")))

    def passed(state: Column, step: Column) -> Column:
        after = F.when(state["open"], step["inside"]).otherwise(step["fresh"])
        begun = F.when(after & ~state["open"], step["line_no"]).when(after, state["begun"])
        return F.struct(after.alias("open"), begun.alias("begun"))

    def gone_through(entered: bool) -> Column:
        return F.aggregate("steps", F.struct(F.lit(entered).alias("open"), F.lit(None).cast("long").alias("begun")), passed)

    chained = (chunks.select(*FILE, "chunk", gone_through(False).alias("_outside"), gone_through(True).alias("_within"))
               .withColumn("fresh", F.col("_outside.open")).withColumn("inside", F.col("_within.open")))
    chained = _open_before(chained, FILE, "chunk", F.lit(False))
    earlier = Window.partitionBy(*FILE).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    begun = F.when(F.col("open"), F.col("_within.begun")).otherwise(F.col("_outside.begun"))
    return (chained.withColumn("_begun", begun).withColumn("since", F.last("_begun", ignorenulls=True).over(earlier))
            .select(*FILE, "chunk", "open", F.when(F.col("open"), F.col("since")).alias("since")))


def records_of(lines: DataFrame, chunk_lines: int = CHUNK_LINES,
               max_chunks: int = MAX_CHUNKS) -> tuple[DataFrame | None, DataFrame]:
    """The records of files in which a line leaves a quote open, or None, and the lines of all other files.

    Each of those other lines is a record.  A record put together has its file's ``batch_id``
    and ``object_name``, its ``record`` text, the lines joined with nothing between, and its
    rows of ``lines`` as ``members``, in order.  If it covers more than ``max_chunks`` chunks,
    each line is a row of its own here, with a NULL ``record``.
    """
    files = open_files(lines).checkpoint()
    if files.isEmpty():
        return None, lines
    chunks = open_chunks(lines.join(checked_broadcast(files), FILE, "left_semi"), chunk_lines).checkpoint()
    hint = F.broadcast if is_small(chunks, DEFAULT_BROADCAST_ROWS) else (lambda rows: rows)
    lengths = F.count(F.when(F.col("open"), 1)).over(Window.partitionBy(*FILE, "since"))
    part = [*FILE, "_chunk"]
    entered = chunks.withColumnsRenamed({"chunk": "_chunk", "open": "_entered", "since": "_since"})
    placed = _maps(lines.withColumn("_chunk", F.floor(F.col("line_no") / chunk_lines))).join(hint(entered), part)
    placed = _open_before(placed, part, "line_no", F.col("_entered"))
    upto = Window.partitionBy(*part).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    first = F.last(F.when(~F.col("open"), F.col("line_no")), ignorenulls=True).over(upto)
    placed = placed.withColumn("_record_line", F.coalesce(first, F.col("_since")))
    endless = chunks.withColumn("_n", lengths).where(F.col("open") & (F.col("_n") > max_chunks)).select(
        *FILE, F.col("since").alias("_record_line"), F.lit(True).alias("_endless")).distinct()
    row = F.struct(*lines.columns)
    grouped = (placed.join(hint(endless), [*FILE, "_record_line"], "left")
               .groupBy(*FILE, "_record_line", F.when(F.col("_endless"), F.col("line_no")).alias("_single"))
               .agg(F.array_sort(F.collect_list(F.struct("line_no", row.alias("row")))).alias("_members")))
    text = F.array_join(F.transform("_members", lambda member: member["row"]["line"]), "")
    several = grouped.select(*FILE, F.when(F.col("_single").isNull(), text).alias("record"), F.col("_members.row").alias("members"))
    return several, lines.join(hint(chunks.select(*FILE).distinct()), FILE, "left_anti")
