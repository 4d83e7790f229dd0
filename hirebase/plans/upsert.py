"""Merging landed hires into the employee table, and the history of each landed id.

The merge keys on employee id: the latest landed line of an id (greatest
landing instant, then batch, then line number) becomes that id's only row;
ids that never landed keep their stored rows untouched.  Picking the latest
line is an aggregation (``max_by``), so an id with very many lines is reduced
inside each partition before any shuffle.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirebase.sources import fs

VALUE_COLUMNS = ["name", "datetime", "department_id", "job_id"]
ORDER = ["landed_at", "batch_id", "line_no"]


def _latest_per_id(landed: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*VALUE_COLUMNS), F.struct(*ORDER)).alias("latest")
    return landed.groupBy("id").agg(latest).select("id", *[F.col(f"latest.{c}").alias(c) for c in VALUE_COLUMNS])


def upsert_employees(employees: DataFrame, landed: DataFrame) -> DataFrame:
    """The employee table after merging landed hires by id (see module docstring)."""
    latest = _latest_per_id(landed).select(
        F.col("id").cast("long").alias("id"), "name", "datetime",
        F.col("department_id").cast("long").alias("department_id"), F.col("job_id").cast("long").alias("job_id"))
    latest = latest.checkpoint()  # read twice below; the landed lines are parsed once
    kept = employees.join(latest.select("id"), "id", "left_anti")
    return kept.select("id", *VALUE_COLUMNS).unionByName(latest)


def upsert_change_counts(employees: DataFrame, landed: DataFrame) -> DataFrame:
    """Per landed id: whether the merge inserts, updates or leaves it unchanged."""
    per_version = landed.groupBy("id", *VALUE_COLUMNS).agg(F.max(F.struct(*ORDER)).alias("_last"))
    per_id = per_version.groupBy(F.col("id").cast("long").alias("id")).agg(
        F.count(F.lit(1)).alias("landed_versions"),
        F.max_by(F.struct(*VALUE_COLUMNS), "_last").alias("_latest"))
    latest = per_id.select("id", "landed_versions", *[F.col(f"_latest.{c}").alias(c) for c in VALUE_COLUMNS])
    stored = (employees.groupBy("id")
              .agg(F.count(F.lit(1)).alias("_rows"), F.first(F.struct(*VALUE_COLUMNS)).alias("_row")))
    joined = latest.join(stored, "id", "left")
    same = F.lit(True)
    for c in VALUE_COLUMNS:
        same = same & F.col(c).cast("string").eqNullSafe(F.col(f"_row.{c}").cast("string"))
    action = (F.when(F.col("_rows").isNull(), F.lit("insert"))
              .when((F.col("_rows") == 1) & same, F.lit("unchanged"))
              .otherwise(F.lit("update")))
    return joined.select("id", action.alias("action"), "landed_versions")


# Lines of one id ordered in one window partition at most; longer stretches of
# an id inside one file are split into chunks of this many line numbers.
CHUNK_LINES = 1_000_000


def employee_change_history(landed: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Versions of each landed id with validity intervals by landing instant.

    Consecutive lines (by landing instant, batch, line number) with equal
    values form one version; a value that returns after a change starts a new
    one.

    Lines are ordered per *unit* first: an id's lines of one file (landing
    instant and batch) within one chunk of ``chunk_lines`` line numbers, so no
    window partition holds more than that many lines, however many lines an
    id has.  Runs of equal values inside a unit are found there.  Only one
    summary row per unit -- its first and last values and its number of runs
    -- is then ordered per id, to tell whether a unit continues the previous
    version and how many versions came before it.  The runs are checkpointed
    to the shared checkpoint folder, so the lines are parsed and ordered once
    although both levels read them.  Each run then offers its landing instant
    twice -- as its own version's start and as the previous version's end --
    and one aggregation per (id, version) yields ``valid_from`` and
    ``valid_to``, with no window over all of an id's versions.
    """
    values = F.struct(*VALUE_COLUMNS)
    unit = ["id", "landed_at", "batch_id", "chunk"]
    lines = landed.withColumn("chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)))
    in_unit = Window.partitionBy(*unit).orderBy("line_no")
    changed = F.coalesce(F.lag(values).over(in_unit) != values, F.lit(False))
    runs = (lines.withColumn("_change", changed.cast("int"))
            .withColumn("run", F.sum("_change").over(in_unit.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*unit, "run")
            .agg(F.min_by(values, "line_no").alias("v"))
            .checkpoint())

    units = runs.groupBy(*unit).agg(
        F.min_by("v", "run").alias("first_v"), F.max_by("v", "run").alias("last_v"),
        F.max("run").alias("inner_runs"))
    across = Window.partitionBy("id").orderBy("landed_at", "batch_id", "chunk")
    prev_last = F.lag("last_v").over(across)
    opens = F.when(prev_last.isNull() | ~prev_last.eqNullSafe(F.col("first_v")), 1).otherwise(0)
    units = (units.withColumn("_opens", opens)
             .withColumn("_new", F.col("_opens") + F.col("inner_runs"))
             .withColumn("_before", F.sum("_new").over(across.rowsBetween(Window.unboundedPreceding, 0))
                         - F.col("_new")))
    numbered = runs.join(units.select(*unit, "_before", "_opens"), unit).withColumn(
        "version_no", (F.col("_before") + F.col("_opens") + F.col("run")).cast("int"))

    order = F.struct("landed_at", "batch_id", "chunk")
    offers = numbered.select(
        "id", "v", "landed_at", order.alias("_order"),
        F.explode(F.array(F.struct(F.col("version_no").alias("version_no"), F.lit(True).alias("own")),
                          F.struct((F.col("version_no") - 1).alias("version_no"), F.lit(False).alias("own"))))
        .alias("_offer"))
    own = F.col("_offer.own")
    versions = (offers.groupBy("id", F.col("_offer.version_no").alias("version_no"))
                .agg(F.min_by(F.when(own, F.col("v")), F.when(own, F.col("_order"))).alias("v"),
                     F.min(F.when(own, F.col("landed_at"))).alias("valid_from"),
                     F.min(F.when(~own, F.col("landed_at"))).alias("valid_to"))
                .where(F.col("valid_from").isNotNull()))
    return versions.select("id", "version_no", *[F.col(f"v.{c}").alias(c) for c in VALUE_COLUMNS],
                           "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Write ``df`` as the new content of the Parquet table at ``path``.

    The new rows are first written to a sibling folder; only when that write
    has succeeded is the old folder moved aside (to ``<path>.replaced-<run>``,
    which is returned) and the new one moved into place.  A failed write leaves
    the table as it was, and so does a failed move: the old folder is moved back.
    """
    recover_table(spark, path)
    run = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staged, aside = f"{path}.staged-{run}", f"{path}.replaced-{run}"
    df.write.mode("errorifexists").parquet(staged)
    if fs.exists(spark, path):
        fs.rename(spark, path, aside)
    try:
        fs.rename(spark, staged, path)
    except Exception:
        if fs.exists(spark, aside) and not fs.exists(spark, path):
            fs.rename(spark, aside, path)
        raise
    return aside


def recover_table(spark: SparkSession, path: str) -> None:
    """Put a table back that a replacement moved aside and then stopped; others are left alone."""
    folder, _, name = path.rstrip("/").rpartition("/")
    if fs.exists(spark, path):
        return
    aside = [child for child in fs.list_children(spark, folder or "/") if child.startswith(f"{name}.replaced-")]
    if aside:
        fs.rename(spark, f"{folder}/{aside[-1]}", path)
