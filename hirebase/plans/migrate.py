"""Migration of landed CSV batches into the hiring tables.

A *batch* is one delivery of files (``batch_id``).  The migration

1. classifies every line (``operators.classify``);
2. judges each batch: any malformed line in any of its files refuses the whole
   batch; set-aside (rejected) lines never do.  With ``on_malformed="reject"``
   malformed lines are set aside too (reason ``malformed``) and every batch
   loads its valid rows;
3. appends the valid rows of accepted batches to ``employees``, ``departments``
   and ``jobs`` with no deduplication or key check, and records the set-aside
   lines of every batch with their table, raw text and first blank field;
4. records each judged batch in a ledger.

Rows are stored under the run that appended them and are seen only once the run
is committed, in one step (``sources.loads``).  A run that stops part-way leaves
rows nobody sees; the restart judges the batches without a committed run again,
so no batch is ever appended twice or in part, and no data is overwritten.  When
more lines of a batch land after it was judged, the whole batch is judged again
and its new run takes the place of the old one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirebase.functions import csv_fields, in_year, join_fields, parse_int32
from hirebase.operators.classify import MALFORMED, REJECTED, VALID, bind_rows, classify_lines, without_spent_text
from hirebase.operators.joins import checked_broadcast
from hirebase.plans.landing import redelivered_batches
from hirebase.schemas import HIRING_TABLES, TableSpec
from hirebase.sources import loads
from hirebase.sources.loads import ledger, loaded_rows

LOADED, ABORTED = "loaded", "aborted"
LINEAGE = ["batch_id", "line_no"]

REJECTS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw_line", T.StringType()),
    T.StructField("blank_field", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])
SUMMARY_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("loaded", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("status", T.StringType()),
])

BLANK_FIELD = "blank field"
MALFORMED_LINE = "malformed"
# What a malformed line does: refuse its whole batch, or be set aside like a blank one.
ON_MALFORMED = ("abort", "reject")


# --------------------------------------------------------------------------- planning (no writes)

def batch_verdicts(classified: DataFrame) -> DataFrame:
    """One row per batch: malformed line count and the first malformed line.

    The first malformed line is the smallest by object name, then line number.
    """
    malformed = F.col("status") == MALFORMED
    first = F.min(F.when(malformed, F.struct("object_name", "line_no", "line")))
    return (classified.groupBy("batch_id")
            .agg(F.count_if(malformed).alias("malformed_lines"), first.alias("first"))
            .select("batch_id", "malformed_lines",
                    F.col("first.object_name").alias("first_object"),
                    F.col("first.line_no").alias("first_line_no"),
                    F.col("first.line").alias("first_line")))


def aborted_batches(classified: DataFrame) -> DataFrame:
    """Batches refused because a line is malformed, with the first offending line."""
    return batch_verdicts(classified).where(F.col("malformed_lines") > 0)


def rejected_lines(classified: DataFrame, include_malformed: bool = False) -> DataFrame:
    """Set-aside lines of every batch (loaded or aborted), as the reject store keeps them.

    With ``include_malformed`` malformed lines are kept too, with reason ``malformed``.
    """
    statuses = [REJECTED, MALFORMED] if include_malformed else [REJECTED]
    reason = F.when(F.col("status") == REJECTED, F.lit(BLANK_FIELD)).otherwise(F.lit(MALFORMED_LINE))
    return (classified.where(F.col("status").isin(statuses))
            .select("batch_id", "table_name", "line_no", F.col("line").alias("raw_line"),
                    "blank_field", reason.alias("reason")))


def landed_hires_never_loaded(plan: MigrationPlan, employees: DataFrame) -> DataFrame:
    """Ids of landed hire records that are neither stored nor loaded, with how their records fared and the latest of them.

    Only records whose first field is an id that the load accepts take part.
    """
    status = F.col("status")
    refused = plan.verdicts.where("malformed_lines > 0").select("batch_id", F.lit(True).alias("_refused"))
    records = plan.classified.where((F.col("object_name") == HIRING_TABLES["employees"].landing_file) & ~F.col("continues"))
    found = (records.select("batch_id", "line_no", "landed_at", "status", parse_int32(F.get("fields", 0)).cast("long").alias("id"))
             .where("id is not null").join(checked_broadcast(refused), "batch_id", "left"))
    latest = F.max(F.struct("landed_at", "batch_id", "line_no")).alias("_last")
    return (found.groupBy("id").agg(F.count(F.lit(1)).alias("records"), F.count_if(status == REJECTED).alias("rejected"),
                                    F.count_if(status == MALFORMED).alias("malformed"),
                                    F.count_if((status == VALID) & F.col("_refused").isNull()).alias("_loaded"), latest)
            .where("_loaded = 0").join(employees.select(F.col("id").cast("long").alias("id")), "id", "left_anti")
            .select("id", "records", "rejected", "malformed", F.col("_last.batch_id").alias("last_batch_id"),
                    F.col("_last.line_no").alias("last_line_no")))


def rejects_plain_text(classified: DataFrame) -> DataFrame:
    """Set-aside lines rendered as comma-joined parsed fields, without quoting.

    Of a record over several lines each line holds its own part.
    """
    within = F.concat(F.when(F.col("continues"), '"').otherwise(""), F.col("line"))
    return (classified.where(F.col("status") == REJECTED)
            .select("batch_id", "table_name", "line_no", join_fields(csv_fields(within)).alias("text")))


class MigrationPlan:
    """Everything a migration of some landed lines would write, as lazy DataFrames.

    Lines are counted per batch and file once, on first use, and the counts checkpointed
    to the shared checkpoint folder.  Verdicts, summary and ledger come from them.  Every
    output of the plan joins against the refused batches, whose number decides whether
    that join broadcasts.
    """

    def __init__(self, classified: DataFrame, on_malformed: str = "abort"):
        if on_malformed not in ON_MALFORMED:
            raise ValueError(f"on_malformed must be one of {ON_MALFORMED}, not {on_malformed!r}")
        self.classified = classified
        self.aborts = on_malformed == "abort"
        self._files: DataFrame | None = None
        self._verdicts: DataFrame | None = None
        self._refused: DataFrame | None = None

    @property
    def files(self) -> DataFrame:
        """Per batch and file: all lines, valid records, rejected and malformed lines."""
        if self._files is None:
            status = F.col("status")
            self._files = (self.classified.groupBy("batch_id", "table_name")
                           .agg(F.count(F.lit(1)).alias("lines"), F.count_if((status == VALID) & ~F.col("continues")).alias("valid"),
                                F.count_if(status == REJECTED).alias("rejected"), F.count_if(status == MALFORMED).alias("malformed"))
                           .checkpoint())
        return self._files

    @property
    def verdicts(self) -> DataFrame:
        """One row per batch with its count of malformed lines."""
        if self._verdicts is None:
            self._verdicts = self.files.groupBy("batch_id").agg(F.sum("malformed").alias("malformed_lines"))
        return self._verdicts

    def _of_accepted(self, rows: DataFrame) -> DataFrame:
        if not self.aborts:
            return rows
        if self._refused is None:
            self._refused = checked_broadcast(self.verdicts.where(F.col("malformed_lines") > 0).select("batch_id"))
        return rows.join(self._refused, "batch_id", "left_anti")

    def accepted_lines(self) -> DataFrame:
        return self._of_accepted(self.classified)

    def hire_counts(self, year: int) -> DataFrame:
        """Appended hires of a year as counts ``n`` by ``batch_id, department_id, job_id, quarter``.

        The same pass over the lines judges the batches, so call it before other outputs of the plan.
        """
        hired = ((F.col("object_name") == HIRING_TABLES["employees"].landing_file) & (F.col("status") == VALID)
                 & ~F.col("continues") & in_year(F.col("hire_time"), year))
        keys = {"department_id": F.get("ids", 1), "job_id": F.get("ids", 2),
                "quarter": F.quarter("hire_time")}
        counts = (self.classified.groupBy("batch_id", *(F.when(hired, key).alias(name) for name, key in keys.items()))
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == MALFORMED).alias("malformed_lines"))
                  .checkpoint())
        if self._verdicts is None:
            self._verdicts = counts.groupBy("batch_id").agg(F.sum("malformed_lines").alias("malformed_lines"))
        return self._of_accepted(counts.where("quarter is not null").drop("malformed_lines"))

    def rows(self, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
        """Typed rows appended to one table, led by the ``keep`` columns (batch_id, line_no)."""
        return bind_rows(self.accepted_lines(), spec, keep=LINEAGE if keep is None else keep)

    def rejects(self) -> DataFrame:
        return rejected_lines(self.classified, include_malformed=not self.aborts)

    def summary(self) -> DataFrame:
        """One row per batch and file present: rows loaded, lines set aside, status."""
        return self.ledger_rows().drop("lines")

    def ledger_rows(self) -> DataFrame:
        """The summary with each file's number of lines."""
        if not self.aborts:
            return self.files.select("batch_id", "table_name", F.col("valid").alias("loaded"),
                                     (F.col("rejected") + F.col("malformed")).alias("rejected"), F.lit(LOADED).alias("status"), "lines")
        accepted = F.col("malformed_lines") == 0
        return (self.files.join(checked_broadcast(self.verdicts), "batch_id")
                .select("batch_id", "table_name", F.when(accepted, F.col("valid")).otherwise(0).alias("loaded"), "rejected",
                        F.when(accepted, F.lit(LOADED)).otherwise(F.lit(ABORTED)).alias("status"), "lines"))


def plan_migration(landing: DataFrame, on_malformed: str = "abort") -> MigrationPlan:
    """Classify landed lines and judge their batches, without writing anything."""
    return MigrationPlan(classify_lines(landing), on_malformed)


# --------------------------------------------------------------------------- storage

def stored_rejects(spark: SparkSession, target: str) -> DataFrame:
    """Set-aside lines of all committed batches."""
    return loads.committed(spark, target, loads.read_runs(spark, f"{target}/load_rejects", REJECTS_SCHEMA))


def migration_summary(spark: SparkSession, target: str) -> DataFrame:
    """The committed summary rows (one per batch and file)."""
    return ledger(spark, target).select(*SUMMARY_SCHEMA.fieldNames())


# Derived outputs a run may write next to its rows: name -> function of the
# plan's appended employee rows (with landed_at) giving rows keyed by batch_id.
# They become visible with the run's batches, so views kept from them count
# every committed batch exactly once.
DerivedOutputs = dict


def write_run_data(plan: MigrationPlan, target: str, run_id: str,
                   tables: tuple[str, ...] = ("departments", "jobs", "employees"),
                   derived: DerivedOutputs | None = None) -> None:
    """Append the rows and set-aside lines of a plan under ``run_id`` (invisible until committed)."""
    for name in tables:
        loads.append(plan.rows(HIRING_TABLES[name]), f"{target}/{name}", run_id)
    loads.append(plan.rejects(), f"{target}/load_rejects", run_id)
    if derived:
        hires = plan.rows(HIRING_TABLES["employees"], keep=["batch_id", "line_no", "landed_at"])
        for name, build in derived.items():
            loads.append(build(hires), f"{target}/load_views/{name}", run_id)


def derived_rows(spark: SparkSession, target: str, name: str, schema: T.StructType) -> DataFrame:
    """Committed rows of one derived output (see ``write_run_data``)."""
    return loads.committed(spark, target, loads.read_runs(spark, f"{target}/load_views/{name}", schema), "employees")


def commit_run(plan: MigrationPlan, target: str, run_id: str) -> None:
    """Record the plan's batches in the ledger and make the run visible."""
    rows = plan.ledger_rows().where("table_name is not null")
    loads.append(rows.withColumn("committed_at", F.current_timestamp()), f"{target}/load_ledger", run_id)
    loads.commit(rows.sparkSession, target, run_id)


def batch_lines(landing: DataFrame) -> DataFrame:
    """``batch_id, lines``: how many lines of each batch have landed, checkpointed."""
    return landing.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines")).checkpoint()


def pending_lines(spark: SparkSession, landing: DataFrame, target: str, landed: DataFrame | None = None) -> DataFrame:
    """Lines of the batches that have no committed run, or have more lines now than that run judged.

    ``landed`` is what ``batch_lines`` finds in ``landing``, if that is known already.
    """
    judged = loads.judged_lines(spark, target).withColumnRenamed("lines", "judged")
    landed = batch_lines(landing) if landed is None else landed
    pending = (landed.join(judged, "batch_id", "left").where("judged is null or lines > judged")
               .select("batch_id").checkpoint())
    return landing.join(checked_broadcast(pending), "batch_id", "left_semi")


def _load(spark: SparkSession, lines: DataFrame, target: str, derived: DerivedOutputs | None, on_malformed: str) -> None:
    """Judge and load whole batches as one run."""
    classified = without_spent_text(classify_lines(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        plan = MigrationPlan(classified, on_malformed)
        if not classified.isEmpty():
            run_id = loads.new_run_id()
            write_run_data(plan, target, run_id, derived=derived)
            commit_run(plan, target, run_id)
    finally:
        classified.unpersist()


def salvage(spark: SparkSession, landing: DataFrame, target: str, derived: DerivedOutputs | None = None) -> DataFrame:
    """Load the valid records of the batches that the target refused, and set their malformed lines aside.

    Such a batch is judged anew as a whole, so it counts as loaded from then on, and
    salvaging or migrating again adds nothing.  Returns the ids of the salvaged batches.
    """
    refused = ledger(spark, target).where(F.col("status") == ABORTED).select("batch_id").distinct().checkpoint()
    _load(spark, landing.join(checked_broadcast(refused), "batch_id", "left_semi"), target, derived, "reject")
    return refused


def migrate(spark: SparkSession, landing: DataFrame, target: str, batches=None,
            derived: DerivedOutputs | None = None, on_malformed: str = "abort", landed: DataFrame | None = None) -> DataFrame:
    """Load landed batches into the tables under ``target``, each batch all or nothing.

    ``landing`` has the landing-line columns (batch_id, object_name, line_no,
    line, landed_at).  ``batches`` optionally restricts the run to some batch
    ids; ``derived`` names extra outputs written with the run's rows;
    ``on_malformed="reject"`` sets malformed lines aside instead of refusing
    their batch; ``landed`` is the ``batch_lines`` of the lines to load, for callers
    that have counted them.  Batches already judged with all their lines are skipped, so
    running again, or after a stop, appends nothing twice.  Returns the committed summary
    rows of the landing's batches: batch_id, table_name, loaded, rejected, status.
    """
    if batches is not None:
        landing = landing.where(F.col("batch_id").isin(list(batches)))
    # one row per landed batch, which finds the pending batches and the summary's rows in one pass over the lines
    landed = batch_lines(landing) if landed is None else landed
    _load(spark, pending_lines(spark, landing, target, landed), target, derived, on_malformed)
    return migration_summary(spark, target).join(checked_broadcast(landed.select("batch_id")), "batch_id", "left_semi")


# The batch that rows belong to which a target held before any load.
FIRST_ROWS = -2**63


def start_with(spark: SparkSession, target: str, tables: dict[str, DataFrame]) -> None:
    """Give an empty target rows to start with; a target that has had some already keeps those."""
    if not ledger(spark, target).where(F.col("batch_id") == FIRST_ROWS).isEmpty():
        return
    run_id = loads.new_run_id()
    for name, rows in tables.items():
        typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in HIRING_TABLES[name].loaded.fields]
        loads.append(rows.select(F.lit(FIRST_ROWS).cast("long").alias("batch_id"), F.lit(None).cast("long").alias("line_no"), *typed),
                     f"{target}/{name}", run_id)
    entries = [(FIRST_ROWS, name, None, 0, LOADED, 0, None) for name in tables]
    loads.append(spark.createDataFrame(entries, loads.LEDGER_SCHEMA).withColumn("committed_at", F.current_timestamp()),
                 f"{target}/load_ledger", run_id)
    loads.commit(spark, target, run_id)


def undo_redelivered_loads(spark: SparkSession, landing: DataFrame, target: str) -> None:
    """Take the hires back out that copies of an already loaded hire file loaded again.

    Of loaded batches with the same hire file the earliest keeps its rows.  What is taken
    back stays so when the migration runs again; departments and jobs are left alone.
    """
    hires = ledger(spark, target).where((F.col("table_name") == "employees") & (F.col("status") == LOADED)).checkpoint()
    loaded = landing.join(checked_broadcast(hires.select("batch_id")), "batch_id", "left_semi")
    copies = redelivered_batches(loaded).select("batch_id").checkpoint()
    if not copies.isEmpty():
        loads.withdraw(spark, target, hires.join(checked_broadcast(copies), "batch_id", "left_semi"))


__all__ = [
    "salvage", "start_with", "undo_redelivered_loads",
    "LOADED", "ABORTED", "MigrationPlan", "plan_migration", "batch_verdicts", "aborted_batches",
    "rejected_lines", "rejects_plain_text", "migrate", "write_run_data", "commit_run", "pending_lines",
    "ledger", "loaded_rows", "stored_rejects", "migration_summary",
]


def tables_after_load(tables: dict[str, DataFrame], plan: MigrationPlan) -> dict[str, DataFrame]:
    """The hiring tables with every row the plan appends added, without deduplication.

    Appended ids and names take the stored column types, so the result can be
    fed to any report.
    """
    out = {}
    for name, df in tables.items():
        stored = HIRING_TABLES[name].stored
        appended = plan.rows(HIRING_TABLES[name]).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in stored.fields])
        out[name] = df.select(*stored.fieldNames()).unionByName(appended)
    return out


def committed_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The committed content of a migration target's tables, with stored column types."""
    return {name: loads.stored_rows(spark, target, name) for name in HIRING_TABLES}
