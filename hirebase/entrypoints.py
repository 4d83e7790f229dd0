"""Entry points: every job and report as a function of a session and table locations.

``tables`` is a table location (see ``sources.tables``): a folder holding the
hiring tables (``employees``, ``departments``, ``jobs``) and the raw landed
lines (``landing_lines``) as Parquet, or a mapping from table name to path.
Jobs that write take an output location; when it is omitted they write to a
fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirebase import config
from hirebase.operators.joins import checked_broadcast
from hirebase.operators.partitioning import spread_for_cpu
from hirebase.plans import backup as backup_plan
from hirebase.plans import landing as landing_plan
from hirebase.plans import migrate as migrate_plan
from hirebase.plans import profiles, quality, reports, restatements
from hirebase.plans import reset as reset_plan
from hirebase.plans import upsert as upsert_plan
from hirebase.schemas import DEPARTMENTS, EMPLOYEES, JOBS
from hirebase.sources import loads
from hirebase.sources.landing import read_landing_lines
from hirebase.sources.tables import TableLocation, read_hiring_tables, read_table


def _tables(spark: SparkSession, tables: TableLocation) -> dict[str, DataFrame]:
    return read_hiring_tables(spark, tables)


def _plan(spark: SparkSession, tables: TableLocation) -> migrate_plan.MigrationPlan:
    return migrate_plan.plan_migration(read_landing_lines(spark, tables))


def _landed_employees(spark: SparkSession, tables: TableLocation) -> DataFrame:
    """Typed rows the migration appends to employees, with landed_at for ordering."""
    return _plan(spark, tables).rows(EMPLOYEES, keep=["batch_id", "line_no", "landed_at"])


# --------------------------------------------------------------------------- landing and migration

def classify_landing_lines(spark: SparkSession, tables: TableLocation) -> DataFrame:
    """Status (valid, rejected, malformed) of every landed line."""
    return landing_plan.classify_landing_lines(read_landing_lines(spark, tables))


def migrate_hiring_files(spark: SparkSession, tables: TableLocation, target: str | None = None,
                         batches=None) -> DataFrame:
    """Run the migration of the landed batches into the tables under ``target``."""
    target = target or config.workspace(spark, "migration")
    return migrate_plan.migrate(spark, read_landing_lines(spark, tables), target, batches)


def migrate_rejected_lines(spark: SparkSession, tables: TableLocation) -> DataFrame:
    """Set-aside lines of every landed batch, with the first blank field."""
    return _plan(spark, tables).rejects()


def migrate_loaded_employees(spark: SparkSession, tables: TableLocation) -> DataFrame:
    """Typed employee rows the migration appends."""
    return _plan(spark, tables).rows(EMPLOYEES)


def migrate_loaded_departments(spark: SparkSession, tables: TableLocation) -> DataFrame:
    """Typed department rows the migration appends."""
    return _plan(spark, tables).rows(DEPARTMENTS)


def migrate_loaded_jobs(spark: SparkSession, tables: TableLocation) -> DataFrame:
    """Typed job rows the migration appends."""
    return _plan(spark, tables).rows(JOBS)


def migrate_aborted_batches(spark: SparkSession, tables: TableLocation) -> DataFrame:
    """Batches refused because a line is malformed, with the first offending line."""
    return migrate_plan.aborted_batches(_plan(spark, tables).classified)


def parse_hire_times(spark: SparkSession, tables: TableLocation) -> DataFrame:
    """Strict parse of the hire time of every complete five-field hire line."""
    return landing_plan.parse_hire_times(read_landing_lines(spark, tables))


def rejects_plain_text(spark: SparkSession, tables: TableLocation) -> DataFrame:
    """Set-aside lines as the comma-joined plain text of the reject file."""
    return migrate_plan.rejects_plain_text(_plan(spark, tables).classified)


def landing_file_profile(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return landing_plan.landing_file_profile(read_landing_lines(spark, tables))


def rejects_by_blank_field(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return landing_plan.rejects_by_blank_field(read_landing_lines(spark, tables))


def landing_repeated_lines(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return landing_plan.landing_repeated_lines(read_landing_lines(spark, tables, spread=False))


def redelivered_batches(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return landing_plan.redelivered_batches(read_landing_lines(spark, tables, spread=False))


def late_landing_hires(spark: SparkSession, tables: TableLocation, days: int = 30) -> DataFrame:
    return landing_plan.late_landing_hires(read_landing_lines(spark, tables), days)


# --------------------------------------------------------------------------- reports

def quarterly_hires_report(spark: SparkSession, tables: TableLocation, year: int = 2021,
                           output: str | None = None) -> DataFrame:
    """Quarterly hires report for ``year``, stored as JSON records under ``output``."""
    output = output or config.workspace(spark, "quarterly-hires")
    return reports.quarterly_hires_job(spark, tables, output, year)


def departments_above_average_report(spark: SparkSession, tables: TableLocation, year: int = 2021,
                                     output: str | None = None) -> DataFrame:
    """Above-average departments report for ``year``, stored as JSON records under ``output``."""
    output = output or config.workspace(spark, "above-average")
    return reports.departments_above_average_job(spark, tables, output, year)


def quarterly_hires_collated(spark: SparkSession, tables: TableLocation, year: int = 2021,
                             collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Quarterly report with names compared case- and accent-insensitively, as a
    database with such a default collation groups them."""
    t = _tables(spark, tables)
    return reports.quarterly_hires(t["employees"], t["departments"], t["jobs"], year, collation=collation)


def migration_ledger(spark: SparkSession, tables: TableLocation, target: str | None = None) -> DataFrame:
    """Run the migration of the landed batches and return its ledger: one row per
    batch and file with counts, status, the run that committed it and when."""
    target = target or config.workspace(spark, "migration")
    migrate_plan.migrate(spark, read_landing_lines(spark, tables), target)
    return migrate_plan.ledger(spark, target)


def quarterly_hires_all_years(spark: SparkSession, tables: TableLocation) -> DataFrame:
    t = _tables(spark, tables)
    return reports.quarterly_hires_all_years(t["employees"], t["departments"], t["jobs"])


def departments_above_average_all_years(spark: SparkSession, tables: TableLocation) -> DataFrame:
    t = _tables(spark, tables)
    return reports.departments_above_average_all_years(t["employees"], t["departments"])


def quarterly_hires_by_ids(spark: SparkSession, tables: TableLocation, year: int = 2021) -> DataFrame:
    t = _tables(spark, tables)
    return reports.quarterly_hires_by_ids(t["employees"], t["departments"], t["jobs"], year)


def quarterly_hires_casefold(spark: SparkSession, tables: TableLocation, year: int = 2021) -> DataFrame:
    t = _tables(spark, tables)
    return reports.quarterly_hires_casefold(t["employees"], t["departments"], t["jobs"], year)


def quarterly_hires_by_job(spark: SparkSession, tables: TableLocation, year: int = 2021) -> DataFrame:
    t = _tables(spark, tables)
    return reports.quarterly_hires_by_job(t["employees"], t["jobs"], year)


def hires_per_year_department_id(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return reports.hires_per_year_department_id(read_table(spark, tables, "employees"))


def mean_department_hires(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return reports.mean_department_hires(read_table(spark, tables, "employees"))


def hires_star_join(spark: SparkSession, tables: TableLocation) -> DataFrame:
    t = _tables(spark, tables)
    return reports.hires_star_join(t["employees"], t["departments"], t["jobs"])


def report_total_reconciliation(spark: SparkSession, tables: TableLocation) -> DataFrame:
    t = _tables(spark, tables)
    return reports.report_total_reconciliation(t["employees"], t["departments"], t["jobs"])


def quarterly_hires_after_load(spark: SparkSession, tables: TableLocation, year: int = 2021) -> DataFrame:
    """Quarterly report over the tables plus every row the migration of the landing appends."""
    base, plan = _tables(spark, tables), _plan(spark, tables)
    loaded = plan.hire_counts(year)
    t = migrate_plan.tables_after_load({k: base[k] for k in ("departments", "jobs")}, plan)
    return reports.quarterly_hires_with_counts(base["employees"], loaded, t["departments"], t["jobs"], year)


def quarterly_report_restatements(spark: SparkSession, tables: TableLocation, year: int = 2021) -> DataFrame:
    """What loads changed in the quarterly report from one monthly issue to the next, to explain restated figures."""
    return restatements.quarterly_report_restatements(_tables(spark, tables), _plan(spark, tables),
                                                      read_landing_lines(spark, tables, spread=False), year)


def above_average_after_load(spark: SparkSession, tables: TableLocation, year: int = 2021) -> DataFrame:
    """Above-average report over the tables plus every row the migration of the landing appends."""
    base = _tables(spark, tables)
    t = migrate_plan.tables_after_load({k: base[k] for k in ("employees", "departments")},
                                       _plan(spark, tables))
    return reports.departments_above_average(t["employees"], t["departments"], year)


# --------------------------------------------------------------------------- profiles

def hires_per_year(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return profiles.hires_per_year(read_table(spark, tables, "employees"))


def monthly_hires_per_department(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return profiles.monthly_hires_per_department(read_table(spark, tables, "employees"))


def hiring_yoy_growth(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return profiles.hiring_yoy_growth(read_table(spark, tables, "employees"))


def department_hiring_rank(spark: SparkSession, tables: TableLocation) -> DataFrame:
    t = _tables(spark, tables)
    return profiles.department_hiring_rank(t["employees"], t["departments"])


def top_jobs_per_department(spark: SparkSession, tables: TableLocation, year: int = 2021) -> DataFrame:
    t = _tables(spark, tables)
    return profiles.top_jobs_per_department(t["employees"], t["departments"], t["jobs"], year)


def department_hiring_share(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return profiles.department_hiring_share(read_table(spark, tables, "employees"))


def cumulative_quarterly_hires(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return profiles.cumulative_quarterly_hires(read_table(spark, tables, "employees"))


def longest_hiring_gap(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return profiles.longest_hiring_gap(read_table(spark, tables, "employees"))


def department_hiring_profile(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return profiles.department_hiring_profile(read_table(spark, tables, "employees"))


def idle_departments(spark: SparkSession, tables: TableLocation, year: int = 2021) -> DataFrame:
    t = _tables(spark, tables)
    return profiles.idle_departments(t["employees"], t["departments"], year)


def unused_jobs(spark: SparkSession, tables: TableLocation) -> DataFrame:
    t = _tables(spark, tables)
    return profiles.unused_jobs(t["employees"], t["jobs"])


# --------------------------------------------------------------------------- data quality

def orphan_hires(spark: SparkSession, tables: TableLocation) -> DataFrame:
    t = _tables(spark, tables)
    return quality.orphan_hires(t["employees"], t["departments"], t["jobs"])


def repeated_employee_ids(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return quality.repeated_employee_ids(read_table(spark, tables, "employees"))


def repeated_employee_rows(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return quality.repeated_employee_rows(read_table(spark, tables, "employees"))


def department_name_collisions(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return quality.department_name_collisions(read_table(spark, tables, "departments"))


def job_title_collisions(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return quality.job_title_collisions(read_table(spark, tables, "jobs"))


def null_field_profile(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return quality.null_field_profile(_tables(spark, tables))


def name_quality_issues(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return quality.name_quality_issues(spread_for_cpu(read_table(spark, tables, "employees")))


# --------------------------------------------------------------------------- backup, reset, merge

def backup_blocking_rows(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return backup_plan.blocking_rows(_tables(spark, tables))


def backup_tables_avro(spark: SparkSession, tables: TableLocation, backup_root: str | None = None) -> DataFrame:
    """Back the hiring tables up to a new Avro folder under ``backup_root``; return the report."""
    backup_root = backup_root or config.workspace(spark, "backups")
    return backup_plan.backup_report(spark, _tables(spark, tables), backup_root)


def reset_hiring_tables(spark: SparkSession, tables: TableLocation) -> DataFrame:
    """Empty jobs, departments and employees at ``tables`` (which must be writable)."""
    return reset_plan.reset(spark, tables)


def upsert_change_counts(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return upsert_plan.upsert_change_counts(read_table(spark, tables, "employees"),
                                            _landed_employees(spark, tables))


def employee_change_history(spark: SparkSession, tables: TableLocation) -> DataFrame:
    return upsert_plan.employee_change_history(_landed_employees(spark, tables))


def upsert_employees_from_landing(spark: SparkSession, tables: TableLocation,
                                  target: str | None = None) -> DataFrame:
    """Merge landed hires into employees by id and write the result to ``target``.

    ``target`` is the employee table to replace (it may be the source table
    itself); by default a new table under the shared checkpoint folder.
    """
    target = target or f"{config.workspace(spark, 'employees-merge')}/employees"
    upsert_plan.recover_table(spark, target)
    merged = upsert_plan.upsert_employees(read_table(spark, tables, "employees"),
                                          _landed_employees(spark, tables))
    upsert_plan.replace_table(spark, merged, target)
    return spark.read.parquet(target)



def landed_hires_never_loaded(spark: SparkSession, tables: TableLocation) -> DataFrame:
    """Employees who landed in hire files but are neither stored nor loaded, so that their lines can be sent again."""
    return migrate_plan.landed_hires_never_loaded(_plan(spark, tables), read_table(spark, tables, "employees"))


def salvage_aborted_batches(spark: SparkSession, tables: TableLocation, target: str | None = None) -> DataFrame:
    """Migrate the landed batches, then load the good records of those refused; returns the hires that this adds."""
    target = target or config.workspace(spark, "migration")
    landing = read_landing_lines(spark, tables)
    migrate_plan.migrate(spark, landing, target)
    salvaged = migrate_plan.salvage(spark, landing, target)
    return migrate_plan.loaded_rows(spark, target, "employees").join(checked_broadcast(salvaged), "batch_id", "left_semi")


def undo_redelivered_loads(spark: SparkSession, tables: TableLocation, target: str | None = None) -> DataFrame:
    """Migrate the landed batches, then take back what copies of hire files loaded again; returns the hires left."""
    target = target or config.workspace(spark, "migration")
    landing = read_landing_lines(spark, tables)
    migrate_plan.migrate(spark, landing, target)
    migrate_plan.undo_redelivered_loads(spark, landing, target)
    return migrate_plan.loaded_rows(spark, target, "employees")


def reload_after_reset(spark: SparkSession, tables: TableLocation, target: str | None = None) -> DataFrame:
    """Migrate the landed batches, empty the target and load the same delivery again; returns the hires loaded."""
    target = target or config.workspace(spark, "migration")
    landing = read_landing_lines(spark, tables)
    migrate_plan.migrate(spark, landing, target)
    reset_plan.reset(spark, target)
    migrate_plan.migrate(spark, landing, target)
    return migrate_plan.loaded_rows(spark, target, "employees")


def migrate_report_backup(spark: SparkSession, tables: TableLocation, target: str | None = None, report_root: str | None = None,
                          backup_root: str | None = None, year: int = 2021) -> DataFrame:
    """The whole cycle: load the landed batches, store both reports, back the tables up; one row per stored output.

    A new target starts with the stored departments and jobs that a backup can hold, and
    without employees.  Reports and backup read one snapshot of the target, so a load
    that is committed in between shows in none of them.
    """
    target = target or config.workspace(spark, "migration")
    report_root = report_root or config.workspace(spark, "reports")
    backup_root = backup_root or config.workspace(spark, "backups")
    known = {name: backup_plan.writable_rows(read_table(spark, tables, name), name) for name in ("departments", "jobs")}
    migrate_plan.start_with(spark, target, known)
    migrate_plan.migrate(spark, read_landing_lines(spark, tables), target)
    loaded = loads.snapshot(spark, target)
    quarterly = reports.quarterly_hires_job(spark, loaded, f"{report_root}/quarterly-hires", year)
    above = reports.departments_above_average_job(spark, loaded, f"{report_root}/above-average", year)
    folder, _ = backup_plan.backup(spark, read_hiring_tables(spark, loaded), backup_root)

    def row(output: str, stored: DataFrame, hires=None) -> DataFrame:
        total = F.lit(None).cast("long") if hires is None else F.coalesce(F.sum(hires), F.lit(0)).cast("long")
        return stored.agg(F.lit(output).alias("output"), F.count(F.lit(1)).alias("rows"), total.alias("hires"))

    rows = [row("quarterly_hires", quarterly, F.col("Q1") + F.col("Q2") + F.col("Q3") + F.col("Q4")),
            row("above_average", above, F.col("employees_hired"))]
    rows += [row(name, backup_plan.read_backup(spark, folder, name)) for name in backup_plan.BACKUP_ORDER]
    return functools.reduce(DataFrame.unionByName, rows)


def restore_tables(spark: SparkSession, backup_folder: str, tables: str) -> dict[str, DataFrame]:
    """Replace the hiring tables in the folder ``tables`` by those of a complete backup, and return them."""
    backup_plan.restore(spark, backup_folder, tables)
    return read_hiring_tables(spark, tables)


# --------------------------------------------------------------------------- sketches, identity, forecast

def approx_distinct_names_per_department(spark: SparkSession, tables: TableLocation) -> DataFrame:
    from hirebase.plans.sketches import approx_distinct_names_per_department as run
    return run(read_table(spark, tables, "employees"))


def approx_median_hire_time(spark: SparkSession, tables: TableLocation) -> DataFrame:
    from hirebase.plans.sketches import approx_median_hire_time as run
    return run(read_table(spark, tables, "employees"))


def employee_identity_clusters(spark: SparkSession, tables: TableLocation) -> DataFrame:
    from hirebase.plans.identity import employee_identity_clusters as run
    return run(spread_for_cpu(read_table(spark, tables, "employees")))


def hires_forecast_next_quarter(spark: SparkSession, tables: TableLocation,
                                last_quarter: int | None = None) -> DataFrame:
    from hirebase.plans.forecast import hires_forecast_next_quarter as run
    t = _tables(spark, tables)
    return run(t["employees"], t["departments"], last_quarter)
