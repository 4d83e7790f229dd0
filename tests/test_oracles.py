"""Every query against its DuckDB statement, on the smallest tables and on the odd ones."""

import pytest

from hirebase import entrypoints as E
from hirebase.plans import backup_sql, landing_sql, profiles_sql, quality_sql, reports_sql
from tests.conftest import duck, duck_rows, rows_of

PAIRS = {
    "classify_landing_lines": landing_sql.CLASSIFY_LANDING_LINES,
    "migrate_hiring_files": landing_sql.MIGRATE_HIRING_FILES,
    "migrate_rejected_lines": landing_sql.MIGRATE_REJECTED_LINES,
    "migrate_loaded_employees": landing_sql.MIGRATE_LOADED_EMPLOYEES,
    "migrate_loaded_departments": landing_sql.MIGRATE_LOADED_DEPARTMENTS,
    "migrate_loaded_jobs": landing_sql.MIGRATE_LOADED_JOBS,
    "migrate_aborted_batches": landing_sql.MIGRATE_ABORTED_BATCHES,
    "quarterly_hires_report": reports_sql.QUARTERLY_HIRES_REPORT,
    "departments_above_average_report": reports_sql.DEPARTMENTS_ABOVE_AVERAGE_REPORT,
    "backup_tables_avro": backup_sql.BACKUP_TABLES_AVRO,
    "backup_blocking_rows": backup_sql.BACKUP_BLOCKING_ROWS,
    "parse_hire_times": landing_sql.PARSE_HIRE_TIMES,
    "rejects_plain_text": landing_sql.REJECTS_PLAIN_TEXT,
    "hires_per_year_department_id": reports_sql.HIRES_PER_YEAR_DEPARTMENT_ID,
    "mean_department_hires": reports_sql.MEAN_DEPARTMENT_HIRES,
    "hires_star_join": reports_sql.HIRES_STAR_JOIN,
    "quarterly_hires_all_years": reports_sql.QUARTERLY_HIRES_ALL_YEARS,
    "departments_above_average_all_years": reports_sql.DEPARTMENTS_ABOVE_AVERAGE_ALL_YEARS,
    "quarterly_hires_by_ids": reports_sql.QUARTERLY_HIRES_BY_IDS,
    "quarterly_hires_casefold": reports_sql.QUARTERLY_HIRES_CASEFOLD,
    "hires_per_year": profiles_sql.HIRES_PER_YEAR,
    "monthly_hires_per_department": profiles_sql.MONTHLY_HIRES_PER_DEPARTMENT,
    "hiring_yoy_growth": profiles_sql.HIRING_YOY_GROWTH,
    "department_hiring_rank": profiles_sql.DEPARTMENT_HIRING_RANK,
    "top_jobs_per_department": profiles_sql.TOP_JOBS_PER_DEPARTMENT,
    "department_hiring_share": profiles_sql.DEPARTMENT_HIRING_SHARE,
    "cumulative_quarterly_hires": profiles_sql.CUMULATIVE_QUARTERLY_HIRES,
    "longest_hiring_gap": profiles_sql.LONGEST_HIRING_GAP,
    "department_hiring_profile": profiles_sql.DEPARTMENT_HIRING_PROFILE,
    "quarterly_hires_by_job": reports_sql.QUARTERLY_HIRES_BY_JOB,
    "orphan_hires": quality_sql.ORPHAN_HIRES,
    "idle_departments": profiles_sql.IDLE_DEPARTMENTS,
    "unused_jobs": profiles_sql.UNUSED_JOBS,
    "repeated_employee_ids": quality_sql.REPEATED_EMPLOYEE_IDS,
    "repeated_employee_rows": quality_sql.REPEATED_EMPLOYEE_ROWS,
    "department_name_collisions": quality_sql.DEPARTMENT_NAME_COLLISIONS,
    "job_title_collisions": quality_sql.JOB_TITLE_COLLISIONS,
    "report_total_reconciliation": reports_sql.REPORT_TOTAL_RECONCILIATION,
    "null_field_profile": quality_sql.NULL_FIELD_PROFILE,
    "name_quality_issues": quality_sql.NAME_QUALITY_ISSUES,
    "landing_file_profile": landing_sql.LANDING_FILE_PROFILE,
    "rejects_by_blank_field": landing_sql.REJECTS_BY_BLANK_FIELD,
    "landing_repeated_lines": landing_sql.LANDING_REPEATED_LINES,
    "redelivered_batches": landing_sql.REDELIVERED_BATCHES,
    "late_landing_hires": landing_sql.LATE_LANDING_HIRES,
    "upsert_employees_from_landing": landing_sql.UPSERT_EMPLOYEES_FROM_LANDING,
    "upsert_change_counts": landing_sql.UPSERT_CHANGE_COUNTS,
    "employee_change_history": landing_sql.EMPLOYEE_CHANGE_HISTORY,
    "quarterly_hires_after_load": landing_sql.QUARTERLY_HIRES_AFTER_LOAD,
    "quarterly_report_restatements": landing_sql.QUARTERLY_REPORT_RESTATEMENTS,
    "above_average_after_load": landing_sql.ABOVE_AVERAGE_AFTER_LOAD,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_duckdb(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    got = rows_of(getattr(E, name)(spark, tables))
    assert got == duck_rows(duck(tables), PAIRS[name])
