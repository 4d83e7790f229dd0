"""DuckDB statements of the backup and reset reports (see ``backup`` and ``reset``)."""

BACKUP_BLOCKING_ROWS = """
SELECT 'employees' AS table_name, id, 'id' AS column_name FROM employees
    WHERE id IS NULL OR id NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT 'employees', id, 'name' FROM employees WHERE name IS NULL
UNION ALL SELECT 'employees', id, 'datetime' FROM employees WHERE datetime IS NULL
UNION ALL SELECT 'employees', id, 'department_id' FROM employees
    WHERE department_id IS NULL OR department_id NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT 'employees', id, 'job_id' FROM employees
    WHERE job_id IS NULL OR job_id NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT 'departments', id, 'id' FROM departments
    WHERE id IS NULL OR id NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT 'departments', id, 'department' FROM departments WHERE department IS NULL
UNION ALL SELECT 'jobs', id, 'id' FROM jobs WHERE id IS NULL OR id NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT 'jobs', id, 'job' FROM jobs WHERE job IS NULL
"""

BACKUP_TABLES_AVRO = """
WITH c AS (
    SELECT 1 AS pos, 'employees' AS table_name, count(*) AS rows,
           count(*) FILTER (WHERE id IS NULL OR name IS NULL OR datetime IS NULL OR department_id IS NULL
                            OR job_id IS NULL OR id NOT BETWEEN -2147483648 AND 2147483647
                            OR department_id NOT BETWEEN -2147483648 AND 2147483647
                            OR job_id NOT BETWEEN -2147483648 AND 2147483647) AS blocking_rows
    FROM employees
    UNION ALL
    SELECT 2, 'departments', count(*),
           count(*) FILTER (WHERE id IS NULL OR department IS NULL OR id NOT BETWEEN -2147483648 AND 2147483647)
    FROM departments
    UNION ALL
    SELECT 3, 'jobs', count(*),
           count(*) FILTER (WHERE id IS NULL OR job IS NULL OR id NOT BETWEEN -2147483648 AND 2147483647)
    FROM jobs)
SELECT table_name, rows, blocking_rows,
       sum(blocking_rows) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = 0 AS written
FROM c
"""

RESET_HIRING_TABLES = """
SELECT 'jobs' AS table_name, count(*) AS rows_before, CAST(0 AS BIGINT) AS rows_after FROM jobs
UNION ALL SELECT 'departments', count(*), 0 FROM departments
UNION ALL SELECT 'employees', count(*), 0 FROM employees
"""
