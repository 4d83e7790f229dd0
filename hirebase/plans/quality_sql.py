"""DuckDB statements of the data-quality views (see ``quality``)."""

from hirebase.functions.text import WS_CLASS

ORPHAN_HIRES = """
SELECT e.id, e.name, e.datetime, e.department_id, e.job_id,
       NOT EXISTS (SELECT 1 FROM departments d WHERE d.id = e.department_id) AS department_missing,
       NOT EXISTS (SELECT 1 FROM jobs j WHERE j.id = e.job_id) AS job_missing
FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.id = e.department_id)
   OR NOT EXISTS (SELECT 1 FROM jobs j WHERE j.id = e.job_id)
"""

REPEATED_EMPLOYEE_IDS = """
WITH v AS (SELECT id, name, datetime, department_id, job_id, count(*) AS copies
           FROM employees GROUP BY ALL)
SELECT id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions
FROM v GROUP BY id HAVING sum(copies) >= 2
"""

REPEATED_EMPLOYEE_ROWS = """
SELECT id, name, datetime, department_id, job_id, count(*) AS copies
FROM employees GROUP BY ALL HAVING count(*) >= 2
"""

DEPARTMENT_NAME_COLLISIONS = f"""
WITH n AS (SELECT DISTINCT id, department FROM departments WHERE department IS NOT NULL)
SELECT lower(regexp_replace(department, '^[{WS_CLASS}]+|[{WS_CLASS}]+$', '', 'g')) AS name_key,
       list_sort(list_distinct(list(id))) AS ids,
       list_sort(list_distinct(list(department))) AS spellings
FROM n GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""

JOB_TITLE_COLLISIONS = f"""
WITH n AS (SELECT DISTINCT id, job FROM jobs WHERE job IS NOT NULL)
SELECT lower(regexp_replace(job, '^[{WS_CLASS}]+|[{WS_CLASS}]+$', '', 'g')) AS title_key,
       list_sort(list_distinct(list(id))) AS ids,
       list_sort(list_distinct(list(job))) AS spellings
FROM n GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""

NULL_FIELD_PROFILE = """
SELECT 'employees' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls FROM employees
UNION ALL SELECT 'employees', 'name', count(*), count(*) FILTER (WHERE name IS NULL) FROM employees
UNION ALL SELECT 'employees', 'datetime', count(*), count(*) FILTER (WHERE datetime IS NULL) FROM employees
UNION ALL SELECT 'employees', 'department_id', count(*), count(*) FILTER (WHERE department_id IS NULL) FROM employees
UNION ALL SELECT 'employees', 'job_id', count(*), count(*) FILTER (WHERE job_id IS NULL) FROM employees
UNION ALL SELECT 'departments', 'id', count(*), count(*) FILTER (WHERE id IS NULL) FROM departments
UNION ALL SELECT 'departments', 'department', count(*), count(*) FILTER (WHERE department IS NULL) FROM departments
UNION ALL SELECT 'jobs', 'id', count(*), count(*) FILTER (WHERE id IS NULL) FROM jobs
UNION ALL SELECT 'jobs', 'job', count(*), count(*) FILTER (WHERE job IS NULL) FROM jobs
"""

NAME_QUALITY_ISSUES = f"""
WITH e AS (SELECT id, name,
                  regexp_replace(name, '^[{WS_CLASS}]+|[{WS_CLASS}]+$', '', 'g') AS trimmed,
                  NOT regexp_matches(name, '[^{WS_CLASS}]') AS blank
           FROM employees)
SELECT id, name, 'missing' AS issue FROM e WHERE name IS NULL
UNION ALL SELECT id, name, 'blank' FROM e WHERE blank
UNION ALL SELECT id, name, 'padded' FROM e WHERE NOT blank AND trimmed <> name
UNION ALL SELECT id, name, 'null_text' FROM e WHERE upper(trimmed) = 'NULL'
UNION ALL SELECT id, name, 'long' FROM e WHERE length(name) > 200
"""
