"""DuckDB statements of the report results, over tables registered under their names.

They state each report's result plainly, row by row, as an independent check
of the Spark plans in ``reports``.
"""

from hirebase.functions.text import WS_CLASS

QUARTERLY_HIRES_REPORT = """
SELECT d.department AS department, j.job AS job,
       count(*) FILTER (WHERE quarter(e.datetime) = 1) AS "Q1",
       count(*) FILTER (WHERE quarter(e.datetime) = 2) AS "Q2",
       count(*) FILTER (WHERE quarter(e.datetime) = 3) AS "Q3",
       count(*) FILTER (WHERE quarter(e.datetime) = 4) AS "Q4"
FROM employees e
JOIN departments d ON e.department_id = d.id
JOIN jobs j ON e.job_id = j.id
WHERE year(e.datetime) = 2021
GROUP BY d.department, j.job
ORDER BY d.department NULLS FIRST, j.job NULLS FIRST
"""

QUARTERLY_HIRES_ALL_YEARS = """
SELECT CAST(year(e.datetime) AS INTEGER) AS year, d.department AS department, j.job AS job,
       count(*) FILTER (WHERE quarter(e.datetime) = 1) AS "Q1",
       count(*) FILTER (WHERE quarter(e.datetime) = 2) AS "Q2",
       count(*) FILTER (WHERE quarter(e.datetime) = 3) AS "Q3",
       count(*) FILTER (WHERE quarter(e.datetime) = 4) AS "Q4"
FROM employees e
JOIN departments d ON e.department_id = d.id
JOIN jobs j ON e.job_id = j.id
WHERE e.datetime IS NOT NULL
GROUP BY 1, 2, 3
"""

QUARTERLY_HIRES_BY_IDS = """
SELECT d.id AS department_id, d.department AS department, j.id AS job_id, j.job AS job,
       count(*) FILTER (WHERE quarter(e.datetime) = 1) AS "Q1",
       count(*) FILTER (WHERE quarter(e.datetime) = 2) AS "Q2",
       count(*) FILTER (WHERE quarter(e.datetime) = 3) AS "Q3",
       count(*) FILTER (WHERE quarter(e.datetime) = 4) AS "Q4"
FROM employees e
JOIN departments d ON e.department_id = d.id
JOIN jobs j ON e.job_id = j.id
WHERE year(e.datetime) = 2021
GROUP BY 1, 2, 3, 4
"""

QUARTERLY_HIRES_BY_JOB = """
SELECT j.job AS job,
       count(*) FILTER (WHERE quarter(e.datetime) = 1) AS "Q1",
       count(*) FILTER (WHERE quarter(e.datetime) = 2) AS "Q2",
       count(*) FILTER (WHERE quarter(e.datetime) = 3) AS "Q3",
       count(*) FILTER (WHERE quarter(e.datetime) = 4) AS "Q4"
FROM employees e
JOIN jobs j ON e.job_id = j.id
WHERE year(e.datetime) = 2021
GROUP BY j.job
"""

DEPARTMENTS_ABOVE_AVERAGE_REPORT = """
SELECT d.id AS department_id, d.department AS department_name, count(e.id) AS employees_hired
FROM employees e
JOIN departments d ON e.department_id = d.id
WHERE year(e.datetime) = 2021
GROUP BY d.id, d.department
HAVING count(e.id) > (
    SELECT avg(n) FROM (
        SELECT count(e2.id) AS n FROM employees e2
        WHERE year(e2.datetime) = 2021
        GROUP BY e2.department_id) counts)
ORDER BY employees_hired DESC, department_id
"""

DEPARTMENTS_ABOVE_AVERAGE_ALL_YEARS = """
WITH counts AS (
    SELECT CAST(year(datetime) AS INTEGER) AS year, department_id, count(id) AS n
    FROM employees WHERE datetime IS NOT NULL GROUP BY 1, 2),
means AS (SELECT year, avg(n) AS mean FROM counts GROUP BY year),
joined AS (
    SELECT CAST(year(e.datetime) AS INTEGER) AS year, d.id AS department_id,
           d.department AS department_name, count(e.id) AS employees_hired
    FROM employees e JOIN departments d ON e.department_id = d.id
    WHERE e.datetime IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT j.year, j.department_id, j.department_name, j.employees_hired
FROM joined j JOIN means m ON j.year = m.year
WHERE j.employees_hired > m.mean
"""

HIRES_PER_YEAR_DEPARTMENT_ID = """
SELECT CAST(year(datetime) AS INTEGER) AS year, department_id, count(*) AS hires
FROM employees WHERE datetime IS NOT NULL GROUP BY 1, 2
"""

MEAN_DEPARTMENT_HIRES = """
SELECT CAST(year(datetime) AS INTEGER) AS year,
       count(DISTINCT coalesce(CAST(department_id AS VARCHAR), 'null')) AS groups,
       count(*) AS hires,
       count(*) / count(DISTINCT coalesce(CAST(department_id AS VARCHAR), 'null')) AS mean_hires
FROM employees WHERE datetime IS NOT NULL GROUP BY 1
"""

HIRES_STAR_JOIN = """
SELECT e.id, e.name, e.datetime, e.department_id, d.department, e.job_id, j.job
FROM employees e
JOIN departments d ON e.department_id = d.id
JOIN jobs j ON e.job_id = j.id
"""

REPORT_TOTAL_RECONCILIATION = """
WITH y AS (SELECT *, CAST(year(datetime) AS INTEGER) AS year FROM employees WHERE datetime IS NOT NULL)
SELECT y.year,
       count(*) AS hires,
       (SELECT count(*) FROM y y2 JOIN departments d ON y2.department_id = d.id
            JOIN jobs j ON y2.job_id = j.id WHERE y2.year = y.year) AS quarterly_total,
       (SELECT count(y3.id) FROM y y3 JOIN departments d ON y3.department_id = d.id
            WHERE y3.year = y.year) AS department_joined,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.id = y.department_id)) AS no_department,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM jobs j WHERE j.id = y.job_id)) AS no_job
FROM y GROUP BY y.year
"""

# Whitespace class of the blank test and name folding, as an RE2 class body.
_WS = WS_CLASS

QUARTERLY_HIRES_CASEFOLD = f"""
SELECT lower(regexp_replace(d.department, '^[{_WS}]+|[{_WS}]+$', '', 'g')) AS department,
       lower(regexp_replace(j.job, '^[{_WS}]+|[{_WS}]+$', '', 'g')) AS job,
       count(*) FILTER (WHERE quarter(e.datetime) = 1) AS "Q1",
       count(*) FILTER (WHERE quarter(e.datetime) = 2) AS "Q2",
       count(*) FILTER (WHERE quarter(e.datetime) = 3) AS "Q3",
       count(*) FILTER (WHERE quarter(e.datetime) = 4) AS "Q4"
FROM employees e
JOIN departments d ON e.department_id = d.id
JOIN jobs j ON e.job_id = j.id
WHERE year(e.datetime) = 2021
GROUP BY 1, 2
"""
