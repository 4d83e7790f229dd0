"""DuckDB statements of the per-department analytics (see ``profiles``)."""

HIRES_PER_YEAR = """
SELECT CAST(year(datetime) AS INTEGER) AS year, count(*) AS hires, count(DISTINCT id) AS distinct_ids
FROM employees GROUP BY 1
"""

MONTHLY_HIRES_PER_DEPARTMENT = """
SELECT CAST(date_trunc('month', datetime) AS DATE) AS month, department_id, count(*) AS hires
FROM employees WHERE datetime IS NOT NULL GROUP BY 1, 2
"""

HIRING_YOY_GROWTH = """
WITH c AS (SELECT department_id, CAST(year(datetime) AS INTEGER) AS year, count(*) AS hires
           FROM employees WHERE datetime IS NOT NULL AND department_id IS NOT NULL GROUP BY 1, 2)
SELECT c.department_id, c.year, c.hires, coalesce(p.hires, 0) AS prev_hires,
       CASE WHEN coalesce(p.hires, 0) = 0 THEN NULL ELSE (c.hires - p.hires) / p.hires END AS growth
FROM c LEFT JOIN c p ON p.department_id = c.department_id AND p.year = c.year - 1
"""

DEPARTMENT_HIRING_RANK = """
WITH c AS (SELECT CAST(year(datetime) AS INTEGER) AS year, department_id, count(*) AS hires
           FROM employees
           WHERE datetime IS NOT NULL AND department_id IN (SELECT id FROM departments)
           GROUP BY 1, 2)
SELECT year, department_id, hires,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY hires DESC) AS INTEGER) AS rank
FROM c
"""

TOP_JOBS_PER_DEPARTMENT = """
WITH c AS (SELECT department_id, job_id, count(*) AS hires FROM employees
           WHERE year(datetime) = 2021
             AND department_id IN (SELECT id FROM departments) AND job_id IN (SELECT id FROM jobs)
           GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY department_id ORDER BY hires DESC) AS INTEGER) AS rank FROM c)
SELECT department_id, job_id, hires, rank FROM r WHERE rank <= 3
"""

DEPARTMENT_HIRING_SHARE = """
WITH c AS (SELECT CAST(year(datetime) AS INTEGER) AS year, department_id, count(*) AS hires
           FROM employees WHERE datetime IS NOT NULL GROUP BY 1, 2)
SELECT year, department_id, hires, CAST(sum(hires) OVER (PARTITION BY year) AS BIGINT) AS year_hires,
       hires / sum(hires) OVER (PARTITION BY year) AS share
FROM c
"""

CUMULATIVE_QUARTERLY_HIRES = """
WITH c AS (SELECT department_id, CAST(year(datetime) AS INTEGER) AS year,
                  CAST(quarter(datetime) AS INTEGER) AS quarter, count(*) AS hires
           FROM employees WHERE datetime IS NOT NULL AND department_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT department_id, year, quarter, hires,
       CAST(sum(hires) OVER (PARTITION BY department_id ORDER BY year, quarter
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_hires
FROM c
"""

LONGEST_HIRING_GAP = """
WITH t AS (SELECT DISTINCT department_id, datetime FROM employees
           WHERE department_id IS NOT NULL AND datetime IS NOT NULL),
g AS (SELECT department_id, lag(datetime) OVER (PARTITION BY department_id ORDER BY datetime) AS gap_start,
             datetime AS gap_end FROM t),
s AS (SELECT department_id, gap_start, gap_end,
             CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds,
             row_number() OVER (PARTITION BY department_id
                                ORDER BY epoch(gap_end) - epoch(gap_start) DESC, gap_start) AS rn
      FROM g WHERE gap_start IS NOT NULL)
SELECT k.department_id, s.gap_seconds, s.gap_start, s.gap_end
FROM (SELECT DISTINCT department_id FROM t) k LEFT JOIN s ON s.department_id = k.department_id AND s.rn = 1
"""

DEPARTMENT_HIRING_PROFILE = """
SELECT department_id, count(*) AS hires, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT job_id) AS distinct_jobs, min(datetime) AS first_hire, max(datetime) AS last_hire
FROM employees GROUP BY department_id
"""

IDLE_DEPARTMENTS = """
SELECT DISTINCT d.id AS department_id, d.department
FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.department_id = d.id AND year(e.datetime) = 2021)
"""

UNUSED_JOBS = """
SELECT DISTINCT j.id AS job_id, j.job
FROM jobs j
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.job_id = j.id)
"""
