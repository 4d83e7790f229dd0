"""DuckDB statements of the landing-line views and migration outputs.

``CLASSIFIED_LINES`` restates the rules of ``operators.classify`` in DuckDB SQL: each
file becomes one text, which a regular expression cuts into records; fields are cut
with another one (RE2 has no possessive quantifier, so the text after a closing quote
is found from the length of the quoted body), blank fields are found with the same
whitespace set, ids with a digit pattern and a 32-bit cast, hire times with the format
pattern and a calendar check.
"""

from hirebase.functions.text import WS_CLASS

_TIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})Z$"
_BODY = '^"((?:[^"]|"")*)'


def _id_ok(field: str) -> str:
    return f"coalesce(regexp_full_match({field}, '[+-]?[0-9]+') AND TRY_CAST({field} AS INTEGER) IS NOT NULL, false)"


_FIELD = r'(?:"(?:[^"]|"")*"?[^,\n]*|[^",\n][^,\n]*|)'
# The time that loads accept, in ASCII digits; the tables hold no others.
_LOADED_TIME = (r"(?i)^([0-9]{4})-(0?[1-9]|1[0-2])-([ 0]?[1-9]|[12][0-9]|3[01])T([01]?[0-9]|2[0-3]):([0-5]?[0-9]):([0-5]?[0-9])Z$")


def _fields(line: str) -> str:
    return f"""CASE WHEN {line} = '' THEN CAST([] AS VARCHAR[]) ELSE
               list_transform(regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1), lambda t:
               CASE WHEN starts_with(t, '"')
                    THEN replace(regexp_extract(t, '{_BODY}', 1), '""', '"')
                         || substr(t, length(regexp_extract(t, '{_BODY}', 1)) + 3)
                    ELSE t END) END"""


def _time(part: str) -> str:
    """The wall-clock time of the struct of matched parts, NULL when it isn't a real one."""
    return f"""CASE WHEN {part}.y <> '' AND TRY_CAST({part}.y AS INTEGER) >= 1 AND TRY_CAST({part}.h AS INTEGER) < 24
                     AND TRY_CAST({part}.mi AS INTEGER) < 60 AND TRY_CAST({part}.s AS INTEGER) < 60
                     AND TRY_CAST({part}.y || '-' || lpad(trim({part}.mo), 2, '0') || '-' || lpad(trim({part}.d), 2, '0') AS DATE) IS NOT NULL
                THEN make_timestamp(TRY_CAST({part}.y AS BIGINT), TRY_CAST({part}.mo AS BIGINT), TRY_CAST(trim({part}.d) AS BIGINT),
                                    TRY_CAST({part}.h AS BIGINT), TRY_CAST({part}.mi AS BIGINT), TRY_CAST({part}.s AS DOUBLE))
           END"""


CLASSIFIED_LINES = f"""
files AS (
    SELECT batch_id, object_name, string_agg(line, chr(10) ORDER BY line_no) || chr(10) AS body
    FROM landing_lines GROUP BY ALL),
cut AS (
    SELECT batch_id, object_name, regexp_extract_all(body, '{_FIELD}(?:,{_FIELD})*\n') AS found FROM files),
cut_records AS (
    SELECT batch_id, object_name, unnest(found) AS body, generate_subscripts(found, 1) AS i FROM cut),
records AS (
    SELECT batch_id, object_name, replace(body, chr(10), '') AS record, length(body) - length(replace(body, chr(10), '')) AS n,
           CAST(sum(length(body) - length(replace(body, chr(10), ''))) OVER (PARTITION BY batch_id, object_name ORDER BY i) AS BIGINT) AS upto
    FROM cut_records),
placed AS (
    SELECT batch_id, object_name, record, unnest(range(upto - n + 1, upto + 1)) AS place, upto - n + 1 AS first FROM records),
lined AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id, object_name ORDER BY line_no) AS place FROM landing_lines),
parsed AS (
    SELECT l.*, p.place > p.first AS continues, {_fields("record")} AS fields
    FROM lined l JOIN placed p USING (batch_id, object_name, place)),
shaped AS (
    SELECT *, CASE WHEN continues THEN 0 ELSE CAST(len(fields) AS INTEGER) END AS field_count,
           CAST(len(fields) AS INTEGER) AS fields_found,
           CAST(nullif(coalesce(list_position(
               list_transform(fields, lambda f: NOT regexp_matches(f, '[^{WS_CLASS}]')), true), 0), 0) AS INTEGER)
               AS blank_field,
           CASE object_name WHEN 'departments.csv' THEN 2 WHEN 'jobs.csv' THEN 2
                            WHEN 'hired_employees.csv' THEN 5 END AS arity,
           CASE object_name WHEN 'departments.csv' THEN 'departments' WHEN 'jobs.csv' THEN 'jobs'
                            WHEN 'hired_employees.csv' THEN 'employees' END AS table_name,
           regexp_extract(coalesce(fields[3], ''), '{_LOADED_TIME}', ['y', 'mo', 'd', 'h', 'mi', 's']) AS tp,
           regexp_extract(coalesce(fields[3], ''), '{_TIME}', ['y', 'mo', 'd', 'h', 'mi', 's']) AS strict
    FROM parsed),
timed AS (
    SELECT *, {_time("tp")} AS parsed_time, {_time("strict")} AS strict_time FROM shaped),
classified AS (
    SELECT *,
           CASE WHEN blank_field IS NOT NULL THEN 'rejected'
                WHEN arity IS NULL OR fields_found <> arity THEN 'malformed'
                WHEN object_name = 'hired_employees.csv'
                     AND NOT ({_id_ok('fields[1]')} AND {_id_ok('fields[4]')} AND {_id_ok('fields[5]')}
                              AND parsed_time IS NOT NULL) THEN 'malformed'
                WHEN object_name <> 'hired_employees.csv' AND NOT {_id_ok('fields[1]')} THEN 'malformed'
                ELSE 'valid' END AS status
    FROM timed),
verdicts AS (
    SELECT batch_id, count(*) FILTER (WHERE status = 'malformed') AS malformed_lines
    FROM classified GROUP BY batch_id),
accepted AS (
    SELECT c.* FROM classified c JOIN verdicts v USING (batch_id)
    WHERE v.malformed_lines = 0 AND c.status = 'valid' AND NOT c.continues)
"""


def _with(body: str) -> str:
    return f"WITH {CLASSIFIED_LINES}\n{body}"


CLASSIFY_LANDING_LINES = _with("""
SELECT batch_id, object_name, line_no, status, field_count,
       CASE WHEN status = 'valid' AND NOT continues AND object_name = 'hired_employees.csv' THEN parsed_time END AS hire_time
FROM classified
""")

MIGRATE_HIRING_FILES = _with("""
SELECT c.batch_id, c.table_name,
       CASE WHEN v.malformed_lines = 0 THEN count(*) FILTER (WHERE c.status = 'valid' AND NOT c.continues) ELSE 0 END AS loaded,
       count(*) FILTER (WHERE c.status = 'rejected') AS rejected,
       CASE WHEN v.malformed_lines = 0 THEN 'loaded' ELSE 'aborted' END AS status
FROM classified c JOIN verdicts v USING (batch_id)
GROUP BY c.batch_id, c.table_name, v.malformed_lines
""")

MIGRATE_REJECTED_LINES = _with("""
SELECT batch_id, table_name, line_no, line AS raw_line, blank_field, 'blank field' AS reason
FROM classified WHERE status = 'rejected'
""")

MIGRATE_LOADED_EMPLOYEES = _with("""
SELECT batch_id, line_no, TRY_CAST(fields[1] AS INTEGER) AS id, fields[2] AS name, parsed_time AS datetime,
       TRY_CAST(fields[4] AS INTEGER) AS department_id, TRY_CAST(fields[5] AS INTEGER) AS job_id
FROM accepted WHERE object_name = 'hired_employees.csv'
""")

MIGRATE_LOADED_DEPARTMENTS = _with("""
SELECT batch_id, line_no, TRY_CAST(fields[1] AS INTEGER) AS id, fields[2] AS department
FROM accepted WHERE object_name = 'departments.csv'
""")

MIGRATE_LOADED_JOBS = _with("""
SELECT batch_id, line_no, TRY_CAST(fields[1] AS INTEGER) AS id, fields[2] AS job
FROM accepted WHERE object_name = 'jobs.csv'
""")

MIGRATE_ABORTED_BATCHES = _with("""
SELECT batch_id, count(*) AS malformed_lines,
       arg_min(object_name, (object_name, line_no)) AS first_object,
       arg_min(line_no, (object_name, line_no)) AS first_line_no,
       arg_min(line, (object_name, line_no)) AS first_line
FROM classified WHERE status = 'malformed' GROUP BY batch_id
""")

PARSE_HIRE_TIMES = _with("""
SELECT batch_id, line_no, fields[3] AS raw_time, strict_time AS hire_time, strict_time IS NOT NULL AS ok
FROM classified
WHERE object_name = 'hired_employees.csv' AND field_count = 5 AND blank_field IS NULL
""")

REJECTS_PLAIN_TEXT = _with("""
SELECT batch_id, table_name, line_no, array_to_string(own, ',') AS text
FROM (SELECT *, """ + _fields("(CASE WHEN continues THEN '\"' ELSE '' END || line)") + """ AS own FROM classified WHERE status = 'rejected')
""")

LANDING_FILE_PROFILE = _with("""
SELECT batch_id, object_name, count(*) AS lines,
       count(*) FILTER (WHERE status = 'valid') AS valid,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE status = 'malformed') AS malformed,
       count(DISTINCT line) AS distinct_lines, max(landed_at) AS landed_at
FROM classified GROUP BY batch_id, object_name
""")

REJECTS_BY_BLANK_FIELD = _with("""
SELECT table_name, blank_field, count(*) AS lines
FROM classified WHERE status = 'rejected' GROUP BY table_name, blank_field
""")

LANDING_REPEATED_LINES = """
SELECT line, count(*) AS occurrences, count(DISTINCT batch_id) AS batches,
       arg_min(batch_id, (landed_at, batch_id, line_no)) AS first_batch_id
FROM landing_lines WHERE object_name = 'hired_employees.csv'
GROUP BY line HAVING count(*) >= 2
"""

REDELIVERED_BATCHES = """
WITH f AS (SELECT batch_id, max(landed_at) AS landed_at, count(*) AS lines
           FROM landing_lines WHERE object_name = 'hired_employees.csv' GROUP BY batch_id),
pairs AS (
    SELECT a.batch_id, b.batch_id AS other, a.lines, b.landed_at AS other_landed
    FROM f a JOIN f b ON a.lines = b.lines
         AND (b.landed_at < a.landed_at OR (b.landed_at = a.landed_at AND b.batch_id < a.batch_id))
    WHERE NOT EXISTS (
        SELECT 1 FROM landing_lines x
        LEFT JOIN landing_lines y ON y.batch_id = b.batch_id AND y.object_name = 'hired_employees.csv'
                                  AND y.line_no = x.line_no
        WHERE x.batch_id = a.batch_id AND x.object_name = 'hired_employees.csv'
          AND (y.line IS NULL OR y.line <> x.line)))
SELECT batch_id, arg_min(other, (other_landed, other)) AS copy_of, any_value(lines) AS lines
FROM pairs GROUP BY batch_id
"""

LATE_LANDING_HIRES = _with("""
SELECT batch_id, line_no, TRY_CAST(fields[1] AS INTEGER) AS id, parsed_time AS hire_time, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(parsed_time)) / 86400000000) AS INTEGER) AS lag_days
FROM classified
WHERE status = 'valid' AND NOT continues AND object_name = 'hired_employees.csv'
  AND epoch_us(landed_at) - epoch_us(parsed_time) > 30 * CAST(86400000000 AS BIGINT)
""")

_LOADED = """
loaded_e AS (
    SELECT batch_id, line_no, landed_at, TRY_CAST(fields[1] AS INTEGER) AS id, fields[2] AS name,
           parsed_time AS datetime, TRY_CAST(fields[4] AS INTEGER) AS department_id,
           TRY_CAST(fields[5] AS INTEGER) AS job_id
    FROM accepted WHERE object_name = 'hired_employees.csv'),
all_e AS (SELECT id, name, datetime, department_id, job_id FROM employees
          UNION ALL SELECT id, name, datetime, department_id, job_id FROM loaded_e),
all_d AS (SELECT id, department FROM departments
          UNION ALL SELECT TRY_CAST(fields[1] AS INTEGER), fields[2] FROM accepted WHERE object_name = 'departments.csv'),
all_j AS (SELECT id, job FROM jobs
          UNION ALL SELECT TRY_CAST(fields[1] AS INTEGER), fields[2] FROM accepted WHERE object_name = 'jobs.csv')
"""

QUARTERLY_HIRES_AFTER_LOAD = f"WITH {CLASSIFIED_LINES}, {_LOADED}" + """
SELECT d.department AS department, j.job AS job,
       count(*) FILTER (WHERE quarter(e.datetime) = 1) AS "Q1",
       count(*) FILTER (WHERE quarter(e.datetime) = 2) AS "Q2",
       count(*) FILTER (WHERE quarter(e.datetime) = 3) AS "Q3",
       count(*) FILTER (WHERE quarter(e.datetime) = 4) AS "Q4"
FROM all_e e JOIN all_d d ON e.department_id = d.id JOIN all_j j ON e.job_id = j.id
WHERE year(e.datetime) = 2021
GROUP BY 1, 2
"""

# Every issue counted in full over the rows known by then, and compared with the one before.
QUARTERLY_REPORT_RESTATEMENTS = f"WITH {CLASSIFIED_LINES}" + """,
loads AS (SELECT batch_id, max(landed_at) AS loaded_at FROM landing_lines
          WHERE batch_id IN (SELECT batch_id FROM accepted) GROUP BY batch_id),
issues AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(loaded_at)), date_trunc('month', max(loaded_at)) + INTERVAL 1 MONTH,
                                              INTERVAL 1 MONTH)) AS DATE) AS issued FROM loads),
landed AS (SELECT object_name, fields, parsed_time, loaded_at FROM accepted JOIN loads USING (batch_id)),
e AS (SELECT datetime, department_id, job_id, NULL AS loaded_at FROM employees
      UNION ALL SELECT parsed_time, TRY_CAST(fields[4] AS INTEGER), TRY_CAST(fields[5] AS INTEGER), loaded_at
                FROM landed WHERE object_name = 'hired_employees.csv'),
d AS (SELECT id, department, NULL AS loaded_at FROM departments
      UNION ALL SELECT TRY_CAST(fields[1] AS INTEGER), fields[2], loaded_at FROM landed WHERE object_name = 'departments.csv'),
j AS (SELECT id, job, NULL AS loaded_at FROM jobs
      UNION ALL SELECT TRY_CAST(fields[1] AS INTEGER), fields[2], loaded_at FROM landed WHERE object_name = 'jobs.csv'),
hired AS (SELECT department, job, CAST(quarter(datetime) AS INTEGER) AS quarter, greatest(e.loaded_at, d.loaded_at, j.loaded_at) AS loaded_at
          FROM e JOIN d ON e.department_id = d.id JOIN j ON e.job_id = j.id WHERE year(datetime) = 2021),
counts AS (SELECT issued, department, job, quarter, count(*) FILTER (WHERE loaded_at IS NULL OR loaded_at < issued) AS hires
           FROM hired CROSS JOIN issues GROUP BY ALL),
compared AS (SELECT *, lag(hires) OVER (PARTITION BY department, job, quarter ORDER BY issued) AS previous_hires FROM counts)
SELECT issued, department, job, quarter, previous_hires, hires FROM compared WHERE hires <> previous_hires
"""

ABOVE_AVERAGE_AFTER_LOAD = f"WITH {CLASSIFIED_LINES}, {_LOADED}" + """
SELECT d.id AS department_id, d.department AS department_name, count(e.id) AS employees_hired
FROM all_e e JOIN all_d d ON e.department_id = d.id
WHERE year(e.datetime) = 2021
GROUP BY d.id, d.department
HAVING count(e.id) > (SELECT avg(n) FROM (SELECT count(id) AS n FROM all_e
                                          WHERE year(datetime) = 2021 GROUP BY department_id) c)
"""

_LATEST = """
latest AS (
    SELECT id, arg_max(name, (landed_at, batch_id, line_no)) AS name,
           arg_max(datetime, (landed_at, batch_id, line_no)) AS datetime,
           arg_max(department_id, (landed_at, batch_id, line_no)) AS department_id,
           arg_max(job_id, (landed_at, batch_id, line_no)) AS job_id
    FROM loaded_e GROUP BY id)
"""

UPSERT_EMPLOYEES_FROM_LANDING = f"WITH {CLASSIFIED_LINES}, {_LOADED}, {_LATEST}" + """
SELECT id, name, datetime, department_id, job_id FROM employees WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT id, name, datetime, department_id, job_id FROM latest
"""

UPSERT_CHANGE_COUNTS = f"WITH {CLASSIFIED_LINES}, {_LOADED}, {_LATEST}" + """,
stored AS (SELECT id, count(*) AS n, any_value(name) AS name, any_value(datetime) AS datetime,
                  any_value(department_id) AS department_id, any_value(job_id) AS job_id
           FROM employees GROUP BY id),
versions AS (SELECT id, count(*) AS landed_versions
             FROM (SELECT DISTINCT id, name, datetime, department_id, job_id FROM loaded_e) v GROUP BY id)
SELECT CAST(l.id AS BIGINT) AS id,
       CASE WHEN s.id IS NULL THEN 'insert'
            WHEN s.n = 1 AND s.name IS NOT DISTINCT FROM l.name AND s.datetime IS NOT DISTINCT FROM l.datetime
                 AND s.department_id IS NOT DISTINCT FROM l.department_id AND s.job_id IS NOT DISTINCT FROM l.job_id
            THEN 'unchanged' ELSE 'update' END AS action,
       v.landed_versions
FROM latest l JOIN versions v ON v.id = l.id LEFT JOIN stored s ON s.id = l.id
"""

EMPLOYEE_CHANGE_HISTORY = f"WITH {CLASSIFIED_LINES}, {_LOADED}" + """,
marked AS (
    SELECT *, CASE WHEN lag((name, datetime, department_id, job_id))
                             OVER (PARTITION BY id ORDER BY landed_at, batch_id, line_no)
                        IS NOT DISTINCT FROM (name, datetime, department_id, job_id) THEN 0 ELSE 1 END AS starts
    FROM loaded_e),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY landed_at, batch_id, line_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version_no
    FROM marked),
versions AS (
    SELECT id, version_no, arg_min(name, (landed_at, batch_id, line_no)) AS name,
           arg_min(datetime, (landed_at, batch_id, line_no)) AS datetime,
           arg_min(department_id, (landed_at, batch_id, line_no)) AS department_id,
           arg_min(job_id, (landed_at, batch_id, line_no)) AS job_id, min(landed_at) AS valid_from
    FROM numbered GROUP BY id, version_no)
SELECT id, CAST(version_no AS INTEGER) AS version_no, name, datetime, department_id, job_id, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) IS NULL AS is_current
FROM versions
"""

STREAM_QUARTERLY_HIRES = f"WITH {CLASSIFIED_LINES}, {_LOADED}" + """
SELECT d.department AS department, j.job AS job,
       count(*) FILTER (WHERE quarter(e.datetime) = 1) AS "Q1",
       count(*) FILTER (WHERE quarter(e.datetime) = 2) AS "Q2",
       count(*) FILTER (WHERE quarter(e.datetime) = 3) AS "Q3",
       count(*) FILTER (WHERE quarter(e.datetime) = 4) AS "Q4"
FROM loaded_e e JOIN all_d d ON e.department_id = d.id JOIN all_j j ON e.job_id = j.id
WHERE year(e.datetime) = 2021
GROUP BY 1, 2
"""

STREAM_REJECT_MONITOR = _with("""
SELECT object_name, date_trunc('hour', landed_at) AS hour, count(*) AS lines,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE status = 'malformed') AS malformed
FROM classified GROUP BY 1, 2
""")

STREAM_DAILY_HIRES_WITH_LATENESS = f"WITH {CLASSIFIED_LINES}, {_LOADED}" + """
SELECT CAST(datetime AS DATE) AS day, department_id,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(datetime) <= 30 * CAST(86400000000 AS BIGINT)) AS hires,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(datetime) > 30 * CAST(86400000000 AS BIGINT)) AS late
FROM loaded_e GROUP BY 1, 2
"""

STREAM_FIRST_LANDING_PER_ID = f"WITH {CLASSIFIED_LINES}, {_LOADED}" + """
SELECT id, arg_min(batch_id, (landed_at, batch_id, line_no)) AS batch_id,
       arg_min(line_no, (landed_at, batch_id, line_no)) AS line_no,
       arg_min(name, (landed_at, batch_id, line_no)) AS name,
       arg_min(datetime, (landed_at, batch_id, line_no)) AS datetime,
       arg_min(department_id, (landed_at, batch_id, line_no)) AS department_id,
       arg_min(job_id, (landed_at, batch_id, line_no)) AS job_id
FROM loaded_e GROUP BY id
"""

LANDED_HIRES_NEVER_LOADED = f"WITH {CLASSIFIED_LINES}, {_LOADED}" + """,
landed AS (
    SELECT TRY_CAST(fields[1] AS BIGINT) AS id, batch_id, line_no, landed_at, status FROM classified
    WHERE object_name = 'hired_employees.csv' AND NOT continues AND """ + _id_ok("fields[1]") + """)
SELECT id, count(*) AS records, count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE status = 'malformed') AS malformed,
       arg_max(batch_id, (landed_at, batch_id, line_no)) AS last_batch_id,
       arg_max(line_no, (landed_at, batch_id, line_no)) AS last_line_no
FROM landed WHERE id NOT IN (SELECT id FROM employees) AND id NOT IN (SELECT id FROM loaded_e) GROUP BY id
"""

SALVAGE_ABORTED_BATCHES = _with("""
SELECT batch_id, line_no, TRY_CAST(fields[1] AS INTEGER) AS id, fields[2] AS name, parsed_time AS datetime,
       TRY_CAST(fields[4] AS INTEGER) AS department_id, TRY_CAST(fields[5] AS INTEGER) AS job_id
FROM classified JOIN verdicts USING (batch_id)
WHERE malformed_lines > 0 AND status = 'valid' AND NOT continues AND object_name = 'hired_employees.csv'
""")

_COPIES = REDELIVERED_BATCHES.replace("FROM landing_lines WHERE object_name", """FROM landing_lines
           WHERE batch_id IN (SELECT batch_id FROM verdicts WHERE malformed_lines = 0) AND object_name""", 1).strip()

UNDO_REDELIVERED_LOADS = f"WITH {CLASSIFIED_LINES}, {_LOADED}, copies AS ({_COPIES})" + """
SELECT batch_id, line_no, id, name, datetime, department_id, job_id FROM loaded_e
WHERE batch_id NOT IN (SELECT batch_id FROM copies)
"""
