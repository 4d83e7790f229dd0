"""A small made-up delivery of hiring files with known outcomes.

Every row is invented for the tests.  Hires 1-4, 7 and 8 sit on quarter
edges, 11 and 12 just outside 2021, 5 has an unknown job, 10 an unknown
department, 8 is in the second department named Sales, 9 has a non-ASCII
name and falls in a US daylight-saving gap, and 14-17 each have a blank field.
"""

import os

DEPARTMENTS_CSV = """1,Engineering
2,Sales
3,Support
4,Legal
5,Sales
6,
"""

JOBS_CSV = """1,Analyst
2,Engineer
3,"Manager, Senior"
,Intern
"""

HIRED_EMPLOYEES_CSV = """1,Ada,2021-01-01T00:00:00Z,1,2
2,Bo,2021-03-31T23:59:59Z,1,2
3,Cy,2021-04-01T00:00:00Z,1,2
4,"Day, Jo",2021-12-31T23:59:59Z,1,3
5,Eli,2021-07-15T09:30:00Z,1,77
6,Fen,2021-02-10T08:00:00Z,2,1
7,Gus,2021-09-30T23:59:59Z,2,1
8,Hal,2021-10-01T00:00:00Z,5,1
9,Inés,2021-03-14T02:30:00Z,3,1
10,Jun,2021-06-01T12:00:00Z,99,1
11,Kai,2020-12-31T23:59:59Z,4,1
12,Lou,2022-01-01T00:00:00Z,3,2
13,Max,2021-05-05T05:05:05Z,2,2
14,,2021-05-05T05:05:05Z,1,1
15,Noa,,1,1
16,"Oz, Pat",2021-05-05T05:05:05Z, ,1
17,Quin,2021-05-05T05:05:05Z,1,
"""

SUMMARY = {("departments", 5, 1, "loaded"), ("jobs", 3, 1, "loaded"), ("employees", 13, 4, "loaded")}

QUARTERLY_2021 = [
    ("Engineering", "Engineer", 2, 1, 0, 0),
    ("Engineering", "Manager, Senior", 0, 0, 0, 1),
    ("Sales", "Analyst", 1, 0, 1, 1),
    ("Sales", "Engineer", 0, 1, 0, 0),
    ("Support", "Analyst", 1, 0, 0, 0),
]

ABOVE_AVERAGE_2021 = [(1, "Engineering", 5), (2, "Sales", 3)]


def write_delivery(folder: str, batch_id: int = 1, files: dict | None = None) -> str:
    """Write the delivery as ``<folder>/batch_id=<n>/<file>`` and return ``folder``."""
    files = files or {"departments.csv": DEPARTMENTS_CSV, "jobs.csv": JOBS_CSV,
                      "hired_employees.csv": HIRED_EMPLOYEES_CSV}
    batch = os.path.join(folder, f"batch_id={batch_id}")
    os.makedirs(batch, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(batch, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return folder
