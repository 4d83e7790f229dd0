"""hirebase: hiring-data migration and reporting on Apache Spark.

The package loads landed CSV files of departments, jobs and hires into typed
tables (setting incomplete lines aside, refusing malformed batches whole),
reports hires per quarter and the departments that hire above average, backs
the tables up to Avro, empties them, and offers the data-quality and landing
analytics a team needs around such a migration.  Everything runs as Spark
DataFrame jobs: column expressions from ``pyspark.sql.functions``, joins,
aggregations, windows and Structured Streaming.

Layout:

* ``functions``  column expressions (CSV tokenizing, blank test, hire-time parsing, name folding)
* ``sources``    readers and writers (hiring tables, landing lines and files, Avro, JSON records)
* ``operators``  reusable DataFrame operators (line classification, checked joins, gaps, components)
* ``plans``      the jobs and reports, each a function of DataFrames plus a runner over table locations
* ``streaming``  the continuous migration and the views it keeps current
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
