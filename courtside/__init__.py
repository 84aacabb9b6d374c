"""courtside: basketball-league analytics on Apache Spark.

The package cleans raw league tables (games, officials, inactive players,
players, salaries, draft picks, franchises), audits their quality, answers
league questions as lazy DataFrame functions and fits home-win models with
Spark MLlib.

Layout:

* ``functions``  column expressions shared by every job (season, date and
  duration parsing, name keys, exact rounding).
* ``sources``    readers and writers: Parquet tables, typed CSV, JDBC and the
  league load.
* ``operators``  the analyses: functions from DataFrames to DataFrames.
* ``plans``      runnable jobs: each takes ``(spark, data_dir)``, reads the
  tables it needs and returns the answer; plus the all-answers report.
* ``streaming``  Structured Streaming jobs over arriving game reports.
"""

__version__ = "0.1.0"
