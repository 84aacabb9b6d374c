"""Which of several folders is the current one.

A league load or a saved model is written to a new folder each time. Once it
is complete, a row in the small table ``_commits`` names it, and readers take
the folder named last. A failed write is thereby never seen, and earlier
folders stay as they are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def commit_folder(spark: SparkSession, root: str, version: int, path: str) -> None:
    """Make ``path`` the current folder below ``root``, unless one with a
    greater ``version`` is."""
    (spark.createDataFrame([(version, path)], "version long, path string")
     .coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_commits"))


def current_folder(spark: SparkSession, root: str) -> str | None:
    """The current folder below ``root``, or None."""
    try:
        commits = spark.read.parquet(f"{root.rstrip('/')}/_commits")
    except AnalysisException:
        return None
    return commits.agg(F.max_by("path", "version")).first()[0]
