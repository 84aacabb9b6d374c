"""Reference SQL kept beside the analyses: plain SQL (DuckDB dialect) that
states what a job returns over the raw tables registered as views under
their own names. Used to test the Spark jobs against an independent engine."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files("courtside.operators").joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files("courtside.operators").iterdir()
                  if p.name.endswith(".sql"))
