"""Named jobs over the stored tables.

Each job is a function ``(spark, root) -> DataFrame`` that reads the tables it
needs from the folder ``root`` and returns its result lazily. Where a job's
result can be stated in SQL, ``sql/<job>.sql`` states it over views named like
the tables; the tests run that SQL in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def job_sql(name: str) -> str:
    """The SQL statement of job ``name`` (DuckDB dialect)."""
    return resources.files("eventide.plans").joinpath("sql", f"{name}.sql").read_text()


def sql_job_names() -> list[str]:
    folder = resources.files("eventide.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
