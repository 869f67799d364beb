"""End-to-end jobs over a folder of raw tables.

Each job takes a session and the folder holding the tables
(``<folder>/<table>.parquet``), reads what it needs, writes any durable
output under the session's checkpoint root, and returns its result as a
lazy DataFrame. Reference SQL for a job, where SQL can state its result,
sits beside the job as ``<job>.sql`` (DuckDB dialect, tables as views).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
