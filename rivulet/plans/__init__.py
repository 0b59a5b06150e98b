"""End-to-end jobs over the project's tables.

Every job takes a Spark session and the folder holding the tables, reads what
it needs, and returns a DataFrame. Jobs whose output is a file, a quarantine
table or a ledger write it below a new run folder under the session's shared
checkpoint folder and return the stored result.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL (DuckDB dialect, tables as views under their own names) that
    states what job ``name`` returns, used to test the job."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
