"""The mart's jobs: reports, audits, loads, refresh and analytics.

Each job is a function of DataFrames (a :class:`~scorebook.sources.tables.Mart`
or staged tables). ``run_*`` functions take a session and the folder holding
the tables as parquet files, which is how the jobs are launched.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, kept beside the jobs as a test oracle."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
