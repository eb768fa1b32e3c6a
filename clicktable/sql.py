"""DuckDB SQL stating what some jobs return, kept as ``.sql`` files beside the jobs.

Each file under ``clicktable/plans/sql/`` is named after the job it checks and
reads the input tables as views of the same names.  Tests run the SQL with
DuckDB over the Parquet tables and compare its rows with the job's.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    return resources.files("clicktable.plans").joinpath("sql", f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    folder = resources.files("clicktable.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
