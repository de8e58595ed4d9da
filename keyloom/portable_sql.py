"""DuckDB SQL equivalents of selected jobs, for cross-checking their results.

Each query is stored in the ``sql`` directory next to its job and reads the input tables by name.
DuckDB renders ``38.0`` where the jobs render ``38``, so only jobs that output no measurement values
have an equivalent query.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_duckdb_sql(job: Callable) -> str | None:
    """Return the DuckDB query equivalent to ``job``, or None if there is none."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
