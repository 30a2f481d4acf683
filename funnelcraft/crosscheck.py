"""DuckDB statements that state what a job returns, for testing it.

Each statement lives in its own ``<job>.sql`` file beside the module that
computes the job, and reads the raw tables under their own names
(``app_users``, ``app_events``, ...).
"""

from __future__ import annotations

import pathlib

_ROOT = pathlib.Path(__file__).resolve().parent


def _files() -> dict[str, pathlib.Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def crosscheck_names() -> list[str]:
    """Names of the jobs that have a DuckDB statement."""
    return sorted(_files())


def crosscheck_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    return _files()[name].read_text().strip()
