"""SQL statements of what the jobs return, kept beside the jobs as checks.

Each ``<job>.sql`` file in this folder states a job's result in plain SQL over
the landed tables (registered as views named ratings, users, movies,
feed_lines).  They run on any SQL engine with the usual string and window
functions; the test suite runs them in DuckDB and compares with Spark.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The reference statement of one job."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
