"""Reference SQL queries for cross-checking job results with DuckDB.

The queries are in the ``sql`` directory of each job's package. They share no code with the jobs
and favour readability over scalability. They read the staged tables by name.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_crosscheck_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def build_crosscheck_sql(job_name: str) -> str:
    """Return a job's reference query, including the shared CTEs."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{job_name}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``valid_crash`` and ``location``, to a query."""
    shared_ctes = (_PACKAGE_DIR / "warehouse" / "definitions.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"
