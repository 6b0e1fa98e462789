"""Brute-force DuckDB reference queries for testing the jobs that produce exact results.

Each query is stored next to its job as ``<job>.sql``. It references the input tables by name and
may use the common table expressions in ``shared_steps.sql``.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_specification(job_name: str) -> str:
    """Return the reference query for ``job_name``, including the shared CTEs."""
    [path] = _PACKAGE.rglob(f"{job_name}.sql")
    shared_ctes = (_PACKAGE / "shared_steps.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
