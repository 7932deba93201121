"""Plain-SQL statements of what some jobs return, kept beside their code.

Each ``<job>.sql`` file states a job's result as one SELECT over the input
tables registered as views under their own names (``recipe_feed``,
``stored_drinks``, ...). They are written for DuckDB and serve as an
independent check of the Spark plans; the jobs themselves never run them.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Map of job name to its SQL text, for every job that has one."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_ROOT.rglob("*.sql"))}
