"""Reference SQL for the report queries, as DuckDB statements over the source tables.

Each ``sql/<query>.sql`` file states, in plain SQL over views named after the
source tables, what the query of the same name returns.  Tests run both and
compare; the statements are specifications, not the implementation.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
