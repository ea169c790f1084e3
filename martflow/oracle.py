"""SQL statements of query results, for checking the Spark plans with DuckDB.

Each ``<query>.sql`` file next to an operator module states, over views named after
the tables, what that query returns.  They are tests of the plans, not part of them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_oracle_sql() -> dict[str, str]:
    """Query name -> SQL text, from every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_HERE.rglob("*.sql"))}
