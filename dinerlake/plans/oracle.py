"""Reference SQL stating what queries return, for tests against DuckDB.

Each ``sql/<query>.sql`` file beside this module is a DuckDB statement over
the raw tables registered as views ``bronze_<entity>``. It computes the
same result as the query of that name from first principles (window
functions and plain joins), independently of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """Query name → DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
