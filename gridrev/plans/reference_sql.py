"""Reference SQL (DuckDB dialect) stating what some jobs return, for testing them.

Each ``<job>.sql`` file beside the job modules reads the tables as views
named after them (``window_state``, ``bronze_readings``, ...).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL of one job."""
    return (_HERE / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    """Reference SQL of every job that has one, by job name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
