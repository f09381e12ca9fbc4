"""Expected results, stated in SQL, for the jobs whose output is fully determined by their inputs.

Each ``sql/<job>.sql`` file states, in plain SQL over the source tables
registered as views under their own names, what the job of that name
returns.  Tests run it in an independent engine and compare.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Jobs that have an expected-result SQL file."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    """The SQL stating what the job ``name`` returns."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
