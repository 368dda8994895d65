"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file holds the body of one statement over the raw tables,
registered as views under their own names; ``_prelude.sql`` holds the shared
common table expressions that type the raw lines and messages.  The test
suite compares the Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDE = "_prelude"


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _PRELUDE)


def reference_sql(name: str) -> str:
    """The complete statement for one job: shared CTEs, then its body."""
    prelude = (_HERE / f"{_PRELUDE}.sql").read_text().rstrip()
    body = (_HERE / f"{name}.sql").read_text().strip()
    return f"{prelude}\n{body}\n"
