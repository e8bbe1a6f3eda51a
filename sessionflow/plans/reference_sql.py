"""Reference SQL: each job's result stated declaratively, for DuckDB.

One ``sql/<job>.sql`` file per job, over views named after the tables
(``event_messages``, ``event_archive`` ...).  Shared pieces live in
``sql/_<piece>.sql`` and are spliced in where a file says ``{{piece}}``.
The test suite runs these with DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_PIECE = re.compile(r"\{\{(\w+)\}\}")


def _expand(text: str, depth: int = 0) -> str:
    if depth > 5:
        raise ValueError("reference SQL pieces nest too deeply")

    def piece(match: re.Match) -> str:
        body = (_SQL_DIR / f"_{match.group(1)}.sql").read_text().strip()
        return _expand(body, depth + 1)

    return _PIECE.sub(piece, text)


def available() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(job: str) -> str:
    """The expanded reference SQL of one job."""
    return _expand((_SQL_DIR / f"{job}.sql").read_text())
