"""Reference SQL for DuckDB: one file per query under ``sql/``, over tables registered by name.

Each file states what its query returns in plain SQL, independently of the
Spark plan, so tests can compare the two on small tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query with a reference file."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
