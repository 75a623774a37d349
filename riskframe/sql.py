"""Reference SQL shipped with the library: plain statements over tables registered under their own names.

The statements state what some queries return in portable SQL, so that any SQL
engine can cross-check the Spark jobs on the same tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "operators" / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
