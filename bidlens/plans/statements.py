"""SQL statements of what several jobs compute, for cross-checking with another engine.

Each ``sql/<name>.sql`` file states one result over tables registered as views under
their table names (``ad_log``, ``app_dictionary``, ...).  The test suite runs them in
DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def load_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
