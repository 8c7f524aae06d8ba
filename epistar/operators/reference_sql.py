"""Reference SQL for DuckDB that states what each warehouse job returns.

The views of the warehouse (cleaned feeds, dimensions, facts, area and sex
marts) are defined once in ``sql/warehouse_views.sql``; each job's file in
``sql/`` selects from them. Feeds must be registered as DuckDB views named
after their tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
VIEWS = "warehouse_views"


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != VIEWS)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for one job."""
    views = (SQL_DIR / f"{VIEWS}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH\n{views}\nSELECT * FROM (\n{body}\n) AS result"
