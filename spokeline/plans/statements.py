"""DuckDB statements of what jobs return, to check the jobs over the same raw tables.

Each statement in `sql/` reads the validated tables by name; `sql/shared/validated_tables.sql`
defines them once over the raw tables. A name ending in `_before_cut` is the same table made
from the loads before the change cut.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
RAW_TABLES = ("raw_stations", "raw_bikes", "raw_users", "raw_rentals")
OLDER_TABLES = ("stations_valid", "bikes_valid", "users_valid", "rentals_valid", "rentals_latest")
CUT = "2026-12-01 02:00:00+00"


def duckdb_statement(name: str, cut: str = CUT) -> str:
    """The whole statement called `name`, over the raw tables alone."""
    tables = (SQL_DIR / "shared" / "validated_tables.sql").read_text()
    query = (SQL_DIR / f"{name}.sql").read_text()
    earlier = ",\n".join(f"{t} AS (SELECT * FROM main.{t} WHERE _load_timestamp < TIMESTAMPTZ '{cut}')" for t in RAW_TABLES)
    older = "".join(f",\n{t}_before_cut AS (\nWITH {earlier},\n{tables}SELECT * FROM {t})" for t in OLDER_TABLES
                    if f"{t}_before_cut" in query)
    return f"WITH {tables}{older}\nSELECT * FROM (\n{query})\n"


def statement_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
