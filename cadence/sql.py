"""SQL (DuckDB dialect) stating what each query returns, for the queries whose result SQL
can state. The ``.sql`` files sit beside the plan modules, each named for the query it
computes, and read the raw tables as views named after them."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def result_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
