"""DuckDB restatements of query results, one ``<query>.sql`` file each in
``tagwatch/plans/sql``. The tables are views under their own names."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_oracles() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
