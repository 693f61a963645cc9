"""SQL that restates what a job returns, for checking the job against another engine.

Each ``sql/<job>.sql`` file reads the input tables by name and returns the job's rows; the
tests run it in DuckDB over the same Parquet files and compare row multisets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
