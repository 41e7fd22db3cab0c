"""Runnable jobs: each reads the landing tables stored as Parquet under one folder
(``tables_dir``) and returns its result as a DataFrame. They are the documented
entry points for operators and plans; see the README for the list."""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """``{job name: SQL}``: DuckDB statements, stored beside the jobs as ``<job>.sql``,
    that state independently what those jobs return. Each reads the landing
    tables as views under their own names; the tests compare the two."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
