"""Complete jobs over the corpus tables.

Every job takes a SparkSession and the folder holding the tables
(``doc_lines.parquet``, ``doc_manifest.parquet``, ...) and returns a lazy
DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations



from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what job ``name`` returns, over views named like the tables.

    It is an independent statement of each job's result, used to test the
    Spark plans.  None when the job's result cannot be stated in SQL.
    """
    path = _SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
