"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each query's SQL lives in ``sql/<query>.sql`` beside this module. Queries over the
built tables share the model definitions in ``sql/model.sql`` (a list of common
table expressions from ``medal_feed``), which are prefixed to the query's body.
Tests compare the Spark jobs with these on small tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
MODEL_FILE = "model.sql"


def _read(name: str) -> str:
    return (SQL_DIR / name).read_text(encoding="utf-8").strip()


def reference_sql(query: str) -> str:
    body = _read(f"{query}.sql")
    if body.lower().startswith("-- uses model"):
        rest = body.split("\n", 1)[1].lstrip()
        joiner = "\n" if rest.upper().startswith("SELECT") else ",\n"
        return "WITH " + _read(MODEL_FILE).rstrip().rstrip(",") + joiner + rest
    return body


def reference_queries() -> dict[str, str]:
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != MODEL_FILE)
    return {name: reference_sql(name) for name in names}
