"""Reference SQL (DuckDB dialect) stating what some queries return, one file per query in ``sql/``.

Each file reads the raw tables as views named after them. Tests compare the
Spark result with the DuckDB result of the same tables.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("paisaline.jobs") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return (resources.files("paisaline.jobs") / "sql" / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in available()}
