"""Reference DuckDB SQL for the corpus queries that can be expressed in SQL."""

from importlib import resources


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for the named query in `rollbook.llm.queries`, or None if it has none."""
    path = resources.files("rollbook.llm") / "sql" / f"{name}.sql"
    return path.read_text("utf-8").strip() if path.is_file() else None
