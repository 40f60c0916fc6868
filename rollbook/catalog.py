"""The named queries: every public function of a package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "quality",
    "analytics",
    "incremental",
    "streaming",
    "estimates",
    "models",
)


def all_queries() -> dict[str, Query]:
    """The queries by name. Each takes a session and the folder with the input tables."""
    modules = [import_module(f"rollbook.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(name: str) -> str | None:
    """DuckDB SQL over the input tables that states what a query returns; None if its result is not fixed.

    It lies in the ``sql`` folder beside the query. ``$other`` in it stands for the file ``other.sql``,
    which is another definition or one of the shared steps in ``rollbook/sql``.
    """
    root = resources.files("rollbook")
    for folder in (root, *(root / package for package in _PACKAGES)):
        path = folder / "sql" / f"{name}.sql"
        if path.is_file():
            return expand_sql_references(path.read_text("utf-8").strip())
    return None


def expand_sql_references(sql: str) -> str:
    """``sql`` with every ``$name`` replaced by the `definition` of that name."""
    template = Template(sql)
    return template.substitute(
        {
            name: text
            for name in template.get_identifiers()
            if (text := get_reference_sql(name))
        }
    )
