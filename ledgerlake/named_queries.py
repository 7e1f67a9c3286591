"""Registry of the queries that run on a data directory, and their DuckDB reference SQL.

A query is a public function that takes ``(spark, data_dir)`` in a package's ``queries`` module. If
it has a SQL equivalent, that is in the package's ``sql/<name>.sql``, and tests compare the results.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "plans",
    "jobs",
    "audits",
    "reports",
    "sketches",
    "graph",
    "models",
    "streaming",
)


def get_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = (
        import_module(f"{__package__}.{package}.queries") for package in PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_duckdb_sql(name: str) -> str:
    """Load and expand the named SQL statement, which expects views named after the datasets."""
    root = resources.files(__package__)
    for package in PACKAGES:
        path = root / package / "sql" / f"{name}.sql"
        if path.is_file():
            return expand_sql_template(path.read_text(encoding="utf-8"))
    raise KeyError(name)


def expand_sql_template(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named SQL statement, in parentheses."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_duckdb_sql(match[1])})", sql
    )
