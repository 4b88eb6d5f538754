"""Query registry. Each query runs a job on a data directory, as a function of (spark, data_dir).

Queries write only to scratch storage and never modify the data directory. If a query's result can
be expressed in SQL, `sql/<name>.sql` holds a DuckDB reference query that is not tuned for scale.
"""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from starmart.queries import (
    build,
    deliveries,
    explore,
    fraud,
    incremental,
    live,
    reports,
    steps,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    build,
    deliveries,
    explore,
    validation,
    incremental,
    reports,
    fraud,
    live,
    steps,
)
_SQL = resources.files(__name__) / "sql"


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_sql() -> dict[str, str]:
    """Return the available reference SQL statements, keyed by query name."""
    file_names = sorted(entry.name for entry in _SQL.iterdir() if entry.is_file())
    return {
        name.removesuffix(".sql"): _load_sql_statement(name.removesuffix(".sql"))
        for name in file_names
    }


def _load_sql_statement(name: str) -> str:
    """Load a SQL file and prepend its transitive `-- uses:` dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}

    def load_with_dependencies(sql_name: str) -> None:
        query_file = _SQL / f"{sql_name}.sql"
        sql = (
            query_file if query_file.is_file() else _SQL / "shared" / f"{sql_name}.sql"
        ).read_text("utf-8")
        for line in re.findall("^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                load_with_dependencies(dependency)
        sql_by_name.setdefault(sql_name, sql)

    load_with_dependencies(name)
    body = sql_by_name.pop(name)
    ctes = ",\n".join(
        f"{sql_name} AS (\n{sql})" for sql_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body
