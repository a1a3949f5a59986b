"""DuckDB SQL reference implementations of the queries, over the same tables. Tests compare Spark's results to them.

Each file contains one SELECT. A ``-- uses: a, b AS c`` directive declares its dependencies: the results of ``a.sql``
and ``b.sql`` become available as ``a`` and ``c``, along with their transitive dependencies.
"""

import re
from importlib.resources import files


def build_statement(name: str) -> str:
    """Build a single statement from ``<name>.sql``, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})"
        for alias, sql in _resolve_dependencies(name, name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, alias: str) -> dict[str, str]:
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency, dependency_alias in re.findall(
            r"(\w+)(?: AS (\w+))?", directive
        ):
            ctes.update(
                _resolve_dependencies(dependency, dependency_alias or dependency)
            )
    return {**ctes, alias: sql}
