"""Reference DuckDB SQL used to independently verify query results.

`sql/<query>.sql` holds the SQL equivalent of a query. It can reference another query, or any file
in `sql/shared`, as a table.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def get_equivalent_sql(query_name: str) -> str | None:
    """Return a self-contained SQL statement for a query, or None if it has no SQL equivalent."""
    path = _SQL_DIR / f"{query_name}.sql"
    return (
        prepend_shared_ctes(path.read_text(encoding="utf-8"))
        if path.is_file()
        else None
    )


def prepend_shared_ctes(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    sql_by_name = {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in (*_SQL_DIR.iterdir(), *(_SQL_DIR / "shared").iterdir())
        if path.is_file()
    }
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in sql_by_name and name not in ctes:
                resolve_dependencies(sql_by_name[name])
                ctes[name] = sql_by_name[name]

    resolve_dependencies(statement)
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement}\n)" if ctes else statement
