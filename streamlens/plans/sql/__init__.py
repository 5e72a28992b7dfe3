"""DuckDB reference SQL that the tests use to verify query results.

The statements favour clarity and correctness over performance. A `-- uses: a, b` header on the first line
declares dependencies on other files in this directory, which are included as CTEs.
"""

from __future__ import annotations

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether this package contains a SQL statement called `name`."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the SQL statement `name` with its dependencies as CTEs. Table names match `schemas.TABLES`."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if not sql.startswith(_USES_PREFIX):
        return sql
    header, _, body = sql.partition("\n")
    dependencies = (dep.strip() for dep in header.removeprefix(_USES_PREFIX).split(","))
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{load_statement(dep)})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
