"""Reference SQL queries that define the expected output of the jobs.

Each package has one ``sql/<name>.sql`` file per result, in DuckDB's dialect, over the source
tables. They are written for readability, not scale, and the tests check every job against its query.
A file declares its dependencies in a line such as ``-- uses: unique_orders, sold_lines``.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"


def definition(name: str) -> str:
    """Return the query for ``name``, with its dependencies as common table expressions."""
    files = _find_sql_files()
    queries: dict[str, str] = {}

    def add_with_dependencies(query_name: str) -> None:
        sql = files[query_name].read_text(encoding="utf-8").strip()
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    add_with_dependencies(dependency.strip())
        queries.setdefault(query_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_definition_names() -> list[str]:
    """Return the sorted names of all reference queries in the library."""
    return sorted(_find_sql_files())


def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
