"""Reference SQL definitions for the named queries.

A `<query>.sql` file next to a query's code defines its expected result in DuckDB SQL over the
input tables, favouring clarity over performance. The tests compare the two results. A first line
of `-- uses: a, b` lists other SQL files in this package that the statement reads as tables.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def has_sql_definition(name: str) -> bool:
    """Check whether the query `name` has a reference SQL definition."""
    return name in _files()


def load_sql_definition(name: str) -> str:
    """Return the SQL for the query `name`, with its dependencies included as CTEs."""
    ctes = [
        f"{dep} AS (\n{_files()[dep].read_text('utf-8')})"
        for dep in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _files()[name].read_text("utf-8").partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_DIRECTIVE).split(",")
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    all_deps = [
        dep
        for direct_dep in direct_deps
        for dep in _resolve_dependencies(direct_dep.strip())
    ]
    return list(dict.fromkeys([*all_deps, name]))
