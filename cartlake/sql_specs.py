"""Load the reference SQL for a query from the `sql` directory next to its module.

The statements use DuckDB's dialect and read the source tables as `raw_<table>`. They favour
clarity over speed, and the tests validate every query against its reference SQL. A
`-- uses: a, b` directive exposes the results of statements `a` and `b` as CTEs.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_for(query: Callable) -> str | None:
    """Return a query's reference SQL with dependencies inlined, or None if it has none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _inline_dependencies(path) if path.exists() else None


def _inline_dependencies(path: Path) -> str:
    statement = path.read_text(encoding="utf-8")
    deps = [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    if not deps:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{_inline_dependencies(_find_sql_file(name))})" for name in deps
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"


def _find_sql_file(name: str) -> Path:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path
