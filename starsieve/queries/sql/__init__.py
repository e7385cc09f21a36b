"""Reference implementations of queries in DuckDB SQL, used by the tests to verify the Spark jobs.

``<query>.sql`` reads each table as a view of the same name. A header line such as
``-- uses: raw_series AS series, boxes`` prepends those files from ``views/`` as CTEs.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PREFIX = "-- uses: "


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _read(path: Path, ctes: dict[str, str]) -> str:
    """Return a file's SQL body, recursively adding the views it depends on to ``ctes``."""
    sql = path.read_text()
    if not sql.startswith(_USES_PREFIX):
        return sql
    header, _, body = sql.partition("\n")
    for dependency in header.removeprefix(_USES_PREFIX).split(", "):
        view, _, alias = dependency.partition(" AS ")
        ctes[alias or view] = _read(_SQL_DIR / "views" / f"{view}.sql", ctes)
    return body


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    body = _read(_SQL_DIR / f"{name}.sql", ctes)
    if not ctes:
        return body
    cte_sql = ",\n".join(f"{view} AS (\n{sql})" for view, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})"
