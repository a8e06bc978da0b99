"""Reference SQL queries for validating job output against a second engine.

Each package stores its queries in ``sql/NAME.sql``. They use the DuckDB dialect, favor clarity over scalability and
reference input tables by name. A ``-- uses: a, b`` directive on the first line declares other queries to be read as
tables; an entry ``c as a`` substitutes ``c`` for ``a`` wherever the query depends on it.
"""

from collections.abc import Sequence
from importlib.resources import files

_PACKAGES = ("peakrisk.plans", "peakrisk.streaming", "peakrisk.models")
_USES_DIRECTIVE = "-- uses:"


def _texts(packages: Sequence[str]) -> dict[str, str]:
    paths = (
        path for package in packages for path in (files(package) / "sql").iterdir()
    )
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in paths
        if path.name.endswith(".sql")
    }


def _add_with_dependencies(
    name: str, queries: dict[str, str], ctes: dict[str, str]
) -> dict[str, str]:
    """Add the named query to ``ctes`` after recursively adding its dependencies."""
    if name not in ctes:
        first_line = queries[name].partition("\n")[0]
        for entry in (
            first_line.removeprefix(_USES_DIRECTIVE).split(",")
            if first_line.startswith(_USES_DIRECTIVE)
            else ()
        ):
            dependency, _, alias = entry.strip().partition(" as ")
            _add_with_dependencies(dependency, queries, ctes)
            if alias:
                ctes[alias] = f"SELECT * FROM {dependency}\n"
        ctes[name] = queries[name]
    return ctes


def load_sql_statements(packages: Sequence[str] = _PACKAGES) -> dict[str, str]:
    """Return all queries in ``packages`` keyed by name, with their dependencies inlined as CTEs."""
    queries = _texts(packages)

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql})"
            for cte_name, sql in _add_with_dependencies(name, queries, {}).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in queries}
