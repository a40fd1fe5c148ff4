"""Reference SQL definitions of the plans' results, in the DuckDB dialect.

They favour clarity over scalability, and the tests validate the Spark code against them. A
definition can select from the input tables and, through these directives, from other definitions:

- ``-- uses: a, b`` exposes ``a`` and ``b`` as CTEs.
- ``-- over e: a`` exposes ``their_a``: ``a`` evaluated with ``e`` in place of ``geo_events``.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_OVER_PATTERN = re.compile(r"^-- over (\w+): (.+)$", re.MULTILINE)
_HAVERSINE_CALL_PATTERN = re.compile(
    r"haversine_km\(([\w.]+), ([\w.]+), ([\w.]+), ([\w.]+)\)"
)
_HAVERSINE_SQL = (
    r"(2 * 6371 * asin(least(1, sqrt(pow(sin(radians(\3 - \1) / 2), 2)"
    r" + cos(radians(\1)) * cos(radians(\3)) * pow(sin(radians(\4 - \2) / 2), 2)))))"
)


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def _build_statement(ctes: dict[str, str], body: str) -> str:
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM ({body})\n"


def _resolve_ctes(name: str) -> dict[str, str]:
    """Return the CTEs for a definition and its transitive dependencies, in dependency order."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for dependencies in _USES_PATTERN.findall(sql):
        for dependency in dependencies.split(", "):
            ctes |= _resolve_ctes(dependency)
    for events_source, dependencies in _OVER_PATTERN.findall(sql):
        ctes |= _resolve_ctes(events_source)
        source_override = {"geo_events": f"FROM {events_source}"}
        scoped_ctes = {
            f"their_{dependency}": _build_statement(
                source_override | _resolve_ctes(dependency), f"FROM {dependency}"
            )
            for dependency in dependencies.split(", ")
        }
        sql = _build_statement(scoped_ctes, sql)
    return ctes | {name: sql}


def render_definition(name: str) -> str:
    """Render a definition as a self-contained SQL statement over the input tables."""
    return _HAVERSINE_CALL_PATTERN.sub(
        _HAVERSINE_SQL, _build_statement(_resolve_ctes(name), f"FROM {name}")
    )
