"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition lives in the ``sql`` folder next to its query and is written for clarity rather than
scale. The tests compare the Spark jobs' results against them.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"


def load_definition(name: str) -> str:
    """Return the query in ``<name>.sql`` with its ``-- uses:`` dependencies prepended as CTEs."""
    definitions: dict[str, str] = {}
    _collect_definitions(name, definitions)
    ctes = ",\n".join(
        f'"{cte_name}" AS (\n{sql})' for cte_name, sql in definitions.items()
    )
    return f'WITH {ctes}\nSELECT * FROM "{name}"'


def _collect_definitions(name: str, definitions: dict[str, str]) -> None:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).split(","):
                _collect_definitions(dependency.strip(), definitions)
    definitions.setdefault(name, sql)
