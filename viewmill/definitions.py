"""Reference SQL definitions for the named queries.

Each definition is stored in the ``sql`` folder next to the query's code. Definitions are written
in straightforward DuckDB SQL, without the optimisations that make the Spark plans scale, so they
serve as both documentation and an independent test oracle. A ``-- uses: a, b`` directive declares
dependencies on other definitions, which are included as CTEs.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("**/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_statements())


def definition(name: str) -> str:
    """Return the named definition as a single SQL statement over the input tables."""
    return prepend_dependencies(_load_statements()[name])


def prepend_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as CTEs."""
    dependencies = dict.fromkeys(_resolve_dependencies(statement))
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})" for name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> list[str]:
    names = [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    return [
        dep
        for name in names
        for dep in [*_resolve_dependencies(_load_statements()[name]), name]
    ]
