"""Reference SQL for the expected result of each query, written for DuckDB.

Each spec lives in a ``sql`` directory next to the code it describes. The specs aren't written to
scale and share no code with the Spark jobs, which makes them an independent check of the results.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_RELATION_RE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> list[str]:
    return list(_SQL_FILES)


def load_spec(name: str) -> str:
    """Return the SQL of the named spec, ready to run against views of the input tables."""
    return inline_dependencies(_SQL_FILES[name].read_text())


def inline_dependencies(statement: str) -> str:
    """Prepend the specs that a statement depends on as common table expressions."""
    dependencies: dict[str, list[str]] = {}
    pending = _find_dependencies(statement)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _find_dependencies(_SQL_FILES[name].read_text())
            pending += dependencies[name]
    if not dependencies:
        return statement
    order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(f"{name} AS (\n{_SQL_FILES[name].read_text()})" for name in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _find_dependencies(statement: str) -> list[str]:
    return sorted(set(_RELATION_RE.findall(statement)) & _SQL_FILES.keys())
