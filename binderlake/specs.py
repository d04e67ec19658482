"""Reference SQL queries, in DuckDB's dialect, used to validate the output of the plans.

Each spec is stored next to its plan as ``<plan>.sql`` and reads the input tables by name. It can declare
dependencies on other specs with a line such as ``-- uses: printings, daily_prices``.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_spec(name: str) -> bool:
    """Return whether the named plan has a SQL spec."""
    return name in _load_statements()


def spec_sql(name: str) -> str:
    """Build a single query for a spec, with its transitive dependencies as CTEs."""
    statements = _load_statements()
    deps, pending = {}, [name]
    while pending:
        spec = pending.pop()
        deps[spec] = [
            dep
            for line in _USES_PATTERN.findall(statements[spec])
            for dep in line.split(", ")
        ]
        pending += deps[spec]
    ctes = (
        f"{spec} AS MATERIALIZED (\n{statements[spec]})"
        for spec in TopologicalSorter(deps).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
