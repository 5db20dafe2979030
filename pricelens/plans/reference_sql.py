"""DuckDB SQL reference implementations for verifying job results independently.

Each `<name>.sql` file next to the jobs contains one query. It can reference other queries as tables
by declaring them as dependencies on its `-- uses:` line.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path


def _parse_dependencies(sql: str) -> list[str]:
    return [
        name
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE)
        for name in line.split(", ")
    ]


def _build_standalone_query(name: str, queries: dict[str, str]) -> str:
    dependencies, stack = {}, [name]
    while stack:
        current = stack.pop()
        dependencies[current] = _parse_dependencies(queries[current])
        stack.extend(dependencies[current])
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{queries[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def load_reference_sql() -> dict[str, str]:
    """Return the reference queries by name, each as a standalone statement that reads only the input tables."""
    queries = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/*.sql"))
    }
    return {name: _build_standalone_query(name, queries) for name in queries}
