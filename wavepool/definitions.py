"""Reference implementations of each job in DuckDB SQL.

The queries favour clarity over scalability, and the tests compare job output against them. A file
can declare dependencies on other files with a ``-- uses: first, second`` line.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Return a self-contained query for each ``.sql`` file in the package and ``extra_dirs``, keyed by file stem."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    queries = {
        path.stem: path.read_text(encoding="utf-8")
        for directory in search_dirs
        for path in sorted(directory.rglob("*.sql"))
    }
    return {name: _inline_dependencies(name, queries) for name in queries}


def _inline_dependencies(name: str, queries: dict[str, str]) -> str:
    dependencies, pending = {}, [name]
    while pending:
        query_name = pending.pop()
        dependencies[query_name] = [
            dep
            for line in _USES_DIRECTIVE.findall(queries[query_name])
            for dep in line.split(", ")
        ]
        pending += [dep for dep in dependencies[query_name] if dep not in dependencies]
    ctes = (
        f"{query_name} AS (\n{queries[query_name]})"
        for query_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
