"""Reference implementations of the jobs in plain DuckDB SQL, using the default settings.

The queries use brute force wherever the jobs use a grid index or a search, and the tests compare the
results. Each file contains one query, which can reference the input tables and other queries by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


@cache
def _load_queries() -> dict[str, str]:
    sql_paths = (
        path for path in files(__name__).iterdir() if path.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sql_paths
    }


def names() -> list[str]:
    return sorted(_load_queries())


def build_statement(name: str) -> str:
    """Build a self-contained statement with the named query and its transitive dependencies as CTEs."""
    queries = _load_queries()
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            queries.keys()
            & re.findall(r"(?:FROM|JOIN|UNPIVOT)\s+(\w+)", queries[current])
        )
        pending.extend(
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        )
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{queries[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
