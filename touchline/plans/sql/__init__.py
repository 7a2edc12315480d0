"""DuckDB SQL reference implementations of the jobs with exact results, used to cross-check the Spark code.

There is one directory per job module, and ``shared`` holds intermediate queries. Each file is a single
SELECT over the input tables and the results of other files, which it references as tables.
``$name`` inlines one of the ``fragments``, which read from the enclosing query's CTEs.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_FRAGMENT_PATTERN = re.compile(r"\$(\w+)")


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def duckdb_sql(name: str) -> str:
    """Build a self-contained statement for the query ``name``, with its dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        query = pending.pop()
        dependencies[query] = [
            table
            for table in _TABLE_NAME_PATTERN.findall(sql_files()[query])
            if table in sql_files()
        ]
        pending += [table for table in dependencies[query] if table not in dependencies]
    ctes = (
        f"{query} AS MATERIALIZED (\n{_expand_fragments(query)})"
        for query in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _expand_fragments(name: str) -> str:
    return _FRAGMENT_PATTERN.sub(
        lambda match: _expand_fragments(match.group(1)), sql_files()[name]
    )
