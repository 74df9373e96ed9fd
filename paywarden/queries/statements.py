"""Independent reference implementations of the queries in plain DuckDB SQL.

Each file in sql/ contains one SELECT and is named after its result. It can reference the input tables and the
result of any other file by name. Appending `_after_feed` to a name evaluates that result against
`merged_transactions` instead of `bank_transactions`.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

_TABLE_NAME_REGEX = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_AFTER_FEED_SUFFIX = "_after_feed"


@cache
def _load_select_statements() -> dict[str, str]:
    paths = (files(__package__) / "sql").iterdir()
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def list_statement_names() -> list[str]:
    """Return the sorted names of all reference SQL statements."""
    return sorted(_load_select_statements())


def statement(name: str) -> str:
    """Build a self-contained SQL statement for the named result, including all its dependencies as CTEs."""
    return f"WITH {_build_ctes(name)}\nSELECT * FROM {name}"


def _build_ctes(name: str) -> str:
    sql_by_name = dict(_load_select_statements())
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        if current.endswith(_AFTER_FEED_SUFFIX):
            base_name, dependencies[current] = current.removesuffix(
                _AFTER_FEED_SUFFIX
            ), ["merged_transactions"]
            override_cte = "bank_transactions AS (FROM merged_transactions)"
            sql_by_name[current] = (
                f"WITH {override_cte},\n{_build_ctes(base_name)}\nSELECT * FROM {base_name}"
            )
        else:
            referenced_tables = set(_TABLE_NAME_REGEX.findall(sql_by_name[current]))
            dependencies[current] = sorted(
                table
                for table in referenced_tables
                if table.removesuffix(_AFTER_FEED_SUFFIX) in sql_by_name
            )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    return ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
