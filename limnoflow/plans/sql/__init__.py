"""DuckDB SQL reference implementations of the named queries.

They follow the definitions literally and expand every slice, pair and line, so they are suitable
for small tables only. The tests compare the Spark jobs' output against them.

A SQL file can select from any other file by name. It can also inline another file with ``{name}``,
in which case the inlined SQL resolves table names in the scope where it is included.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)
_INCLUDE_RE = re.compile(r"\{([a-z_]+)\}")
_TABLE_REFERENCE_RE = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)")


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_standalone_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _load_sql(cte_name)
        for table in _TABLE_REFERENCE_RE.findall(sql):
            if table != cte_name and table not in ctes and has_sql(table):
                add_cte(table)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _load_sql(name: str) -> str:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_RE.sub(lambda match: _load_sql(match[1]), sql)
