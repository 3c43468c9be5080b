"""Reference SQL for the named queries, in DuckDB's dialect.

Each statement is in the ``sql`` directory next to its query and uses naive all-pairs joins, so that the
tests can compare the scalable plans against a readable reference. A statement may select from another
by name. It may also inline one as ``{name}`` to run it with its own ``settings`` or
source tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SCOPE_STATEMENTS = ("settings", "site_zones")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the statements that ``name`` selects from, directly or transitively, in topological order."""
    dependencies: list[str] = []
    for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_statements()[name]):
        if table in _load_statements() and table not in _SCOPE_STATEMENTS:
            dependencies += [*_resolve_dependencies(table), table]
    return list(dict.fromkeys(dependencies))


def _render_statement(name: str) -> str:
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: _render_with_dependencies(match[1]),
        _load_statements()[name],
    )


def _build_cte_query(cte_names: list[str], query: str) -> str:
    if not cte_names:
        return query
    definitions = ",\n".join(
        f"{name} AS (\n{_render_statement(name)})" for name in cte_names
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"


def _render_with_dependencies(name: str) -> str:
    return _build_cte_query(_resolve_dependencies(name), _render_statement(name))


def has_sql(name: str) -> bool:
    return name in _load_statements()


def sql_for(name: str) -> str:
    """Return the reference SQL for ``name`` as one self-contained statement over the source tables."""
    return _build_cte_query(list(_SCOPE_STATEMENTS), _render_with_dependencies(name))
