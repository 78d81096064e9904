"""Reference DuckDB queries for validating job output on small datasets.

A ``.sql`` file next to a job's code can declare dependencies on others in a ``-- uses:`` line.
Each becomes a common table expression (CTE), optionally aliased with ``name as alias``. The
first definition of a name takes precedence, which is how a query selects the three-way split.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.parent.rglob("*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definition_names() -> list[str]:
    """Return the names accepted by ``load_sql_definition``."""
    return sorted(_SQL_FILES)


def load_sql_definition(name: str) -> str:
    """Build a self-contained query over views named after the input tables."""
    ctes: dict[str, str] = {}

    def load_with_dependencies(file_stem: str) -> str:
        sql = _SQL_FILES[file_stem].read_text(encoding="utf-8")
        for dependency in (
            part for line in _USES_PATTERN.findall(sql) for part in line.split(", ")
        ):
            source, _, alias = dependency.partition(" as ")
            if (alias or source) not in ctes:
                ctes[alias or source] = load_with_dependencies(source)
        return sql

    ctes["result"] = load_with_dependencies(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM result"
