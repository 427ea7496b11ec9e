"""Reference queries for the jobs, written in DuckDB SQL over views named after the input tables.

Each file is named after its job, and the tests compare their results. The files in `shared` are
common table expressions (CTEs) that any statement may reference by name.
"""

import re
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Load each reference query with its shared CTEs, keyed by job name."""
    return {
        name: prepend_shared_ctes(sql)
        for name, sql in _read_sql_files(_SQL_DIR).items()
    }


def prepend_shared_ctes(sql: str) -> str:
    """Prepend a WITH clause defining the shared CTEs that `sql` depends on, if any."""
    shared_ctes = _read_sql_files(_SQL_DIR / "shared")
    definitions = [
        f"{name} AS (\n{shared_ctes[name]})"
        for name in dict.fromkeys(_resolve_cte_dependencies(sql, shared_ctes))
    ]
    return (
        "WITH " + ",\n".join(definitions) + f"\nFROM (\n{sql})" if definitions else sql
    )


@cache
def _read_sql_files(folder: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.glob("*.sql"))
    }


def _resolve_cte_dependencies(sql: str, shared_ctes: dict[str, str]) -> list[str]:
    """List the shared CTEs that `sql` transitively references, in dependency order."""
    referenced = [
        name for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql) if name in shared_ctes
    ]
    return [
        cte
        for name in referenced
        for cte in (*_resolve_cte_dependencies(shared_ctes[name], shared_ctes), name)
    ]
