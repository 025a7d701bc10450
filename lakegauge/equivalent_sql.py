"""Reference SQL implementations of the built-in queries.

Each SQL file is named after its query and stored in the ``sql`` directory next to the query's module. It targets DuckDB
over the same tables and favours simplicity over scalability, so that it serves as an independent test of the Spark code.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"^ *-- include (\S+)$", re.MULTILINE)


def load_equivalent_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _resolve_includes(sql_path) if sql_path.exists() else None


def _resolve_includes(sql_path: Path) -> str:
    """Read a SQL file, recursively expanding ``-- include`` directives relative to the package root."""
    package_dir = Path(__file__).parent
    return _INCLUDE_PATTERN.sub(
        lambda match: _resolve_includes(package_dir / match[1]),
        sql_path.read_text(encoding="utf-8"),
    )
