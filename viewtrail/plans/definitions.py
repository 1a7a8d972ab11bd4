"""Reference query definitions in DuckDB SQL, independent of the Spark implementation.

Definitions reference tables by name and assume the time zone is UTC.
`FROM @name` inlines the definition in `sql/name.sql` as a subquery.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"(?<=\s)@([\w/]+)")


def has_sql_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load the SQL for `name` as a self-contained statement, expanding includes recursively."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda include: f"(\n{load_sql_definition(include[1])})", sql
    )
