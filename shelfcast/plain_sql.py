"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each package keeps them in its ``sql`` directory. They deliberately ignore scalability, which makes
them short enough to read as specifications and independent enough to test the Spark jobs against.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether a SQL statement called ``name`` exists."""
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding each ``${other}`` into a subquery."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_plain_sql(match[1])})", sql)
