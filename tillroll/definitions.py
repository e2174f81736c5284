"""Reference SQL definitions of the queries.

Each package has a `sql/` directory with one DuckDB statement per query. The statements favour
clarity over speed, and the tests validate the Spark jobs against them. A `${name}` placeholder
inlines another statement as a subquery; names with a leading underscore are used only that way.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_sql_queries() -> list[str]:
    """Return the sorted names of the public queries that have a SQL definition."""
    return sorted(name for name in _SQL_FILES if not name.startswith("_"))


def load_sql_definition(name: str) -> str:
    """Return a query's SQL with placeholders expanded, over views named after the raw tables."""
    statement = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", statement
    )
