"""Reference DuckDB queries that define each job's expected output, not optimized for scale.

The queries live in the `sql` directory next to each job's code and read input tables by name.
`{{name}}` expands to another query. The tests compare job output against these queries.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_sql_names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_SQL_FILES)


def load_sql(name: str) -> str:
    """Load a query by name, recursively inlining its dependencies as subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
