"""Reference implementations of the jobs in DuckDB SQL.

The queries are stored in each package's `sql` directory and read the source tables by name. They
share no code with the Spark jobs, so the test suite uses them as an independent check. A `${name}`
placeholder expands to the named query as a subquery.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a reference query exists. Sampling and model-fitting jobs often have none."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the named query, recursively expanding its subquery placeholders."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    subqueries = {ref: f"(\n{load_sql(ref)})" for ref in template.get_identifiers()}
    return template.safe_substitute(subqueries)
