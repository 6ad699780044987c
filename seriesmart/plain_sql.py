"""Reference implementations of the jobs in plain, single-node DuckDB SQL.

The queries are stored in ``sql`` directories next to the jobs and read the input tables as views.
They document the expected results, and the tests validate the Spark jobs against them.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether the named reference query exists. ML and approximate results have none."""
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining each ``$other`` reference as a subquery."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    subqueries = {
        identifier: f"(\n{load_plain_sql(identifier)})"
        for identifier in template.get_identifiers()
    }
    return template.substitute(subqueries)
