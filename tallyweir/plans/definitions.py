"""Load the reference SQL statements that define the exact results of the queries."""

from __future__ import annotations

from pathlib import Path
from string import Template

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load the named SQL statement, which expects a UTC DuckDB session with a view per table."""
    return expand_sql_references(SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_references(statement: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a parenthesized subquery."""
    template = Template(statement)
    subqueries = {
        name: f"({load_sql_definition(name)})" for name in template.get_identifiers()
    }
    return template.substitute(subqueries)
