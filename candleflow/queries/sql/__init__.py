"""DuckDB reference SQL used to verify query results.

Statements run against views named after the input tables and favour clarity over performance:
full-series windows, minute spines and self-joins. ``{{name}}`` inlines another file as a subquery.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load a SQL statement, recursively inlining the statements it references."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
