"""DuckDB versions of the queries that plain SQL can express, over views named after the input tables.

These are reference implementations for cross-checking results; no job runs them.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load `<name>.sql`, recursively expanding each `${other}` placeholder into a subquery from `other.sql`."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", template)
