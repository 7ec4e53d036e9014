"""DuckDB reference queries that specify the expected output of the exact jobs.

Each query is stored in the ``sql`` directory of its job's package and reads the raw tables by name. They are
written for clarity rather than scale, and the tests compare the Spark jobs' results against them.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PACKAGE = files("spokeflow")


def load_sql_spec(package: str, name: str) -> str:
    """Load the query in ``<package>/sql/<name>.sql`` and expand its shared SQL placeholders."""
    return expand_shared_sql(
        (_PACKAGE / package / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_shared_sql(sql: str) -> str:
    """Replace each ``{name}`` placeholder with the contents of ``operators/sql/shared/<name>.sql``, in parentheses."""
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"({load_sql_spec('operators', f'shared/{match[1]}')})",
        sql,
    )
