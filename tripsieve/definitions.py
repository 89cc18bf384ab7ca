"""Reference SQL definitions of the queries, which the tests run on DuckDB.

Each definition is a file in the ``sql`` directory of its query's package. A ``${name}`` placeholder
includes the definition with that name.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql_definition(name: str) -> str:
    """Load ``name.sql`` and recursively expand its includes."""
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise KeyError(f"expected one SQL definition named {name}, found {len(paths)}")
    return expand_definitions(paths[0].read_text(encoding="utf-8"))


def expand_definitions(statement: str) -> str:
    """Replace each ``${name}`` placeholder with the named definition as a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", statement
    )
