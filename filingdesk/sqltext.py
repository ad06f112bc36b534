"""Load the reference SQL for the library's queries, written in DuckDB's dialect.

Each statement is a ``.sql`` file next to the code it describes, and the tests compare their
results. A file can include another as a subquery with a ``${name}`` placeholder.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SUBQUERY_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def statement(name: str) -> str:
    """Load the library's ``name.sql`` file and expand its subqueries."""
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise LookupError(f"no SQL statement is named {name}")
    return expand_subqueries(path.read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the named statement as a subquery."""
    return _SUBQUERY_PATTERN.sub(lambda match: f"(\n{statement(match[1])})", sql)
