"""The named queries over a data folder.

Each takes a session and that folder. A query that writes also takes an ``output`` folder, and any
further parameters are its settings, all of which have defaults.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, get_args

from pyspark.sql import DataFrame

from filingdesk.analytics import queries as analytics
from filingdesk.changes import queries as changes
from filingdesk.estimates import queries as estimates
from filingdesk.models import queries as models
from filingdesk.plans import queries as plans
from filingdesk.plans import steps
from filingdesk.quality import queries as quality

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, changes, quality, analytics, estimates, models, steps)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def writes_tables(query: str) -> bool:
    """Whether a query writes tables of its own, beside returning its result."""
    return "output" in inspect.signature(QUERIES[query]).parameters


def get_query_settings(query: str) -> dict[str, inspect.Parameter]:
    """A query's settings by name, with their types and defaults."""
    parameters = list(
        inspect.signature(QUERIES[query], eval_str=True).parameters.values()
    )
    return {
        setting.name: setting for setting in parameters[2:] if setting.name != "output"
    }


def parse_setting(query: str, name: str, texts: Sequence[str]) -> Any:
    """The value of a setting from its text, or from several texts if it is a collection."""
    known = get_query_settings(query)
    if name not in known:
        raise ValueError(
            f"{query} has no setting {name}; it has: {', '.join(known) or 'none'}"
        )
    members = get_args(known[name].annotation)
    kind = members[0] if members else known[name].annotation
    values = tuple(map(date.fromisoformat if kind is date else kind, texts))
    if members:
        return values
    if len(values) != 1:
        raise ValueError(f"the setting {name} takes one value")
    return values[0]
