from pathlib import Path

from filingdesk.catalog import QUERIES
from filingdesk.cli import STREAMS
from filingdesk.plans import steps


def test_readme_lists_every_query_and_stream():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    jobs = [
        name for name, query in QUERIES.items() if query.__module__ != steps.__name__
    ]
    assert [name for name in [*jobs, *STREAMS] if f"| `{name}` |" not in readme] == []


def test_every_query_has_one_line_docstring():
    assert all(len(query.__doc__.splitlines()) == 1 for query in QUERIES.values())
