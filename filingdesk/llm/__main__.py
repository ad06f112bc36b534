"""Run a corpus query on a data directory and publish the result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from filingdesk.llm import queries
from filingdesk.session import build_session
from filingdesk.storage.editions import new_output_version

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its ``result`` and any ``files`` to a new output version."""
    parser = ArgumentParser(prog="python -m filingdesk.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    subparsers = parser.add_subparsers(dest="name", required=True)
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.add_argument("--data", required=True, help="folder with the tables")
        subparser.add_argument(
            "--output", required=True, help="folder that receives the editions"
        )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    query = QUERIES[args.name]
    with new_output_version(spark, args.output) as version:
        files = (
            [version.path("files")]
            if "output" in inspect.signature(query).parameters
            else []
        )
        query(spark, args.data, *files).write.parquet(version.path("result"))
    print(version.folder)


if __name__ == "__main__":
    main()
