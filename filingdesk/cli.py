"""Filing reports for objected invoice items."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from posixpath import normpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from filingdesk import catalog
from filingdesk.changes.merge import MergedItems
from filingdesk.changes.refresh import StoredSummaries
from filingdesk.layout import DEFAULT_LAYOUT, Layout
from filingdesk.operators.cleaning import clean_items
from filingdesk.plans import reports, verification, workbook_reports
from filingdesk.plans.yearly import publish_yearly_reports
from filingdesk.session import build_session
from filingdesk.sinks.workbooks import ROWS_PER_SHEET
from filingdesk.sources.consolidation import CsvSource, TableSource, WorkbookSource
from filingdesk.sources.csv_exports import read_lines
from filingdesk.sources.folders import read_files
from filingdesk.sources.landing import WorkbookLanding
from filingdesk.spec import DEFAULT_SPEC, LEGACY_SPEC, ReportSpec
from filingdesk.storage.editions import Editions, current_folder, new_output_version
from filingdesk.storage.scratch import scratch_folder
from filingdesk.streaming import feeds
from filingdesk.streaming.activity import ChangeActivityStream
from filingdesk.streaming.categories import CategoryCountStream
from filingdesk.streaming.items import EntityWindowStream, InvoiceSummaryStream
from filingdesk.streaming.overdue import OverdueFilingStream
from filingdesk.streaming.sessions import EditSessionStream
from filingdesk.streaming.workbooks import WorkbookIngestStream

SOURCE_KINDS = ("parquet", "table", "legacy", "csv", "workbooks")
STREAMS = {
    "workbooks": (WorkbookIngestStream, feeds.workbook_feed),
    "invoices": (InvoiceSummaryStream, feeds.item_feed),
    "windows": (EntityWindowStream, feeds.item_feed),
    "categories": (CategoryCountStream, feeds.change_feed),
    "activity": (ChangeActivityStream, feeds.change_feed),
    "overdue": (OverdueFilingStream, feeds.change_feed),
    "sessions": (EditSessionStream, feeds.change_feed),
}

# Five categories in each year from 1 to 9999, and among the undated items.
_MAX_AUDIT_ROWS = 50_000


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Wrong settings or inputs end it with a message and status 2."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        if args.command == "current":
            print(current_folder(args.output))
            return 0
        spec = _spec(args) if "statuses" in args else DEFAULT_SPEC
        if vars(args).get("snapshot") and normpath(args.snapshot) == normpath(
            args.output
        ):
            raise ValueError("--snapshot needs a folder other than --output")
        args.run(build_session(args.master), args, spec)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 2
    return 0


def _report(spark: SparkSession, args: Namespace, spec: ReportSpec) -> None:
    """Publish the audited filing report of one export."""
    items, refused = _items(spark, args, spec)
    with _print_new_edition_on_exit(spark, args):
        reports.publish_report(
            items, args.output, spec, args.format, args.rows_per_sheet, refused
        )


def _workbooks(spark: SparkSession, args: Namespace, spec: ReportSpec) -> None:
    """Turn exported workbooks into audited report workbooks."""
    files = read_files(spark, args.input)
    with _print_new_edition_on_exit(spark, args):
        if args.each:
            workbook_reports.publish_report_per_workbook(files, args.output, spec)
        else:
            workbook_reports.publish_workbook_report(
                files, args.output, spec, args.rows_per_sheet
            )


def _yearly(spark: SparkSession, args: Namespace, spec: ReportSpec) -> None:
    """Publish one report per objection year, or redo some years."""
    items, refused = _items(spark, args, spec)
    with _print_new_edition_on_exit(spark, args):
        stored = publish_yearly_reports(items, args.output, args.years, spec, refused)
    if args.snapshot and not stored.isEmpty():
        _write_snapshot(stored, args)


def _consolidate(spark: SparkSession, args: Namespace, spec: ReportSpec) -> None:
    """Publish one report over the exports of several systems."""
    sources = [_build_source(spark, *source, spec) for source in args.source]
    with _print_new_edition_on_exit(spark, args):
        reports.publish_consolidated_report(sources, args.output, spec)


def _verify(spark: SparkSession, args: Namespace, spec: ReportSpec) -> None:
    """Show a published report's audit beside the invoices that its files hold."""
    checked = verification.verify_published(spark, args.output, args.form, spec.layout)
    checked.orderBy("report_year", "category").show(_MAX_AUDIT_ROWS, truncate=False)


def _land(spark: SparkSession, args: Namespace, spec: ReportSpec) -> None:
    """Add the workbooks that are new in a folder to a landing table."""
    landing = WorkbookLanding(spark, args.output, spec)
    print(
        "Landed the new workbooks."
        if landing.run(args.input)
        else "There are no new workbooks."
    )
    _write_snapshot(landing.rows(), args)


def _merge(spark: SparkSession, args: Namespace, spec: ReportSpec) -> None:
    """Merge a batch of changes into a stored copy of the export."""
    merged = MergedItems(spark, args.output, spec)
    merged.start_from(spark.read.parquet(args.export))
    merged.merge(spark.read.parquet(args.input))
    _write_snapshot(merged.read(), args)


def _refresh(spark: SparkSession, args: Namespace, spec: ReportSpec) -> None:
    """Bring stored invoice summaries up to date with a change log."""
    summaries = StoredSummaries(spark, args.output, spec)
    summaries.start_from(spark.read.parquet(args.export))
    summaries.apply_by_month(spark.read.parquet(args.input))
    _write_snapshot(summaries.read(), args)


def _stream(spark: SparkSession, args: Namespace, spec: ReportSpec) -> None:
    """Keep a table current from the files that arrive in a folder."""
    job_type, feed = STREAMS[args.job]
    needs, batching = [], [args.files_per_batch]
    if job_type is WorkbookIngestStream:
        needs = [args.input, args.files_per_batch]
        batching = []
    elif job_type is CategoryCountStream:
        if not args.export:
            raise ValueError("the category totals start from an export: give --export")
        needs = [spark.read.parquet(args.export)]
    job = job_type(spark, args.output, *needs, spec=spec)
    trigger = {"processingTime": args.every} if args.every else {}
    job.start(feed(spark, args.input, *batching), **trigger).awaitTermination()
    _write_snapshot(job.result(), args)


def _query(spark: SparkSession, args: Namespace, spec: ReportSpec) -> None:
    """Run a named query over a data folder, and show or store its result."""
    query = catalog.QUERIES[args.name]
    settings = {
        name: catalog.parse_setting(args.name, name, texts) for name, *texts in args.set
    }
    if not args.output:
        query(spark, args.data, **settings).show()
        return
    with new_output_version(spark, args.output) as edition:
        if catalog.writes_tables(args.name):
            settings["output"] = edition.path("job")
        query(spark, args.data, **settings).write.parquet(edition.path("result"))
    print(edition.folder)


def _compact(spark: SparkSession, args: Namespace, spec: ReportSpec) -> None:
    """Gather the tables that runs have appended to, while their job is not running."""
    with _print_new_edition_on_exit(spark, args):
        Editions(spark, args.output).compact()


def _superseded(spark: SparkSession, args: Namespace, spec: ReportSpec) -> None:
    """Print the folders of an output that nothing reads any more."""
    for folder in Editions(spark, args.output).superseded():
        print(folder)


def _list_queries() -> None:
    for name, query in catalog.QUERIES.items():
        print(f"{name:<30} {inspect.getdoc(query)}")
        for setting in catalog.get_query_settings(name).values():
            defaults = (
                setting.default
                if isinstance(setting.default, tuple)
                else [setting.default]
            )
            print(" " * 32, "--set", setting.name, *defaults)


def _write_snapshot(table: DataFrame, args: Namespace) -> None:
    """Copy a table that spans editions into one plain Parquet folder, if that was asked for."""
    if args.snapshot:
        with new_output_version(table.sparkSession, args.snapshot) as edition:
            table.write.parquet(edition.path("table"))
        print(edition.path("table"))


@contextmanager
def _print_new_edition_on_exit(spark: SparkSession, args: Namespace) -> Iterator[None]:
    """Print the edition that the block publishes. A run without accepted items has none."""
    editions = Editions(spark, args.output)
    before = editions.current()
    yield
    if (after := editions.current()) != before:
        print(after.folder)


def _items(
    spark: SparkSession, args: Namespace, spec: ReportSpec
) -> tuple[DataFrame, DataFrame | None]:
    """The input's cleaned items, and its refused files or lines if its kind can have any."""
    source = _build_source(spark, "input", args.kind, args.input, spec)
    raw, refused = source.read(f"{scratch_folder(spark)}/refused")
    return clean_items(raw, source.spec), (
        refused if args.kind in ("csv", "workbooks") else None
    )


def _build_source(
    spark: SparkSession, origin: str, kind: str, path: str, spec: ReportSpec
) -> TableSource:
    if kind not in SOURCE_KINDS:
        raise ValueError(f"a source is one of {', '.join(SOURCE_KINDS)}, not {kind}")
    if kind == "csv":
        return CsvSource(origin, read_lines(spark, path), spec)
    if kind == "workbooks":
        return WorkbookSource(origin, read_files(spark, path), spec)
    if kind == "legacy":
        rebound = dict(spec.columns.items() - DEFAULT_SPEC.columns.items())
        spec = replace(
            spec, columns={**LEGACY_SPEC.columns, **rebound}, carry=LEGACY_SPEC.carry
        )
    table = spark.table(path) if kind == "table" else spark.read.parquet(path)
    return TableSource(origin, table, spec)


def _spec(args: Namespace) -> ReportSpec:
    layout = Layout(
        tuple(args.first_columns),
        dict(args.header),
        dict(args.sheet_name),
        dict(args.label),
        *args.row_tags,
    )
    return ReportSpec(
        columns={**DEFAULT_SPEC.columns, **dict(args.column)},
        statuses=tuple(args.statuses),
        key=tuple(args.key),
        order=tuple(args.order),
        sheet=args.sheet,
        blank_date=args.blank_date,
        layout=layout,
    )


def _year(text: str) -> int | None:
    return None if text == "undated" else int(text)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="filingdesk", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    output = ArgumentParser(add_help=False)
    output.add_argument(
        "--output", required=True, help="folder that receives the editions"
    )
    rules = ArgumentParser(add_help=False, parents=[output])
    rules.add_argument("--statuses", nargs="+", default=DEFAULT_SPEC.statuses)
    rules.add_argument(
        "--key", nargs="+", default=DEFAULT_SPEC.key, help="invoice key columns"
    )
    rules.add_argument(
        "--order", nargs="+", default=DEFAULT_SPEC.order, help="item order columns"
    )
    rules.add_argument(
        "--sheet", default=DEFAULT_SPEC.sheet, help="sheet to read in workbooks"
    )
    rules.add_argument(
        "--blank-date", default=DEFAULT_SPEC.blank_date, help="mark of no date"
    )
    rules.add_argument(
        "--first-columns", nargs="+", default=(), help="columns to show first"
    )
    tags = (DEFAULT_LAYOUT.summary_row, DEFAULT_LAYOUT.detail_row)
    rules.add_argument(
        "--row-tags", nargs=2, default=tags, metavar=("SUMMARY", "DETAIL")
    )
    for option, pair in {
        "--column": ("ROLE", "NAME"),
        "--header": ("COLUMN", "TEXT"),
        "--sheet-name": ("CATEGORY", "TEXT"),
        "--label": ("CATEGORY", "TEXT"),
    }.items():
        rules.add_argument(option, nargs=2, action="append", default=[], metavar=pair)
    job = ArgumentParser(add_help=False, parents=[rules])
    job.add_argument("--input", required=True, help="file, folder or table to read")
    export = ArgumentParser(add_help=False, parents=[job])
    export.add_argument(
        "--kind", choices=SOURCE_KINDS, default="parquet", help="kind of input"
    )
    growing = ArgumentParser(add_help=False)
    growing.add_argument(
        "--snapshot", help="another folder that gets the whole table as Parquet"
    )
    sheets = ArgumentParser(add_help=False)
    sheets.add_argument("--rows-per-sheet", type=int, default=ROWS_PER_SHEET)

    def add(run: Callable, *parents: ArgumentParser) -> ArgumentParser:
        name = run.__name__.removeprefix("_")
        command = commands.add_parser(name, parents=parents, help=run.__doc__)
        command.set_defaults(run=run)
        return command

    add(_report, export, sheets).add_argument(
        "--format",
        nargs="+",
        choices=reports.FORMATS,
        default=(),
        help="copies beside the Parquet",
    )
    command = add(_workbooks, job, sheets)
    command.add_argument(
        "--each", action="store_true", help="one report per input workbook"
    )
    command = add(_yearly, export, growing)
    command.add_argument("--years", nargs="+", type=_year, help="years or 'undated'")
    add(_verify, rules).add_argument(
        "form", choices=verification.OUTPUT_FORMATS, help="files to read back"
    )
    add(_consolidate, rules).add_argument(
        "--source",
        nargs=3,
        action="append",
        required=True,
        metavar=("ORIGIN", "KIND", "PATH"),
    )
    add(_land, job, growing)
    for run in (_merge, _refresh):
        command = add(run, job, growing)
        command.add_argument(
            "--export", required=True, help="Parquet export to start from"
        )
    command = add(_stream, job, growing)
    command.add_argument("job", choices=STREAMS)
    command.add_argument(
        "--export", help="Parquet export that the category totals start from"
    )
    command.add_argument(
        "--every", help="keep running, with a batch per interval, as '1 minute'"
    )
    command.add_argument("--files-per-batch", type=int)
    command = add(_query)
    command.add_argument("name", choices=catalog.QUERIES, metavar="NAME")
    command.add_argument("--data", required=True, help="folder with the tables")
    command.add_argument("--output", help="folder that receives the editions")
    command.add_argument(
        "--set", nargs="+", action="append", default=[], metavar=("NAME", "VALUE")
    )
    commands.add_parser(
        "current", parents=[output], help="Print an output's current edition."
    )
    add(_compact, output)
    add(_superseded, output)
    commands.add_parser("list", help="List the named queries.")
    return parser
