"""Command line: ingest a portal, load or watch a landing folder, query a store, or run a ready-made job."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from rollbook import jobs
from rollbook.operators.accounting import summarize
from rollbook.plans.ingest import IngestOptions, ingest
from rollbook.plans.load import ReadOptions, load_landed
from rollbook.schema import DATASET, DEFAULT_ALIASES
from rollbook.session import build_session
from rollbook.sources.archives import BLOCK_BYTES, DEFAULT_ENCODING
from rollbook.sources.downloads import FetchPolicy
from rollbook.sources.store import CatalogStore, ParquetStore, open_store
from rollbook.sources.tables import read_aliases, read_pages
from rollbook.streaming.ingest import BATCH_BYTES, IncrementalIngest


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``rollbook.jobs`` modules that take ``data_dir``, keyed by name."""
    modules = (
        import_module(f"{jobs.__name__}.{m.name}")
        for m in pkgutil.iter_modules(jobs.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _open_store_from_args(
    spark: SparkSession, args: argparse.Namespace
) -> ParquetStore:
    return open_store(spark, args.sink, args.store_dir, args.database, args.dataset)


def _build_read_options(spark: SparkSession, args: argparse.Namespace) -> ReadOptions:
    aliases = (
        read_aliases(spark, args.aliases_dir) if args.aliases_dir else DEFAULT_ALIASES
    )
    return ReadOptions(
        dataset=args.dataset,
        aliases=aliases,
        encoding=args.encoding,
        block_bytes=args.block_bytes,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    options = IngestOptions(
        landing_dir=args.landing_dir,
        store_dir=args.store_dir,
        report_dir=args.report_dir,
        sink=args.sink,
        database=args.database,
        federations=args.federations,
        max_files=args.max_files,
        strict_names=args.strict_names,
        run_dir=args.run_dir,
        fetch=FetchPolicy(
            first_wait_seconds=args.retry_wait, connections=args.connections
        ),
        read=_build_read_options(spark, args),
    )
    listing = (
        spark.read.parquet(args.links)
        if args.links
        else read_pages(spark, args.pages, args.page_url)
    )
    summarize(ingest(listing, options).outcomes()).show()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _open_store_from_args(spark, args)
    now = datetime.now(UTC).isoformat()
    outcomes = load_landed(
        args.landing_dir,
        store,
        args.quarantine_dir,
        now,
        _build_read_options(spark, args),
    )
    summarize(outcomes).show()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _open_store_from_args(spark, args)
    options = _build_read_options(spark, args)
    IncrementalIngest(
        store, args.state_dir, options, batch_bytes=args.batch_bytes
    ).catch_up(args.landing_dir)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    store = CatalogStore(spark, args.store_dir, dataset=args.dataset)
    if not args.sql:
        print(*store.table_names(), sep="\n")
    elif args.output_dir:
        store.sql(args.sql).write.parquet(args.output_dir)
    else:
        store.sql(args.sql).show(truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = job(
        spark,
        args.data_dir,
        **({"output_dir": args.output_dir} if accepts_output_dir else {}),
    )
    if args.output_dir:
        result.write.parquet(f"{args.output_dir}/result")
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--landing-dir", required=True, help="shared folder of downloaded archives"
    )
    common_parser.add_argument(
        "--store-dir", required=True, help="folder of the snapshot store"
    )
    common_parser.add_argument(
        "--sink", default="table", help="'table' (the default) or 'parquet'"
    )
    common_parser.add_argument(
        "--database", default="rollbook", help="database of the table sink"
    )
    common_parser.add_argument(
        "--dataset", default=DATASET, help="the registry's name in URLs and tables"
    )
    common_parser.add_argument(
        "--encoding", default=DEFAULT_ENCODING, help="encoding of the CSV files"
    )
    common_parser.add_argument(
        "--block-bytes",
        type=int,
        default=BLOCK_BYTES,
        help="CSV bytes that a task decodes at a time",
    )
    common_parser.add_argument(
        "--aliases-dir", help="folder of a column_aliases table to map headers with"
    )

    parser = argparse.ArgumentParser(prog="rollbook", description=__doc__)
    parser.add_argument("--log-level", default="INFO", type=str.upper)
    commands = parser.add_subparsers(required=True, metavar="command")

    command = commands.add_parser(
        "ingest", parents=[common_parser], help="download and load a catalog"
    )
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--pages", help="Parquet table of page_id, url and html")
    source_group.add_argument(
        "--links",
        help="Parquet table of url and, to override the archive's own, snapshot_period",
    )
    command.add_argument(
        "--page-url", help="read --pages as HTML files saved from this address"
    )
    command.add_argument(
        "--report-dir", required=True, help="folder of the JSON run reports"
    )
    command.add_argument("--federations", help="only these, as in 09,15,31-33")
    command.add_argument(
        "--max-files", type=int, help="only the first links, after that filter"
    )
    command.add_argument(
        "--strict-names", action="store_true", help="require eight-digit dates"
    )
    command.add_argument("--run-dir", help="folder that lets this run be resumed")
    command.add_argument("--connections", type=int, help="most downloads at a time")
    command.add_argument(
        "--retry-wait",
        type=float,
        default=FetchPolicy.first_wait_seconds,
        help="first wait, seconds",
    )
    command.set_defaults(action=_ingest)

    command = commands.add_parser(
        "load", parents=[common_parser], help="load all landed archives"
    )
    command.add_argument(
        "--quarantine-dir", required=True, help="table of the faulty files"
    )
    command.set_defaults(action=_load)

    command = commands.add_parser(
        "watch", parents=[common_parser], help="load newly landed archives"
    )
    command.add_argument(
        "--state-dir", required=True, help="folder that remembers what is loaded"
    )
    command.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="archive bytes to commit at a time",
    )
    command.set_defaults(action=_watch)

    command = commands.add_parser(
        "query", help="reopen a store, and list its tables or query them by name"
    )
    command.add_argument(
        "sql",
        nargs="?",
        help="a query over the tables' names; without it, they are listed",
    )
    command.add_argument(
        "--store-dir", required=True, help="folder of the snapshot store"
    )
    command.add_argument(
        "--dataset", default=DATASET, help="the registry's name in its tables"
    )
    command.add_argument(
        "--output-dir", help="new folder for the result; without it, rows are shown"
    )
    command.set_defaults(action=_query)

    command = commands.add_parser(
        "run", help="run a ready-made job on a folder of tables"
    )
    command.add_argument(
        "job", choices=sorted(discover_jobs()), metavar="job", help="%(choices)s"
    )
    command.add_argument("--data-dir", required=True, help="folder of the input tables")
    command.add_argument(
        "--output-dir", help="new folder for the result; without it, rows are shown"
    )
    command.set_defaults(action=_run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Per-file failures are reported but do not fail the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollbook").setLevel(args.log_level)
    args.action(SparkSession.getActiveSession() or build_session(), args)
