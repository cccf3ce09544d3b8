"""The command line. Secrets come from the environment, so that they stay out of process lists."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rxledger.functions.dates import utc_now
from rxledger.plans import backfill, daily, publish, sync
from rxledger.plans.migrate import bucket_by_key, migrate
from rxledger.plans.retention import find_reclaimable_folders
from rxledger.queries.catalog import QUERIES, parameter_types, parse_parameters
from rxledger.session import build_session
from rxledger.sources.database import Database
from rxledger.sources.feed import DEFAULT_MAX_RECORDS, HttpFeed, PageFiles, RecordedFeed
from rxledger.sources.files import FileSystem
from rxledger.sources.journal import FetchJournal
from rxledger.sources.parquet import read_table, table_path
from rxledger.sources.sql import run_sql
from rxledger.sources.store import TableStore
from rxledger.streaming.batches import run_streams
from rxledger.streaming.ledger import maintain_daily_runs
from rxledger.streaming.release import WATCHERS, watch_raw_log
from rxledger.tables import LEDGER_TABLES, LEGACY_KPIS, RAW

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def init(spark: SparkSession, args: Namespace) -> None:
    """Create the store's tables, adopting exported ones and old KPI history where they exist."""
    store = TableStore(spark, args.store)
    legacy = None
    if args.adopt:
        files = FileSystem(spark, args.adopt)
        for table in LEDGER_TABLES:
            if files.exists(path := table_path(args.adopt, table)):
                store.create(table, adopt=path)
        if files.exists(table_path(args.adopt, LEGACY_KPIS)):
            legacy = read_table(spark, args.adopt, LEGACY_KPIS)
    migrate(store, legacy)
    if args.buckets:
        bucket_by_key(store, args.buckets)


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Do the daily run. A live feed's key is read from FEED_API_KEY."""
    store = TableStore(spark, args.store)
    now = utc_now()
    as_of = args.as_of or now.date()
    if args.url:
        feed = HttpFeed(
            args.url, os.environ.get("FEED_API_KEY"), connections=args.connections
        )
    elif args.pages:
        feed = PageFiles(args.pages)
    else:
        feed = RecordedFeed(args.responses)
    daily.run_daily(
        store,
        feed,
        as_of,
        datetime.combine(as_of, now.time()),
        max_records=args.max_records or None,
        scope=args.scope,
        stop_after=args.stop_after,
        resume=args.resume,
        **_get_history_options(args),
    )
    return daily.summarize_runs(store, [as_of])


def catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process the runs that wait in the raw log."""
    store = TableStore(spark, args.store)
    days = backfill.backfill(store, utc_now(), args.since, **_get_history_options(args))
    return daily.summarize_runs(store, days)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Process pages as they land in the raw log. This takes the place of run and catch-up."""
    store = TableStore(spark, args.store)
    job = maintain_daily_runs(
        store.stream(RAW),
        store,
        args.checkpoint,
        since=args.since,
        expire_after=args.expire_after,
        **_get_history_options(args),
    )
    run_streams([job], args.every)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Feed the records of whole fetches to the named streaming jobs."""
    store = TableStore(spark, args.store)
    run_streams(
        watch_raw_log(store, args.checkpoint, args.jobs, args.since), args.every
    )


def fetches(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the attempts of all fetches, newest first. Only a whole fetch's pages are loaded."""
    attempts = FetchJournal(TableStore(spark, args.store)).attempts()
    return attempts.orderBy("fetch_id", "attempt_no", ascending=False)


def trace(spark: SparkSession, args: Namespace) -> DataFrame:
    """Trace one day's logged changes back to their raw pages and records."""
    traced = backfill.trace_logged_changes(TableStore(spark, args.store), args.day)
    return traced.filter(traced["shortage_key"].isin(args.key)) if args.key else traced


def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the dashboard's panels."""
    store = TableStore(spark, args.store)
    target = TableStore(spark, args.target or args.store)
    return publish.compute_control_totals(publish.publish_dashboard(store, target))


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL over the store's tables."""
    return run_sql(TableStore(spark, args.store), args.text, _parse_parameters(args))


def import_db(spark: SparkSession, args: Namespace) -> None:
    """Fill the store from a database, logging in with DATABASE_USER and DATABASE_PASSWORD."""
    print(
        sync.import_ledger(_create_database(spark, args), TableStore(spark, args.store))
    )


def export_db(spark: SparkSession, args: Namespace) -> None:
    """Create and fill the tables in an empty database, logging in as import-db does."""
    sync.export_ledger(TableStore(spark, args.store), _create_database(spark, args))


def publish_db(spark: SparkSession, args: Namespace) -> None:
    """Send some days' runs to a database, logging in with DATABASE_USER and DATABASE_PASSWORD."""
    print(
        sync.publish_runs(
            TableStore(spark, args.store), _create_database(spark, args), args.days
        )
    )


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that no table needs any more. Run it while nothing writes to the store."""
    store = TableStore(spark, args.store)
    for table in LEDGER_TABLES if args.compact else ():
        store.compact(table)
    total = 0
    for row in find_reclaimable_folders(store).orderBy("folder").collect():
        if row.foreign_files:
            logger.warning("not listed, as it holds files of others: %s", row.folder)
        else:
            print(row.folder)
            total += row.data_bytes
    logger.info("removing the listed folders would free %d bytes", total)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on the store, as of today, or on a folder of exported tables."""
    arguments = parse_parameters(args.name, _parse_parameters(args))
    if args.store and "as_of" in parameter_types(args.name):
        arguments.setdefault("as_of", utc_now().date())
    return QUERIES[args.name](spark, args.store or args.data, **arguments)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rxledger", description="Keep a ledger of drug shortages."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, on_store: bool = True) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command, output=None)
        if on_store:
            sub.add_argument("--store", required=True, help="folder of the table store")
        return sub

    def add_question_options(sub: ArgumentParser) -> None:
        sub.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
        add_output_options(sub)

    def add_output_options(sub: ArgumentParser) -> None:
        sub.add_argument("--output", help="new folder to write the whole result to")
        sub.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )

    def add_history_options(sub: ArgumentParser) -> None:
        sub.add_argument("--baseline", choices=daily.BASELINES, default="yesterday")
        sub.add_argument(
            "--no-new-fallback", action="store_true", help="report 0 on a quiet day"
        )

    def add_stream_options(sub: ArgumentParser) -> None:
        sub.add_argument(
            "--checkpoint", required=True, help="folder for the stream's progress"
        )
        sub.add_argument(
            "--every", help="such as '10 minutes'; by default, stop when caught up"
        )

    sub = add(init)
    sub.add_argument("--adopt", help="folder of exported tables to start from")
    sub.add_argument(
        "--buckets", type=int, help="bucket the clean table and snapshots by key"
    )

    sub = add(run)
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--url", help="address of the live feed")
    source.add_argument(
        "--pages", help="folder of downloaded pages, named <offset>.json"
    )
    source.add_argument("--responses", help="Parquet file of recorded responses")
    sub.add_argument(
        "--as-of", type=date.fromisoformat, help="by default today, in UTC"
    )
    sub.add_argument(
        "--max-records", type=int, default=DEFAULT_MAX_RECORDS, help="0 for all"
    )
    sub.add_argument(
        "--connections", type=int, default=1, help="tasks that read the live feed"
    )
    sub.add_argument("--scope", choices=daily.SCOPES, default="run")
    add_history_options(sub)
    sub.add_argument("--stop-after", choices=daily.STAGES, default=daily.STAGES[-1])
    sub.add_argument("--resume", action="store_true", help="continue the newest fetch")

    add_output_options(add(fetches))

    sub = add(trace)
    sub.add_argument("day", type=date.fromisoformat)
    sub.add_argument(
        "--key", action="append", help="only this shortage; may be repeated"
    )
    add_output_options(sub)

    sub = add(catch_up)
    sub.add_argument(
        "--since", type=date.fromisoformat, required=True, help="first waiting day"
    )
    add_history_options(sub)

    sub = add(follow)
    sub.add_argument(
        "--since", type=date.fromisoformat, required=True, help="first waiting day"
    )
    sub.add_argument(
        "--expire-after",
        type=_hours,
        metavar="HOURS",
        help="free this job's superseded writes after so long; no read may take longer",
    )
    add_history_options(sub)
    add_stream_options(sub)

    sub = add(watch)
    sub.add_argument("jobs", nargs="+", choices=WATCHERS)
    sub.add_argument(
        "--since", type=date.fromisoformat, default=date.min, help="first day"
    )
    add_stream_options(sub)

    add(dashboard).add_argument(
        "--target", help="store for the panels; by default the same"
    )

    sub = add(sql)
    sub.add_argument("text")
    add_question_options(sub)

    add(unused).add_argument(
        "--compact", action="store_true", help="fold small upserts in first"
    )

    add(import_db).add_argument("--jdbc-url", required=True)
    add(export_db).add_argument("--jdbc-url", required=True)

    sub = add(publish_db)
    sub.add_argument("--jdbc-url", required=True)
    sub.add_argument("days", nargs="+", type=date.fromisoformat)

    sub = add(query, on_store=False)
    sub.formatter_class = RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}({', '.join(parameter_types(name))})\n    {function.__doc__}"
        for name, function in QUERIES.items()
    )
    sub.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of those listed below"
    )
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--store", help="folder of the table store, which is only read")
    source.add_argument("--data", help="folder of exported tables")
    add_question_options(sub)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rxledger").setLevel(logging.INFO)
    result = args.command(build_session(), args)
    if args.output:
        result.write.save(args.output, format=args.format, header=True)
    elif result is not None:
        result.show(truncate=60)


def _get_history_options(args: Namespace) -> dict[str, object]:
    return {"baseline": args.baseline, "new_fallback": not args.no_new_fallback}


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _parse_parameters(args: Namespace) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in args.param)


def _create_database(spark: SparkSession, args: Namespace) -> Database:
    variables = {"user": "DATABASE_USER", "password": "DATABASE_PASSWORD"}
    login = {
        name: os.environ[var] for name, var in variables.items() if var in os.environ
    }
    return Database(spark, args.jdbc_url, login)
