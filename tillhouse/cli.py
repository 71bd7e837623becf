"""Run the jobs of a weekly retail sales warehouse. Each command has a --help of its own."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog
from tillhouse.learning.forecast import backtest
from tillhouse.models.runs import Runs
from tillhouse.plans import build, ingest, merge, summary
from tillhouse.plans.corrections import UNAPPLIED_CORRECTIONS, apply_corrections
from tillhouse.quality import raw_values
from tillhouse.reports.dashboard import refresh_dashboard, publish_selection_panels
from tillhouse.reports.filters import Filters
from tillhouse.reports.star import StoredStar
from tillhouse.reports.versions import pair_history, version_counts
from tillhouse.session import get_session
from tillhouse.sources.facts import read_current_versions
from tillhouse.sources.landing import Landing
from tillhouse.sources.raw import RawTables, validate_feed_schemas
from tillhouse.sources.warehouse import Snapshot, Warehouse
from tillhouse.tables import CORRECTIONS, DASHBOARD_REQUESTS, FACT, STORE_DIM


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command. Its result is shown, or written as Parquet if there is an ``--output``."""
    args = _build_parser().parse_args(arguments)
    result = args.run(Warehouse(spark or get_session(), args.warehouse), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=40)


def _adopt(warehouse: Warehouse, args: Namespace) -> None:
    """Start the raw tables from existing Parquet tables, without copying them."""
    ingest.adopt_raw_tables(warehouse, args.folder)


def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Load new CSV files from the landing folder into the raw tables, each file once."""
    print(
        f"{ingest.load_files(warehouse, Landing(warehouse.spark, args.landing))} new uploads"
    )


def _build(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Bring staging, dimensions and the fact up to date, and run the column tests."""
    if args.strict:
        verdict = build.strict_build(
            warehouse, _get_raw_tables(warehouse, args), args.run_ts
        )
        if failed := verdict.filter("failures > 0").collect():
            reasons = ", ".join(f"{row.check_name} ({row.failures})" for row in failed)
            raise SystemExit(f"nothing was published: {reasons}")
        return warehouse.read(build.BUILD_REPORT)
    if args.input:
        return build.build(warehouse, _get_raw_tables(warehouse, args), args.run_ts)
    return build.refresh(warehouse, args.run_ts)


def _follow(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Build from raw tables that another system keeps, reading only the rows loaded since."""
    validate_feed_schemas(warehouse.spark, args.folder)
    raw = RawTables.in_folder(warehouse.spark, args.folder)
    return build.refresh_from(warehouse, raw, args.run_ts)


def _nightly(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load, build, and then refresh the monthly summary and the dashboard's panels."""
    report = build.load_and_refresh(
        warehouse, Landing(warehouse.spark, args.landing), args.run_ts
    )
    summary.refresh_monthly_summary(warehouse)
    refresh_dashboard(warehouse)
    return report


def _preview(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the fact versions that a build would open and close, and change nothing."""
    current = read_current_versions(warehouse.snapshot())
    return merge.preview_merge(current, _get_raw_tables(warehouse, args), args.run_ts)


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Replace the fact by the history that runs at a list of past times would have left."""
    runs = Runs.from_table(warehouse.spark.read.parquet(args.runs))
    merge.backfill_fact(warehouse, _get_raw_tables(warehouse, args), runs)


def _correct(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Publish the sales with a ledger's adjustments, and list the entries that don't apply."""
    ledger = CORRECTIONS.conform(warehouse.spark.read.parquet(args.ledger))
    apply_corrections(warehouse, _get_raw_tables(warehouse, args).sales, ledger)
    return warehouse.read(UNAPPLIED_CORRECTIONS)


def _quarantine(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Copy the raw rows that can't be read to a quarantine per feed, and list them."""
    raw_values.quarantine(warehouse, _get_raw_tables(warehouse, args))
    return raw_values.list_quarantined_rows(warehouse.snapshot())


def _check(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a check on the raw tables."""
    return catalog.CHECKS[args.name](_get_raw_tables(warehouse, args))


def _report(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a report or analysis on the facts that pass the filters."""
    return catalog.REPORTS[args.name](_get_star_schema(warehouse, args))


def _forecast(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Train the sales forecast on the weeks up to a date, and test it on the later ones."""
    return backtest(_get_star_schema(warehouse, args), args.trained_until)


def _counts(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Count the store dimension's rows, and the fact's current and closed versions."""
    snapshot = _require_snapshot(warehouse)
    return version_counts(snapshot.read(STORE_DIM), snapshot.read(FACT))


def _versions(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Report on all versions of the fact, current and closed."""
    return catalog.VERSION_REPORTS[args.name](_require_snapshot(warehouse).read(FACT))


def _history(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the versions of one store and department, by week and start."""
    return pair_history(
        _require_snapshot(warehouse).read(FACT), args.store, args.department, args.limit
    )


def _sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run Spark SQL on the warehouse's tables, all as of the same commit."""
    catalog.create_views(_require_snapshot(warehouse, args.version))
    return warehouse.spark.sql(args.statement)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Keep a table up to date from raw rows that arrive as Parquet files."""
    job = replace(catalog.STREAM_JOBS[args.name], keep_commits=args.keep)
    job.start(warehouse, args.folder, args.interval, args.max_files).awaitTermination()


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Fold the small folders that merges have added into their partitions. No row changes."""
    for table in filter(_require_snapshot(warehouse).has, catalog.TABLES):
        with warehouse.transaction() as tx:
            if partitions := tx.compact(table):
                print(f"{table.name}: {len(partitions)} partitions")


def _selections(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Publish the dashboard's panels for every selection in a table of sidebar requests."""
    _require_snapshot(warehouse)
    requests = DASHBOARD_REQUESTS.conform(warehouse.spark.read.parquet(args.requests))
    return publish_selection_panels(warehouse, requests)


def _superseded(warehouse: Warehouse, args: Namespace) -> None:
    """List the data folders that the latest commits no longer use. Nothing is deleted."""
    for location in warehouse.superseded_folders(args.keep):
        print(location)


def _require_snapshot(warehouse: Warehouse, version: int | None = None) -> Snapshot:
    """A snapshot to report on. A mistyped location must not pass for a chain without sales."""
    snapshot = warehouse.snapshot(version)
    if not snapshot.version:
        raise SystemExit(f"there is no warehouse at {warehouse.location}")
    return snapshot


def _get_raw_tables(warehouse: Warehouse, args: Namespace) -> RawTables:
    if not args.input:
        return RawTables.in_warehouse(warehouse.snapshot())
    validate_feed_schemas(warehouse.spark, args.input)
    return RawTables.in_folder(warehouse.spark, args.input)


def _get_star_schema(warehouse: Warehouse, args: Namespace) -> StoredStar:
    is_holiday = None if args.holiday is None else args.holiday == "true"
    filters = Filters(args.store, args.department, is_holiday, args.size)
    return StoredStar(_require_snapshot(warehouse), filters, args.as_of)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *options: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.removeprefix("_"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        added.set_defaults(run=run)
        added.add_argument("warehouse", help="the warehouse's location")
        for add_to in options:
            add_to(added)
        return added

    command(_adopt, _folder)
    command(_load, _landing)
    command(_build, _input, _run_time, _result).add_argument(
        "--strict",
        action="store_true",
        help="fail, and publish nothing, if the raw tables are bad",
    )
    command(_follow, _folder, _run_time, _result)
    command(_nightly, _landing, _run_time, _result)
    command(_preview, _input, _run_time, _result)
    command(_backfill, _input).add_argument(
        "runs", help="a Parquet table with a run_ts column"
    )
    command(_correct, _input, _result).add_argument(
        "ledger", help="a Parquet table of corrections"
    )
    command(_quarantine, _input, _result)
    command(_check, _make_choice_argument(catalog.CHECKS), _input, _result)
    command(_report, _make_choice_argument(catalog.REPORTS), _filters, _result)
    command(_forecast, _filters, _result).add_argument(
        "trained_until", type=date.fromisoformat
    )
    command(_counts, _result)
    command(_versions, _make_choice_argument(catalog.VERSION_REPORTS), _result)

    history = command(_history, _result)
    history.add_argument("store", type=int)
    history.add_argument("department", type=int)
    history.add_argument(
        "--limit", type=int, default=50, help="versions to list (default: 50)"
    )

    sql = command(_sql, _result)
    sql.add_argument("statement")
    sql.add_argument(
        "--version", type=int, help="the commit to read (default: the latest)"
    )

    jobs = {name: job.apply for name, job in catalog.STREAM_JOBS.items()}
    stream = command(_stream, _make_choice_argument(jobs), _folder)
    stream.add_argument(
        "--interval", help="such as '5 minutes' (default: catch up and stop)"
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files per feed and batch"
    )
    stream.add_argument(
        "--keep", type=int, help="commits that must stay readable (default: all)"
    )

    command(_selections, _result).add_argument(
        "requests", help="a Parquet table of requests"
    )
    command(_compact)
    command(_superseded).add_argument(
        "--keep",
        type=int,
        default=10,
        help="commits that must stay readable (default: 10)",
    )
    return parser


def _make_choice_argument(
    choices: Mapping[str, Callable],
) -> Callable[[ArgumentParser], None]:
    def add_to(parser: ArgumentParser) -> None:
        parser.add_argument(
            "name", choices=choices, metavar="name", help="one of those below"
        )
        lines = (
            f"  {name:20}{run.__doc__.splitlines()[0]}" for name, run in choices.items()
        )
        parser.epilog = "\n".join(lines).replace("``", "")

    return add_to


def _folder(parser: ArgumentParser) -> None:
    parser.add_argument("folder", help="holds each raw table as <table>.parquet")


def _landing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "landing", help="holds CSV files under sales/, features/ and stores/"
    )


def _input(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", help="a folder of raw tables (default: the warehouse's own)"
    )


def _run_time(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-ts",
        type=_moment,
        default=datetime.now(UTC),
        help="stamps the run (default: now)",
    )


def _filters(parser: ArgumentParser) -> None:
    parser.add_argument("--store", type=int)
    parser.add_argument("--department", type=int)
    parser.add_argument("--holiday", choices=("true", "false"))
    parser.add_argument("--size", type=int, help="store size in square feet")
    parser.add_argument(
        "--as-of", type=_moment, help="use the versions that were current then"
    )


def _result(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="write the whole result to this new folder")
    parser.add_argument(
        "--show", type=int, default=50, help="rows to show otherwise (default: 50)"
    )


def _moment(text: str) -> datetime:
    """An ISO 8601 time; without an offset it is in UTC."""
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)
