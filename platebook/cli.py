"""Command-line interface: load, merge, check, repair, report, export, import and stream."""

import logging
from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from platebook.analytics.views import run_view
from platebook.errors import PlatebookError, QualityGateError
from platebook.plans.export import export_star, import_star
from platebook.plans.load import LoadOptions, run_load
from platebook.plans.merge import merge_years
from platebook.plans.repair import QUARANTINE_TABLE, repair_fact
from platebook.plans.report_refresh import refresh_datasets
from platebook.quality.kpi_check import reconcile_kpis
from platebook.quality.warehouse_checks import find_orphaned_keys, primary_key_report
from platebook.runtime.scratch import materialise
from platebook.runtime.session import build_session
from platebook.schema import EDITION_SCHEMA, FEED_SCHEMA
from platebook.settings import DEFAULT_YEARS, FOCUS_MAKER, FOCUS_MODEL, Grain, YearRange
from platebook.sources.catalog import create_views
from platebook.sources.database import get_configured_database
from platebook.sources.landing import LandingFolder
from platebook.sources.releases import ReleaseStore
from platebook.sources.staging import StagingArea
from platebook.sources.warehouse import Warehouse
from platebook.streaming.batches import read_inbox_stream
from platebook.streaming.editions import start_edition_volumes_stream
from platebook.streaming.focus_share import start_focus_share_stream
from platebook.streaming.transactions import (
    start_cleaned_stream,
    start_daily_counts_stream,
)
from platebook.streaming.unknown_members import start_unknown_members_stream

log = logging.getLogger("platebook")

STREAMS = ("cleaned", "daily-counts", "focus-share", "unknown-members", "editions")

_MAX_ROWS_SHOWN = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a quality gate or check fails."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(args.local_cores), args)
    except PlatebookError as exc:
        log.error("%s", exc)
        return 1
    return 0


def _run_load(spark: SparkSession, given: Namespace) -> None:
    """Run a full load of the warehouse from the yearly files in a landing folder."""
    warehouse = Warehouse(spark, given.warehouse, given.database)
    result = run_load(
        _build_landing_folder(spark, given),
        warehouse,
        _build_load_options(spark, given),
    )
    _show("Rows", result.audit())
    if given.dry_run:
        _show("First fact rows", result.fact_preview())
        _show("Largest makers", result.top_makers())
    elif given.database:
        create_views(spark, given.database, given.maker)


def _run_merge(spark: SparkSession, given: Namespace) -> None:
    """Overwrite selected years in the warehouse, preserving existing keys and other years."""
    warehouse = Warehouse(spark, given.warehouse, given.database)
    merge_years(
        _build_landing_folder(spark, given),
        warehouse,
        _build_load_options(spark, given),
    )


def _run_check(spark: SparkSession, given: Namespace) -> None:
    """Validate the warehouse for sign-off; fail on duplicate keys, orphaned keys or KPI mismatches.

    Print the first violations, and write all of them to --output if it is set.
    """
    star = Warehouse(spark, given.warehouse).star()
    _show("Summary", run_view(star, "vw_dq_checks"))
    checks = {
        "Violated primary keys": primary_key_report(star).filter("NOT passed"),
        "Orphaned keys": find_orphaned_keys(star),
        "Differing KPIs": reconcile_kpis(star, given.maker).filter("NOT matches"),
    }
    violations = {title: materialise(df, "findings") for title, df in checks.items()}
    failed_checks = [title for title, df in violations.items() if not df.isEmpty()]
    for title in failed_checks:
        _show(f"{title}: {violations[title].count()}", violations[title])
    if given.output:
        with ReleaseStore(spark, given.output).publish() as draft:
            for title, df in violations.items():
                draft.write(title.lower().replace(" ", "_"), df)
    if failed_checks:
        raise QualityGateError(f"the warehouse is not sound: {failed_checks}")


def _run_repair(spark: SparkSession, given: Namespace) -> None:
    """Quarantine duplicate and orphaned fact rows, and renumber the remaining rows."""
    warehouse = Warehouse(spark, given.warehouse, given.database)
    repair_fact(warehouse)
    _show(
        "Rows in quarantine",
        warehouse.releases.read(QUARANTINE_TABLE).groupBy("reason").count(),
    )


def _run_report(spark: SparkSession, given: Namespace) -> None:
    """Refresh the datasets behind the report pages."""
    star = Warehouse(spark, given.warehouse).star()
    store = ReleaseStore(spark, given.output)
    _show("Datasets", refresh_datasets(star, store, given.maker, given.model))


def _run_export(spark: SparkSession, given: Namespace) -> None:
    """Export the warehouse to the database at spark.platebook.jdbc.url."""
    star = Warehouse(spark, given.warehouse).star()
    _show("Tables in the database", export_star(star, get_configured_database(spark)))


def _run_import(spark: SparkSession, given: Namespace) -> None:
    """Overwrite the warehouse with the tables from the database at spark.platebook.jdbc.url."""
    import_star(
        get_configured_database(spark),
        Warehouse(spark, given.warehouse, given.database),
    )


def _run_stream(spark: SparkSession, given: Namespace) -> None:
    """Run a streaming job that updates a table as Parquet files arrive."""
    schema = EDITION_SCHEMA if given.job == "editions" else FEED_SCHEMA
    stream_df = read_inbox_stream(spark, given.inbox, schema)
    store = ReleaseStore(spark, given.output)
    common_kwargs = {"years": given.years, "every": given.every}
    match given.job:
        case "cleaned":
            query = start_cleaned_stream(stream_df, given.output, **common_kwargs)
        case "daily-counts":
            query = start_daily_counts_stream(stream_df, store, **common_kwargs)
        case "focus-share":
            query = start_focus_share_stream(
                stream_df, store, given.maker, **common_kwargs
            )
        case "editions":
            query = start_edition_volumes_stream(stream_df, store, **common_kwargs)
        case "unknown-members":
            if given.warehouse is None:
                raise PlatebookError(
                    "this job needs --warehouse to know the stored members"
                )
            star = Warehouse(spark, given.warehouse).star()
            query = start_unknown_members_stream(
                stream_df, star, store, **common_kwargs
            )
    query.awaitTermination()


def _build_landing_folder(spark: SparkSession, given: Namespace) -> LandingFolder:
    return LandingFolder(spark, given.landing, date_formats=given.date_format)


def _build_load_options(spark: SparkSession, given: Namespace) -> LoadOptions:
    return LoadOptions(
        years=given.years,
        grain=Grain(given.grain),
        dry_run=given.dry_run,
        staging=StagingArea(spark, given.staging) if given.staging else None,
        refresh_years=given.refresh_year,
    )


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(_MAX_ROWS_SHOWN, truncate=False)


class _StoreYearRange(Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        try:
            setattr(namespace, self.dest, YearRange(*values))
        except ValueError as exc:
            parser.error(str(exc))


_YEAR_RANGE_KWARGS = {
    "action": _StoreYearRange,
    "nargs": 2,
    "type": int,
    "metavar": ("FIRST", "LAST"),
}
_REPEATABLE_KWARGS = {"action": "append", "default": []}

_OPTIONS = {
    "--warehouse": {"help": "folder of the six tables"},
    "--database": {"help": "catalog database in which to register the tables"},
    "--landing": {"help": "folder of cars_<year>.parquet and cars_<year>.csv"},
    "--staging": {"help": "folder in which parsed years are kept for later loads"},
    "--refresh-year": {
        **_REPEATABLE_KWARGS,
        "type": int,
        "help": "stage this year again",
    },
    "--date-format": {
        **_REPEATABLE_KWARGS,
        "help": "also read dates of this form, such as dd/MM/yyyy",
    },
    "--years": {
        **_YEAR_RANGE_KWARGS,
        "default": DEFAULT_YEARS,
        "help": "files to read and days to keep",
    },
    "--grain": {
        "choices": [grain.value for grain in Grain],
        "help": "what a fact row stands for",
    },
    "--dry-run": {
        "action": "store_true",
        "help": "build and check, but write no warehouse table",
    },
    "--maker": {"default": FOCUS_MAKER, "help": "the focus maker, spelled as stored"},
    "--model": {"default": FOCUS_MODEL, "help": "the model to drill through to"},
    "--inbox": {"help": "folder in which Parquet files arrive"},
    "--output": {"help": "folder to publish in"},
    "--every": {"help": "interval such as '5 minutes'; without it, catch up and stop"},
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="platebook")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, required: str, optional: str = ""
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in required.split():
            subparser.add_argument(option, required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler, grain=Grain.ROLLED_UP.value)
        return subparser

    ingest_options = "--database --staging --refresh-year --date-format --dry-run"
    add_command(
        "load",
        _run_load,
        "--landing --warehouse",
        f"--years --grain --maker {ingest_options}",
    )
    add_command("merge", _run_merge, "--landing --warehouse --years", ingest_options)
    add_command("check", _run_check, "--warehouse", "--maker --output")
    add_command("repair", _run_repair, "--warehouse", "--database")
    add_command("report", _run_report, "--warehouse --output", "--maker --model")
    add_command("export", _run_export, "--warehouse")
    add_command("import", _run_import, "--warehouse", "--database")
    stream_parser = add_command(
        "stream", _run_stream, "--inbox --output", "--every --years --maker --warehouse"
    )
    stream_parser.add_argument("job", choices=STREAMS)
    return parser
