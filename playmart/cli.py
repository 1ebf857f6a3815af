"""Command-line interface: ``python -m playmart <command>``.

The exit status is 0 on success and 1 if a load was rejected or a check failed, so that a scheduler
can block downstream tasks.
"""

import argparse
import datetime as dt
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from playmart.errors import DataError, LoadRejectedError
from playmart.operators.ranking import top_groups
from playmart.plans.backfill import run_backfill
from playmart.plans.bulk import run_bulk_load
from playmart.plans.daily import run_daily_load
from playmart.plans.erasure import erase_listeners
from playmart.plans.ledger import EXPORTED
from playmart.plans.own_tables import run_own_load
from playmart.plans.publishing import (
    publication_report,
    publish_tables,
    require_published,
)
from playmart.plans.reload import ReloadReport, reload_dates
from playmart.plans.restate import restate_rankings
from playmart.plans.settings import LoadSettings
from playmart.plans.staging import RawSource, load_staging_table, stage_with_quarantine
from playmart.plans.steps import LoadSteps
from playmart.quality.gate import gate_report, require_passed
from playmart.quality.sql_checks import require_all_zero, run_sql_checks
from playmart.queries.index import discover_queries
from playmart.session import start_session
from playmart.sources.mapping import read_mapping
from playmart.sources.store import ObjectStore
from playmart.star.repairs import rematch_unmatched_plays
from playmart.streaming.adverts import AdvertUpgradesJob
from playmart.streaming.events import read_event_stream
from playmart.streaming.listeners import ListenerStateJob
from playmart.streaming.log_files import LogFilesJob
from playmart.streaming.monitor import QualityMonitorJob
from playmart.streaming.popularity import SongPopularityJob
from playmart.streaming.spells import ListeningSpellsJob
from playmart.streaming.windows import PlayWindowsJob
from playmart.warehouse.export import build_export_path, export_text
from playmart.warehouse.loading import load
from playmart.warehouse.schema import STAGING_EVENTS, STAGING_SONGS, STAR_TABLES, TABLES
from playmart.warehouse.storage import Warehouse, preview
from playmart.warehouse.table import Table

STREAM_JOBS = (
    "log-files",
    "popularity",
    "windows",
    "spells",
    "listeners",
    "quality",
    "adverts",
)
MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    try:
        options.command(start_session(), options)
    except (DataError, FileExistsError, AnalysisException) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _create_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create any missing staging and star schema tables."""
    warehouse = _steps(spark, options).warehouse
    warehouse.create_tables()
    _show(warehouse.describe().orderBy("table_name", "column_no"))


def _list_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the input files under a key prefix."""
    _show(_steps(spark, options).store.manifest(options.prefix).orderBy("file_key"))


def _stage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite both staging tables from the input files."""
    steps = _steps(spark, options)
    store, settings = steps.store, steps.settings
    prefix = (
        settings.events_key(options.date) if options.date else settings.events_prefix
    )
    if not options.quarantine:
        steps.stage_both(prefix)
        return
    paths = read_mapping(store, settings.mapping_key)
    sources = {
        "events": RawSource(store.numbered_lines(prefix), STAGING_EVENTS, paths),
        "songs": RawSource(store.numbered_lines(settings.songs_prefix), STAGING_SONGS),
    }
    _show(stage_with_quarantine(steps.warehouse, sources).drop("line"))


def _stage_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite a table with the JSON files under a key prefix."""
    steps = _steps(spark, options)
    table = _resolve_table(steps.warehouse, options)
    paths = _resolve_json_paths(steps.store, options)
    multiline = steps.settings.multiline
    load_staging_table(
        steps.warehouse, table, steps.store, options.prefix, paths, multiline=multiline
    )


def _own_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage files into a custom table, load a report table from a SQL query, and validate it."""
    staging = Table.from_ddl(*options.staging)
    report = Table.from_ddl(*options.report)
    paths = _resolve_json_paths(_steps(spark, options).store, options)
    run_own_load(
        spark, options.settings, staging, options.prefix, paths, report, options.sql
    )
    print(f"{report.name} has rows.")


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load one date, validate the star schema tables, and rank and export the top ten."""
    _show(run_daily_load(spark, options.settings, options.date).orderBy("place"))


def _bulk(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the star schema from all input files."""
    run_bulk_load(spark, options.settings)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the daily load for a date range."""
    outcomes = run_backfill(
        spark,
        options.settings,
        options.first,
        options.last,
        resume=options.resume,
        days_per_batch=options.days_per_batch,
    )
    for outcome in outcomes:
        print(outcome.day, outcome.status, outcome.detail)
    if failed_dates := [
        str(outcome.day) for outcome in outcomes if outcome.status != EXPORTED
    ]:
        raise DataError(f"nothing was exported for {', '.join(failed_dates)}")


def _reload(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the fact rows for dates that have log files under a prefix."""
    _report_load_result(reload_dates(spark, options.settings, options.prefix))


def _restate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reload redelivered dates, and replace or withdraw stale exports."""
    _report_load_result(
        restate_rankings(
            spark, options.settings, options.first, options.last, options.prefix
        )
    )


def _rematch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage the song catalog, and match previously unmatched plays against it."""
    steps = _steps(spark, options)
    for day in rematch_unmatched_plays(steps.warehouse, steps.stage_catalog()):
        print(day, "rematched")


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase the listeners listed in a stored table's userid column."""
    warehouse = _steps(spark, options).warehouse
    report = erase_listeners(warehouse, warehouse.rows_of(options.table))
    _show(report.orderBy("table_name", "ds"))


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a table from a SQL query over the warehouse's tables."""
    warehouse = _steps(spark, options).warehouse
    warehouse.register_views()
    modes = {"append": options.append, "set_aside": options.set_aside}
    load(
        warehouse,
        _resolve_table(warehouse, options),
        options.sql,
        options.columns,
        **modes,
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply the quality gate to the star schema or named tables, or run custom SQL checks."""
    warehouse = _steps(spark, options).warehouse
    if options.sql:
        warehouse.register_views()
        require_all_zero(run_sql_checks(spark, dict(options.sql)))
    if options.tables or not options.sql:
        table_names = options.tables or [table.name for table in STAR_TABLES]
        tables = {name: warehouse.rows_of(name) for name in table_names}
        require_passed(gate_report(tables, options.settings.expectations.star_rules()))
    print("All checks passed.")


def _rank(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite a table with the top ten groups from a fact table joined to a dimension."""
    warehouse = _steps(spark, options).warehouse
    fact, dimension = map(warehouse.rows_of, (options.fact, options.dimension))
    ranking = top_groups(fact, dimension, options.key, options.group, options.measure)
    _show(warehouse.publish(options.destination, ranking).orderBy("place"))


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a table as pipe-delimited text to <table>_<date>."""
    warehouse = _steps(spark, options).warehouse
    export_path = build_export_path(
        options.settings.exports, options.table + "_{date}", options.date
    )
    export_text(
        warehouse.rows_of(options.table).drop(
            warehouse.table(options.table).partition_by or ""
        ),
        export_path,
        order_by=options.order_by,
        single_file=options.single_file,
        overwrite=options.overwrite,
    )
    print(export_path)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check that tables are non-empty, and export each to a single file named <table>_<date>."""
    warehouse = _steps(spark, options).warehouse
    export_dir = options.settings.exports
    results = publish_tables(
        warehouse, options.tables, options.date, export_dir, overwrite=options.overwrite
    )
    _show(publication_report(spark, results))
    require_published(results)


def _preview(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show ten arbitrary rows of a table."""
    _show(preview(_steps(spark, options).warehouse.rows_of(options.table)))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a streaming job's tables from the files in a landing directory."""
    steps = _steps(spark, options)
    sink_args = (steps.warehouse, options.checkpoint)
    if options.job == "log-files":
        lines = ObjectStore(spark, options.landing).arriving_lines()
        job = LogFilesJob(
            lines, *sink_args, read_mapping(steps.store, steps.settings.mapping_key)
        )
    elif options.job == "popularity":
        catalog = steps.warehouse.read(STAGING_SONGS)
        job = SongPopularityJob(
            read_event_stream(spark, options.landing), *sink_args, catalog
        )
    else:
        job_class, *extra_args = {
            "windows": (PlayWindowsJob,),
            "spells": (ListeningSpellsJob,),
            "listeners": (ListenerStateJob,),
            "quality": (QualityMonitorJob, steps.settings.expectations),
            "adverts": (AdvertUpgradesJob,),
        }[options.job]
        job = job_class(
            read_event_stream(spark, options.landing), *sink_args, *extra_args
        )
    if options.follow is None:
        job.catch_up()
    else:
        job.follow(options.follow)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query over a directory of Parquet datasets."""
    result = discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _steps(spark: SparkSession, options: argparse.Namespace) -> LoadSteps:
    return LoadSteps(spark, options.settings)


def _resolve_table(warehouse: Warehouse, options: argparse.Namespace) -> Table:
    if options.declare:
        return Table.from_ddl(options.table, options.declare)
    return TABLES.get(options.table) or warehouse.table(options.table)


def _resolve_json_paths(
    store: ObjectStore, options: argparse.Namespace
) -> list[str] | None:
    return read_mapping(store, options.mapping) if options.mapping else options.paths


def _report_load_result(report: ReloadReport) -> None:
    for day in report.replaced:
        print(day, "replaced")
    if report.refused:
        raise LoadRejectedError(
            "; ".join(
                f"{day}: {reason}" for day, reason in sorted(report.refused.items())
            )
        )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _load_settings_file(path: str) -> LoadSettings:
    try:
        return LoadSettings.from_dict(json.loads(Path(path).read_text()))
    except (OSError, ValueError, TypeError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _result_table(name: str) -> str:
    if name in TABLES or not name.isidentifier():
        raise argparse.ArgumentTypeError(
            f"{name!r} can't be the name of a result table"
        )
    return name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parse_date = dt.date.fromisoformat

    def add_command(
        name: str, handler, needs_settings: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(command=handler)
        if needs_settings:
            sub.add_argument(
                "--settings",
                required=True,
                type=_load_settings_file,
                help="a JSON file",
            )
        return sub

    def add_json_source_args(sub: argparse.ArgumentParser) -> None:
        sub.add_argument("prefix", help="the start of the files' keys")
        paths_group = sub.add_mutually_exclusive_group()
        paths_group.add_argument(
            "--mapping", metavar="KEY", help="a mapping file among the input"
        )
        paths_group.add_argument(
            "--paths", nargs="+", help="a JSON path per column; default: by name"
        )

    def add_table_args(sub: argparse.ArgumentParser) -> None:
        sub.add_argument("table")
        sub.add_argument(
            "--declare", metavar="DDL", help="as in 'id int NOT NULL, tag varchar(9)'"
        )

    add_command("create-tables", _create_tables)
    add_command("list", _list_files).add_argument("prefix")

    sub = add_command("stage", _stage)
    sub.add_argument("--date", type=parse_date, help="only this date's logs")
    sub.add_argument("--quarantine", action="store_true", help="set bad lines aside")

    sub = add_command("stage-table", _stage_table)
    add_table_args(sub)
    add_json_source_args(sub)

    sub = add_command("own-load", _own_load)
    add_json_source_args(sub)
    sub.add_argument("sql")
    for flag in ("--staging", "--report"):
        sub.add_argument(flag, nargs=2, required=True, metavar=("NAME", "DDL"))

    add_command("daily", _daily).add_argument("date", type=parse_date)
    add_command("bulk", _bulk)

    sub = add_command("backfill", _backfill)
    sub.add_argument("first", type=parse_date)
    sub.add_argument("last", type=parse_date)
    sub.add_argument(
        "--resume", action="store_true", help="skip the dates that are finished"
    )
    sub.add_argument("--days-per-batch", type=int, default=31)

    add_command("reload", _reload).add_argument("prefix")

    sub = add_command("restate", _restate)
    sub.add_argument("first", type=parse_date)
    sub.add_argument("last", type=parse_date)
    sub.add_argument("prefix", help="what the re-sent files' keys start with")

    add_command("rematch", _rematch)
    add_command("erase", _erase).add_argument("table")

    sub = add_command("load", _load)
    add_table_args(sub)
    sub.add_argument("sql")
    sub.add_argument("--columns", help="the target columns, separated by commas")
    sub.add_argument("--append", action="store_true")
    sub.add_argument(
        "--set-aside", action="store_true", help="put faulty rows in <table>_rejects"
    )

    sub = add_command("check", _check)
    sub.add_argument("tables", nargs="*")
    sub.add_argument("--sql", nargs=2, action="append", metavar=("NAME", "QUERY"))

    sub = add_command("rank", _rank)
    sub.add_argument("destination", type=_result_table)
    sub.add_argument("--fact", default="songplays")
    sub.add_argument("--dimension", default="songs")
    sub.add_argument("--key", default="songid", help="the column that both tables have")
    sub.add_argument("--group", default="title")
    sub.add_argument("--measure", default="duration")

    sub = add_command("export", _export)
    sub.add_argument("table")
    sub.add_argument("date", type=parse_date)
    sub.add_argument("--order-by", action="append", default=[], metavar="COLUMN")
    sub.add_argument("--single-file", action="store_true")
    sub.add_argument("--overwrite", action="store_true")

    sub = add_command("publish", _publish)
    sub.add_argument("date", type=parse_date)
    sub.add_argument("tables", nargs="+")
    sub.add_argument("--overwrite", action="store_true")

    add_command("preview", _preview).add_argument("table")

    sub = add_command("stream", _stream)
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument(
        "--landing", required=True, help="the folder in which files arrive"
    )
    sub.add_argument(
        "--checkpoint", required=True, help="a shared folder for this job alone"
    )
    sub.add_argument(
        "--follow", type=float, metavar="SECONDS", help="repeat after this pause"
    )

    sub = add_command("query", _query, needs_settings=False)
    sub.add_argument("name", choices=discover_queries(), metavar="name")
    sub.add_argument("data_dir")
    sub.add_argument("--output", help="write the result as Parquet to this new folder")
    return parser
