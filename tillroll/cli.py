"""Command-line interface. Runs locally or on a cluster through spark-submit."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillroll.jobs import JOBS, OptionError, get_job_options, parse_options
from tillroll.models.staging import DEFAULT_RULES, Staging, StagingRules
from tillroll.plans import backfill, build, gate, publish, refresh
from tillroll.quality import declared, suite
from tillroll.session import get_or_create_session
from tillroll.sources import buckets, csv_delivery
from tillroll.sources.raw import SourceError
from tillroll.storage.tables import Warehouse
from tillroll.streaming import runner
from tillroll.streaming.catalog import LIVE_TABLES

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 40
_LINE_ENDINGS = {"crlf": "\r\n", "lf": "\n"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (SourceError, FileNotFoundError, OptionError) as error:
        print(f"tillroll: {error}", file=sys.stderr)
        return 2


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in JOBS.items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")


def _describe_job(options: argparse.Namespace) -> None:
    """Print a job's description and its options with their defaults."""
    print(inspect.getdoc(JOBS[options.job]))
    for name, option in get_job_options(options.job).items():
        print(f"  --set {name}={option.default}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a job and preview the result or write it to a new Parquet directory."""
    raw_options = dict(setting.partition("=")[::2] for setting in options.set)
    if options.target:
        raw_options["target"] = options.target
    job_kwargs = parse_options(options.job, raw_options)
    _write_or_show(
        JOBS[options.job](get_or_create_session(), options.source, **job_kwargs),
        options.output,
    )


def _load_csv(options: argparse.Namespace) -> None:
    """Load a directory of CSV files into a raw layer that can be used as a source."""
    raw_layer = _open_warehouse(options)
    records = csv_delivery.read_records_from_folder(
        raw_layer.spark,
        options.folder,
        options.tables,
        _LINE_ENDINGS[options.line_ending],
    )
    csv_delivery.load_records(records, raw_layer)
    _write_or_show(csv_delivery.summarize_load(raw_layer, options.tables))


def _bucket(options: argparse.Namespace) -> None:
    """Copy a source to a catalog database, bucketed so items and orders join without a shuffle."""
    print(
        buckets.copy_to_bucketed_tables(
            get_or_create_session(), options.source, options.database, options.buckets
        )
    )


def _build(options: argparse.Namespace) -> int:
    """Build the staging views, the marts and the data quality report."""
    staging = _create_staging(options)
    warehouse = _open_warehouse(options)
    if options.gate is None:
        _write_or_show(build.build_warehouse(staging, warehouse, options.resume))
        return 0
    result = gate.build_gated(staging, warehouse, options.gate)
    _write_or_show(result.report(warehouse.spark))
    return int(result.failed)


def _check(options: argparse.Namespace) -> int:
    """Validate a built warehouse and save the report. Exit 1 if any check fails or is skipped."""
    warehouse = _open_warehouse(options)
    models = build.load_models(warehouse)
    checks = [
        check for check in declared.WAREHOUSE_CHECKS if check.models() <= models.keys()
    ]
    if skipped_count := len(declared.WAREHOUSE_CHECKS) - len(checks):
        log.warning(
            "%d checks are skipped, as their marts are not built", skipped_count
        )

    results = {declared.REPORT_TABLE: suite.run_checks(models, checks)}
    if options.store_failures:
        results[declared.FAILURES_TABLE] = suite.list_failures(models, checks)
    report_table, *_ = warehouse.overwrite(results)
    failed_checks = report_table.read().filter("failures > 0")
    _write_or_show(failed_checks)
    return int(skipped_count > 0 or not failed_checks.isEmpty())


def _refresh(options: argparse.Namespace) -> None:
    """Apply the order changes in a built warehouse's source to its marts."""
    warehouse = _open_warehouse(options)
    staging = build.load_staging(warehouse)
    refresh.refresh_warehouse(warehouse, staging, staging.raw("raw_order_changes"))
    _write_or_show(build.mart_status(warehouse))


def _backfill(options: argparse.Namespace) -> None:
    """Backfill the monthly item mart for a range of months."""
    try:
        month_range = backfill.MonthRange(options.first, options.stop)
    except ValueError as error:
        raise OptionError(error) from error
    table = backfill.monthly_item_table(_open_warehouse(options))
    backfill.backfill(table, _create_staging(options), month_range)
    _write_or_show(backfill.month_summary(table).orderBy("order_month"))


def _stream(options: argparse.Namespace) -> None:
    """Stream new files from the inbox directory into a live table."""
    job = LIVE_TABLES[options.table].writer(
        options.inbox,
        _create_staging(options),
        _open_warehouse(options),
        options.files_per_batch,
    )
    if options.every:
        runner.start_with_interval(
            get_or_create_session(), job, options.every
        ).awaitTermination()
    else:
        runner.run_available_now(get_or_create_session(), job)


def _run_sql(options: argparse.Namespace) -> None:
    """Run a SQL query on the views and marts of a built warehouse."""
    publish.attach(_open_warehouse(options))
    _write_or_show(get_or_create_session().sql(options.query), options.output)


def _publish(options: argparse.Namespace) -> None:
    """Register a built warehouse's views and marts in the catalog and keep them in sync."""
    publish.publish_warehouse(_open_warehouse(options), options.schema)


def _compact(options: argparse.Namespace) -> None:
    """Compact modified tables into plain directories and print the unused directories."""
    warehouse = _open_warehouse(options)
    for name in options.tables or warehouse.table_names():
        for folder in warehouse.table(name).compact().unused_folders():
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    source, target, output, rules = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source.add_argument(
        "--source", required=True, help="folder of raw tables, or catalog:DATABASE"
    )
    target.add_argument("--target", required=True, help="folder of the stored tables")
    output.add_argument("--output", help="new folder for the whole result")
    for rule, default in vars(DEFAULT_RULES).items():
        rules.add_argument(
            f"--{rule.replace('_', '-')}", default=default, help=f"[{default}]"
        )

    parser = argparse.ArgumentParser(prog="tillroll")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        doc = command.__doc__
        subparser = subparsers.add_parser(
            name, help=doc, description=doc, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", _list_jobs)
    add_command("describe", _describe_job).add_argument(
        "job", choices=JOBS, metavar="job"
    )
    add_command("refresh", _refresh, target)
    add_command("sql", _run_sql, target, output).add_argument("query")
    add_command("publish", _publish, target).add_argument("schema")
    add_command("compact", _compact, target).add_argument(
        "tables", nargs="*", help="by default all"
    )

    run_parser = add_command("run", _run_job, source, output)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--target", help="folder in which to keep the tables that the job stores"
    )
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="OPTION=VALUE"
    )

    check_parser = add_command("check", _check, target)
    check_parser.add_argument(
        "--store-failures", action="store_true", help="keep the offending rows"
    )

    load_parser = add_command("load-csv", _load_csv, target)
    load_parser.add_argument("folder")
    load_parser.add_argument("--line-ending", choices=_LINE_ENDINGS, default="crlf")
    tables = csv_delivery.SHOP_TABLES
    load_parser.add_argument(
        "--tables", nargs="+", choices=tables, default=tables, metavar="TABLE"
    )

    bucket_parser = add_command("bucket", _bucket, source)
    bucket_parser.add_argument("database")
    bucket_parser.add_argument(
        "--buckets", type=int, required=True, help="one per 200 MB of items"
    )

    build_modes = add_command(
        "build", _build, source, target, rules
    ).add_mutually_exclusive_group()
    build_modes.add_argument(
        "--resume", action="store_true", help="keep the last build's finished marts"
    )
    build_modes.add_argument(
        "--gate",
        type=float,
        nargs="?",
        const=gate.FAILURE_LIMIT,
        metavar="LIMIT",
        help="stop downstream of a model whose checks fail on more than this share of its rows",
    )

    backfill_parser = add_command("backfill", _backfill, source, target, rules)
    backfill_parser.add_argument(
        "--first", type=date.fromisoformat, help="first day of the first month"
    )
    backfill_parser.add_argument(
        "--stop", type=date.fromisoformat, help="first day after the last month"
    )

    stream_parser = add_command("stream", _stream, source, target, rules)
    stream_parser.add_argument("table", choices=LIVE_TABLES)
    stream_parser.add_argument(
        "--inbox", required=True, help="holds a folder per arriving raw table"
    )
    stream_parser.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep looking for files"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in pieces"
    )
    return parser


def _create_staging(options: argparse.Namespace) -> Staging:
    rules = StagingRules(options.food_type, options.drink_type, options.null_marker)
    return Staging(get_or_create_session(), options.source, rules)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(get_or_create_session(), options.target)


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_PREVIEW_ROWS, truncate=False)
