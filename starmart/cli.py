"""Command-line interface: one subcommand per job, each a thin wrapper around the library."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.model import INPUT_ORDER, WAREHOUSE_TABLES
from starmart.operators import profiling
from starmart.plans import (
    backtest,
    cleaning,
    importing,
    incremental,
    masking,
    rebuild,
    standardizing,
    star,
    star_diff,
    validation,
    warehouse,
)
from starmart.plans.warehouse import Warehouse
from starmart.queries import all_queries
from starmart.session import build_session
from starmart.sources.csv_lines import MISSING_MARKERS
from starmart.sources.parquet import read_parquet, write_parquet
from starmart.streaming import alerts
from starmart.streaming.csv_ingest import CsvIngestJob, watch_csv
from starmart.streaming.feed import (
    FeedDeduplicationJob,
    QualityMonitorJob,
    StarLoadJob,
    watch_feed,
)
from starmart.streaming.jobs import supervise

_FEED_JOBS = {
    "clean": FeedDeduplicationJob,
    "quality": QualityMonitorJob,
    "hourly": alerts.HourlyFraudJob,
    "bursts": alerts.CardBurstsJob,
    "sessions": alerts.CardSessionsJob,
    "after-fraud": alerts.ChargesAfterFraudJob,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, then save its result or show the first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    result_df = args.run(args)
    if result_df is not None and args.save:
        write_parquet(result_df, args.save)
    elif result_df is not None:
        result_df.show(args.rows, truncate=40)


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_csv_options(args: argparse.Namespace) -> cleaning.CsvOptions:
    return cleaning.CsvOptions(
        tuple(args.missing or ()), args.multiline, args.set_aside
    )


def _profile(args: argparse.Namespace) -> DataFrame:
    """Profile column types and missing values in history files."""
    history_df = cleaning.read_history(
        _get_spark(), args.inputs, _build_csv_options(args)
    )
    return profiling.profile_completeness(history_df.drop("row_no", *INPUT_ORDER))


def _clean(args: argparse.Namespace) -> DataFrame:
    """Deduplicate Parquet or CSV history files, saving the first row per transaction."""
    return cleaning.clean_history(
        _get_spark(), args.inputs, args.output, _build_csv_options(args)
    )


def _clean_csv(args: argparse.Namespace) -> DataFrame:
    """Clean untrusted CSV files into OUTPUT/cleaned, writing invalid lines to OUTPUT/rejected."""
    null_markers = args.missing or MISSING_MARKERS
    return cleaning.clean_csv_paths(
        _get_spark(), args.inputs, args.output, null_markers
    )


def _import_csv(args: argparse.Namespace) -> DataFrame:
    """Import CSV files with any schema into OUTPUT/imported and profile the result."""
    null_markers = args.missing or MISSING_MARKERS
    imported = importing.import_csv_paths(
        _get_spark(), args.inputs, args.output, null_markers
    )
    return importing.profile_import(imported)


def _standardize(args: argparse.Namespace) -> DataFrame:
    """Standardize spellings in a cleaned table into OUTPUT/transactions and show OUTPUT/changes."""
    standardizing.standardize(read_parquet(_get_spark(), args.cleaned), args.output)
    return _get_spark().read.parquet(f"{args.output}/changes")


def _backtest(args: argparse.Namespace) -> DataFrame:
    """Backtest the alert rules on a cleaned table and save the alerts."""
    return backtest.backtest(read_parquet(_get_spark(), args.cleaned), args.output)


def _export(args: argparse.Namespace) -> DataFrame:
    """Build the star schema from a cleaned table and export it as four CSV directories."""
    return star.export_star(_get_spark(), args.cleaned, args.output).transactions


def _export_masked(args: argparse.Namespace) -> DataFrame:
    """Export the warehouse as four CSV directories with cardholder PII masked."""
    tables = Warehouse.open(_get_spark(), args.warehouse).star()
    return masking.export_masked(tables, args.output).customer


def _diff(args: argparse.Namespace) -> DataFrame:
    """Diff two star schema builds or exports, then save and count the changes."""
    diff_df = star_diff.diff_builds(_get_spark(), args.old, args.new, args.output)
    return diff_df.groupBy("table_name", "change_type").count()


def _check(args: argparse.Namespace) -> DataFrame:
    """Count violations of each validation rule in a CSV export."""
    return validation.count_all_violations(star.read_export(_get_spark(), args.export))


def _load(args: argparse.Namespace) -> DataFrame:
    """Load a CSV export as the next warehouse release and count the load outcomes."""
    result = warehouse.load_warehouse(
        star.read_export(_get_spark(), args.export), args.warehouse
    )
    return result.outcomes().groupBy("table_name", "outcome").count()


def _rebuild(args: argparse.Namespace) -> DataFrame:
    """Build the next warehouse release from history files, resuming an interrupted run."""
    return rebuild.compute_control_totals(
        rebuild.rebuild_warehouse(
            _get_spark(), args.inputs, args.warehouse, _build_csv_options(args)
        )
    )


def _update(args: argparse.Namespace) -> None:
    """Append new transactions from a stored feed to the warehouse and apply its corrections."""
    release = Warehouse.open(_get_spark(), args.warehouse)
    feed_df = _get_spark().read.parquet(args.feed)
    incremental.append_transactions(release, feed_df)
    incremental.apply_corrections(release, feed_df)


def _compact(args: argparse.Namespace) -> None:
    """Compact warehouse updates into the base tables and monthly partitions to speed up reads."""
    release = Warehouse.open(_get_spark(), args.warehouse)
    for name in WAREHOUSE_TABLES:
        print(*release.table(name).compact(), sep="\n")


def _sql(args: argparse.Namespace) -> DataFrame:
    """Run SQL against the warehouse's date, customer, merchant and transactions tables."""
    for name, df in (
        Warehouse.open(_get_spark(), args.warehouse).star()._asdict().items()
    ):
        df.createOrReplaceTempView(name)
    return _get_spark().sql(args.statement)


def _ddl(args: argparse.Namespace) -> None:
    """Print the SQL DDL for the four warehouse tables."""
    print("\n\n".join(spec.standard_ddl for spec in WAREHOUSE_TABLES.values()))


def _watch_csv(args: argparse.Namespace) -> None:
    """Continuously ingest CSV files as they arrive in a directory."""
    job = CsvIngestJob(_get_spark(), args.output, args.interval)
    supervise(_get_spark(), job.start(watch_csv(_get_spark(), args.inbox)))


def _watch_feed(args: argparse.Namespace) -> None:
    """Run a streaming job on feed files as they arrive in a directory, until stopped."""
    job = _FEED_JOBS[args.job](_get_spark(), args.output, args.interval)
    supervise(_get_spark(), job.start(watch_feed(_get_spark(), args.inbox)))


def _watch_facts(args: argparse.Namespace) -> None:
    """Continuously build fact rows from feed files as they arrive in a directory."""
    job = StarLoadJob(
        Warehouse.open(_get_spark(), args.warehouse).star(), args.output, args.interval
    )
    supervise(_get_spark(), job.start(watch_feed(_get_spark(), args.inbox)))


def _query(args: argparse.Namespace) -> DataFrame:
    """Run a named query on a data directory."""
    return all_queries()[args.name](_get_spark(), args.data_dir)


def _list_queries(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in all_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart")
    parser.add_argument("--save", metavar="PATH", help="save the result as Parquet")
    parser.add_argument(
        "--rows", type=int, default=60, help="how many rows to show otherwise"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    arg_options = {
        "inputs": {
            "nargs": "+",
            "help": "in order; the first copy of a transaction wins",
        },
        "job": {"choices": _FEED_JOBS},
        "name": {"choices": all_queries(), "metavar": "name"},
        "--multiline": {
            "action": "store_true",
            "help": "allow line breaks inside CSV values",
        },
        "--missing": {
            "action": "append",
            "help": "CSV text that means null; may be repeated",
        },
        "--set-aside": {
            "metavar": "PATH",
            "help": "save unreadable CSV lines here and go on",
        },
        "--interval": {"default": "1 minute", "help": "time between batches"},
    }

    def add_command(name: str, handler: Callable, *arg_names: str) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_options.get(arg_name, {}))

    csv_flags = ("--missing", "--multiline", "--set-aside")
    add_command("profile", _profile, "inputs", *csv_flags)
    add_command("clean", _clean, "inputs", "output", *csv_flags)
    add_command("clean-csv", _clean_csv, "inputs", "output", "--missing")
    add_command("import-csv", _import_csv, "inputs", "output", "--missing")
    add_command("standardize", _standardize, "cleaned", "output")
    add_command("backtest", _backtest, "cleaned", "output")
    add_command("export", _export, "cleaned", "output")
    add_command("export-masked", _export_masked, "warehouse", "output")
    add_command("diff", _diff, "old", "new", "output")
    add_command("check", _check, "export")
    add_command("load", _load, "export", "warehouse")
    add_command("rebuild", _rebuild, "inputs", "warehouse", *csv_flags)
    add_command("update", _update, "feed", "warehouse")
    add_command("compact", _compact, "warehouse")
    add_command("sql", _sql, "warehouse", "statement")
    add_command("ddl", _ddl)
    add_command("watch-csv", _watch_csv, "inbox", "output", "--interval")
    add_command("watch-feed", _watch_feed, "job", "inbox", "output", "--interval")
    add_command(
        "watch-facts", _watch_facts, "warehouse", "inbox", "output", "--interval"
    )
    add_command("query", _query, "name", "data_dir")
    add_command("queries", _list_queries)
    return parser
