"""Run warehouse jobs and reports. Exits with status 1 if the input is missing or invalid."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import DataError
from tillhouse.functions.dates import utc_now
from tillhouse.operators.coercion import DEFAULT_RULES, TextRules
from tillhouse.plans import (
    admin,
    consolidate,
    database,
    exports,
    history,
    ingest,
    load,
    refresh,
)
from tillhouse.quality import gate
from tillhouse.schemas import TABLES, WAREHOUSE_TABLES
from tillhouse.session import build_session
from tillhouse.sources import csv_files, files, jdbc
from tillhouse.sources.warehouse import Warehouse, open_snapshot, read_table
from tillhouse.streaming import monitors, staging, star
from tillhouse.streaming.runner import BATCH_BYTES, await_all, read_file_stream

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "reports",
    "baskets",
    "models",
    "quality",
    "operators",
    "plans",
    "streaming",
)

# Streaming jobs that publish to a warehouse: name -> (start function, input schema's table).
_STREAMS = {
    "warehouse": (star.start_warehouse_load, "stg_sales"),
    "customers": (star.start_customer_dimension, "stg_sales"),
    "summary": (star.start_summary, "fact_sales"),
    "dedup": (staging.start_dedup, "stg_sales"),
    "verdicts": (monitors.start_delivery_verdicts, "order_feed"),
    "weekly-revenue": (monitors.start_weekly_revenue, "stg_sales"),
    "buying-spells": (monitors.start_buying_spells, "stg_sales"),
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"tillhouse.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_create_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create or reset a warehouse with seven empty tables."""
    _print_json(list(admin.reset_tables(Warehouse(spark, args.warehouse))))


def run_adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the warehouse tables at a location as external tables, without copying them."""
    source = open_snapshot(spark, args.location)
    table_names = [name for name in WAREHOUSE_TABLES if name in source]
    admin.register_external_tables(
        Warehouse(spark, args.warehouse), source, table_names
    )
    _print_json(table_names)


def run_check_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """List input CSV files with their sizes and headers, and fail if a column is missing."""
    headers_df = csv_files.check_headers(spark, args.input, args.multi_line)
    files_df = csv_files.list_files(spark, args.input).join(
        headers_df, "file_path", "left"
    )
    _write_or_show(files_df.orderBy("file_path"), args)
    csv_files.validate_headers(spark, args.input, args.multi_line)


def run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the staging table from a folder of CSV files."""
    warehouse = Warehouse(spark, args.warehouse)
    rules = _build_text_rules(args)
    _print_json(
        asdict(
            ingest.ingest(
                warehouse, args.input, rules=rules, multi_line=args.multi_line
            )
        )
    )


def run_gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the quality gate on staging, reporting all metrics whether it passes or fails."""
    _print_json(
        gate.enforce(
            read_table(spark, args.location, "stg_sales"), _build_gate_rules(args)
        )
    )


def run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load staging into the star schema and the summary table."""
    _print_json(
        asdict(
            load.load_warehouse(_open_existing_warehouse(spark, args), merge=args.merge)
        )
    )


def run_summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild or upsert the summary table from the fact table."""
    transaction = _open_existing_warehouse(spark, args).begin()
    row_count = (load.upsert_summary if args.merge else load.rebuild_summary)(
        transaction, utc_now()
    )
    transaction.publish()
    _print_json({"summary_rows": row_count})


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full daily pipeline: ingest, quality gate and load."""
    warehouse = Warehouse(spark, args.warehouse)
    options = _build_refresh_options(args)
    _print_json(
        asdict(refresh.refresh_from_files(warehouse, args.input, args.run_id, options))
    )


def run_refresh_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily pipeline for each new delivery in a Parquet feed."""
    feed_df = _read_order_feed(spark, args)
    runs_df = history.load_deliveries(
        Warehouse(spark, args.warehouse), feed_df, _build_refresh_options(args)
    )
    _write_or_show(runs_df.orderBy("delivery_date"), args)


def run_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the corrupt records of a Parquet feed to the quarantine table."""
    transaction = Warehouse(spark, args.warehouse).begin()
    row_count = ingest.quarantine_records(
        transaction, _read_order_feed(spark, args), _build_text_rules(args)
    )
    transaction.publish()
    _print_json({"quarantine": row_count})


def run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the denormalized extract, the sales report datasets and the daily sketches."""
    warehouse = _open_existing_warehouse(spark, args)
    _print_json(
        {
            "star_extract": exports.publish_extract(warehouse),
            "report_datasets": exports.publish_report(warehouse),
            "daily_sketches": exports.publish_sketches(warehouse),
        }
    )


def run_to_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the star schema and summary (with their keys) and staging to a relational database."""
    tables = open_snapshot(spark, args.location)
    target = jdbc.session_database(spark, args.url)
    report = asdict(database.copy_star(tables, target))
    if "stg_sales" in tables:
        report["staged_rows"] = jdbc.write_table(
            tables["stg_sales"], target, "stg_sales", "row_id"
        )
    _print_json(report)


def run_serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Expose the tables as views in a Spark catalog database, refreshed after every job."""
    admin.serve_tables(_open_existing_warehouse(spark, args), args.database)
    _print_json([f"{args.database}.{name}" for name in WAREHOUSE_TABLES])


def run_consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge dimension members that differ only in case or padding, and remap their fact rows."""
    _print_json(
        {
            "merged_members": consolidate.consolidate(
                _open_existing_warehouse(spark, args)
            )
        }
    )


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    start_query, table = _STREAMS[args.job]
    stream_df = read_file_stream(spark, args.input, table, args.batch_bytes)
    start_query(
        stream_df, Warehouse(spark, args.warehouse), args.interval
    ).awaitTermination()


def run_stream_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append incoming feed records to a staging folder, and quarantine corrupt ones."""
    feed_df = read_file_stream(spark, args.input, "order_feed", args.batch_bytes)
    rules = _build_text_rules(args)
    await_all(
        staging.start_ingest(
            feed_df, args.target, args.quarantine, rules, args.interval
        )
    )


def run_stream_keys(spark: SparkSession, args: argparse.Namespace) -> None:
    """Look up dimension keys for incoming staged rows and append the result to a folder."""
    staged_df = read_file_stream(spark, args.input, "stg_sales", args.batch_bytes)
    dimensions = open_snapshot(spark, args.location)
    staging.start_key_lookup(
        staged_df, dimensions, args.target, args.interval
    ).awaitTermination()


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, audit or model by name."""
    _write_or_show(discover_queries()[args.name](spark, args.location), args)


def run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL against a snapshot of the warehouse."""
    session = spark.newSession()
    open_snapshot(session, args.location).register_views()
    _write_or_show(session.sql(args.statement), args)


def run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table fragmented by repeated appends."""
    _print_json(
        {args.table: admin.compact(_open_existing_warehouse(spark, args), args.table)}
    )


def run_expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the data folders referenced only by expired versions."""
    _print_json(
        _open_existing_warehouse(spark, args).expired_folders(args.keep_versions)
    )


_ARGUMENTS = {
    "warehouse": {"help": "the warehouse's root folder"},
    "location": {"help": "a warehouse, or a folder of <table>.parquet"},
    "input": {"help": "the file or folder to read"},
    "target": {"help": "the folder to append to"},
    "quarantine": {"help": "the folder for corrupt records"},
    "database": {"help": "a database of Spark's catalog"},
    "table": {"help": "a table of the warehouse"},
    "statement": {"help": "a Spark SQL query"},
    "url": {"help": "a JDBC URL; the login is spark.tillhouse.jdbc.user and .password"},
    "job": {"choices": _STREAMS},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "allow line breaks in quoted fields",
    },
    "--date-format": {
        "action": "append",
        "help": "a Spark date pattern; may be repeated",
    },
    "--missing-text": {"help": "stage this text, not null, for missing ids and names"},
    "--min-rows": {"type": int, "default": gate.DEFAULT_GATE.min_rows},
    "--max-null-fraction": {
        "type": float,
        "default": gate.DEFAULT_GATE.max_null_fraction,
    },
    "--merge": {
        "action": "store_true",
        "help": "merge into the table instead of replacing it",
    },
    "--run-id": {"help": "give the same id again to resume a run that stopped"},
    "--retries": {"type": int, "default": refresh.DEFAULT_OPTIONS.retries},
    "--retry-seconds": {
        "type": float,
        "default": refresh.DEFAULT_OPTIONS.retry_delay_seconds,
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "most input bytes per batch",
    },
    "--keep-versions": {"type": int, "default": 30},
    "--output": {
        "help": "write all rows to this new folder instead of showing the first ones"
    },
    "--format": {"default": "parquet", "choices": ("parquet", "csv", "json")},
    "--show": {"type": int, "default": 50, "help": "how many rows to show"},
}
_PARSING_FLAGS = "--date-format --missing-text"
_QUALITY_GATE_FLAGS = "--min-rows --max-null-fraction"
_REFRESH_FLAGS = (
    f"{_PARSING_FLAGS} {_QUALITY_GATE_FLAGS} --merge --retries --retry-seconds"
)
_TRIGGER_FLAGS = "--interval --batch-bytes"
_OUTPUT_FLAGS = "--output --format --show"

_COMMANDS = {
    "create-tables": (run_create_tables, "warehouse"),
    "adopt": (run_adopt, "warehouse location"),
    "check-files": (run_check_files, f"input --multi-line {_OUTPUT_FLAGS}"),
    "ingest": (run_ingest, f"warehouse input --multi-line {_PARSING_FLAGS}"),
    "gate": (run_gate, f"location {_QUALITY_GATE_FLAGS}"),
    "load": (run_load, "warehouse --merge"),
    "summarize": (run_summarize, "warehouse --merge"),
    "refresh": (run_refresh, f"warehouse input --run-id --multi-line {_REFRESH_FLAGS}"),
    "refresh-feed": (
        run_refresh_feed,
        f"warehouse input {_REFRESH_FLAGS} {_OUTPUT_FLAGS}",
    ),
    "quarantine": (run_quarantine, f"warehouse input {_PARSING_FLAGS}"),
    "publish": (run_publish, "warehouse"),
    "to-database": (run_to_database, "location url"),
    "serve": (run_serve, "warehouse database"),
    "consolidate": (run_consolidate, "warehouse"),
    "stream": (run_stream, f"job warehouse input {_TRIGGER_FLAGS}"),
    "stream-ingest": (
        run_stream_ingest,
        f"input target quarantine {_PARSING_FLAGS} {_TRIGGER_FLAGS}",
    ),
    "stream-keys": (run_stream_keys, f"location input target {_TRIGGER_FLAGS}"),
    "query": (run_query, f"name location {_OUTPUT_FLAGS}"),
    "sql": (run_sql, f"location statement {_OUTPUT_FLAGS}"),
    "compact": (run_compact, "warehouse table"),
    "expired": (run_expired, "warehouse --keep-versions"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, multi_line=False)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (DataError, FileNotFoundError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _open_existing_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    """Open the warehouse, failing if it is missing so a typo is not treated as a new, empty one."""
    files.require_exists(spark, args.warehouse)
    return Warehouse(spark, args.warehouse)


def _read_order_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    files.require_exists(spark, args.input)
    return spark.read.schema(TABLES["order_feed"].ddl).parquet(args.input)


def _build_text_rules(args: argparse.Namespace) -> TextRules:
    formats = tuple(args.date_format or DEFAULT_RULES.date_formats)
    return TextRules(date_formats=formats, missing_text=args.missing_text)


def _build_gate_rules(args: argparse.Namespace) -> gate.GateRules:
    return gate.GateRules(args.min_rows, args.max_null_fraction)


def _build_refresh_options(args: argparse.Namespace) -> refresh.RefreshOptions:
    return refresh.RefreshOptions(
        gate_rules=_build_gate_rules(args),
        text_rules=_build_text_rules(args),
        multi_line=args.multi_line,
        merge=args.merge,
        retries=args.retries,
        retry_delay_seconds=args.retry_seconds,
    )


def _print_json(result: object) -> None:
    print(json.dumps(result, indent=2))


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.save(args.output, args.format, header=True, escape='"')
    else:
        df.show(args.show, truncate=False)
