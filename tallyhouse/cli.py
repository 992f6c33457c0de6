"""Command-line interface with one subcommand per job. Run `tallyhouse --help` to list them."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.filters import apply_filters
from tallyhouse.plans import (
    catalog,
    dashboard,
    incremental,
    ingest,
    refresh,
    validation,
)
from tallyhouse.queries.index import QUERIES
from tallyhouse.schema import BRONZE, RESENDS, to_ddl
from tallyhouse.session import create_cluster_session, create_local_session
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.landing import scan_folders
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import LAB_BUCKETS, Warehouse
from tallyhouse.streaming import layers, monitors
from tallyhouse.streaming.jobs import read_parquet_stream

# Maps each streaming target table to its job and input schema.
_STREAMS = {
    "gold": (layers.upsert_gold, BRONZE),
    "lab_months": (monitors.track_lab_months, BRONZE),
    "silver_resent_lines": (layers.append_resent_lines, RESENDS),
    "current_deliveries": (monitors.track_current_deliveries, RESENDS),
    "daily_arrivals": (monitors.track_daily_arrivals, RESENDS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        create_local_session(options.cores)
        if options.cores
        else create_cluster_session()
    )
    options.run(spark, options)


def _create(spark: SparkSession, options: Namespace) -> None:
    """Create an empty warehouse with the given number of lab buckets. Other commands create one with the default."""
    print(
        f"lab buckets: {Warehouse(spark, options.warehouse, options.lab_buckets).lab_buckets}"
    )


def _prepare(spark: SparkSession, options: Namespace) -> None:
    """Write and list CSV copies of workbooks and malformed exports, without loading them."""
    landing = Location(spark, options.landing)
    with Scratch(spark) as scratch:
        landed_files = scan_folders(landing, options.folders, scratch)
        prepared_df = ingest.prepare_files(
            landed_files, landing, Location(spark, options.prepared), scratch
        ).files
        _write_or_show(
            prepared_df.select(
                "folder_name", "file_name", "sheet_name", "source_lab", "copy", "error"
            ),
            options,
        )


def _failures(spark: SparkSession, options: Namespace) -> None:
    """List the files, sheets and folders that failed in the latest load, with their errors."""
    _write_or_show(
        ingest.get_load_failures(Warehouse(spark, options.warehouse)), options
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild bronze, silver and gold from the month folders."""
    results = refresh.full_refresh(
        spark,
        options.landing,
        options.folders,
        options.warehouse,
        run_id=options.run_id,
    )
    for layer, result in results.items():
        print(
            f"{layer}: {result.row_count} rows{' (finished earlier)' if result.was_skipped else ''}"
        )


def _load_months(spark: SparkSession, options: Namespace) -> None:
    """Load or reload month folders, rewriting only the affected silver and gold partitions."""
    _print_rebuilt_months(
        incremental.load_months(
            Warehouse(spark, options.warehouse), options.landing, options.folders
        )
    )


def _apply_resends(spark: SparkSession, options: Namespace) -> None:
    """Replace individual lab files with their latest re-sent version in all layers."""
    resends_df = spark.read.schema(to_ddl(RESENDS)).parquet(options.feed)
    _print_rebuilt_months(
        incremental.apply_resends(Warehouse(spark, options.warehouse), resends_df)
    )


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Append new files to bronze as they arrive in the month folders."""
    warehouse = Warehouse(spark, options.warehouse)
    layers.land_files(
        warehouse, options.landing, options.folders, options.interval
    ).awaitTermination()


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Update a table from a stream of landed rows or re-sent lines."""
    job, schema = _STREAMS[options.table]
    stream_df = read_parquet_stream(spark, options.feed, schema)
    job(
        Warehouse(spark, options.warehouse), stream_df, options.interval
    ).awaitTermination()


def _validate(spark: SparkSession, options: Namespace) -> None:
    """Split silver into accepted and quarantined rows."""
    warehouse = Warehouse(spark, options.warehouse)
    for outcome, row_count in validation.validate_silver(
        warehouse, warehouse.silver.read()
    ).items():
        print(f"{outcome}: {row_count} rows")


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Write every dashboard dataset from the gold table."""
    dashboard.publish_dashboard(Warehouse(spark, options.warehouse)).show(
        len(dashboard.DATASETS), truncate=False
    )


def _dataset(spark: SparkSession, options: Namespace) -> None:
    """Compute one dashboard dataset from the gold table, optionally filtered by lab, report, user or month."""
    gold_df = Warehouse(spark, options.warehouse).gold.read(options.month)
    _write_or_show(
        dashboard.DATASETS[options.name](
            apply_filters(gold_df, options.lab, options.report, options.user)
        ),
        options,
    )


def _register(spark: SparkSession, options: Namespace) -> None:
    """Register the warehouse tables in the catalog for dashboard tools and SQL users."""
    print(
        "\n".join(
            catalog.register_tables(
                Warehouse(spark, options.warehouse), options.database
            )
        )
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a layer, or selected partitions of it, into a few evenly sized files."""
    table = Warehouse(spark, options.warehouse).layers[options.layer]
    print(f"{options.layer}: {table.compact(options.partitions or None)} rows")


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL against the bronze, silver and gold views."""
    Warehouse(spark, options.warehouse).create_views(header_names=options.header_names)
    _write_or_show(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query against a folder of input tables."""
    _write_or_show(QUERIES[options.name](spark, options.data), options)


def _print_rebuilt_months(months: set[str]) -> None:
    print(f"rebuilt: {', '.join(sorted(months)) or 'nothing'}")


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _build_parser() -> ArgumentParser:
    warehouse_args, landing_args, stream_args, output_args = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_args.add_argument(
        "--warehouse",
        required=True,
        help="the folder of the tables; new, empty or a warehouse",
    )
    landing_args.add_argument(
        "--landing", required=True, help="the folder that holds the month folders"
    )
    landing_args.add_argument("folders", nargs="+", help="the month folders to read")
    stream_args.add_argument(
        "--interval", help="such as '5 minutes'; without one, catch up and end"
    )
    output_args.add_argument(
        "--output",
        help="write the whole result as Parquet to this new folder instead of printing",
    )
    output_args.add_argument(
        "--show",
        type=int,
        default=40,
        help="how many rows to print (default: %(default)s)",
    )

    parser = ArgumentParser(
        prog="tallyhouse", description="Report-usage analytics on Spark."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this machine, with settings to suit, instead of a cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        help_kwargs = {"help": handler.__doc__, "description": handler.__doc__}
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            **help_kwargs,
        )
        subparser.set_defaults(run=handler)
        return subparser

    subparser = add_command("create", _create, warehouse_args)
    subparser.add_argument(
        "--lab-buckets",
        type=int,
        default=LAB_BUCKETS,
        help="about one per gigabyte of a month's rows",
    )
    subparser = add_command("prepare", _prepare, landing_args, output_args)
    subparser.add_argument(
        "--prepared", required=True, help="a new folder for the copies"
    )
    add_command("failures", _failures, warehouse_args, output_args)
    subparser = add_command("refresh", _refresh, landing_args, warehouse_args)
    subparser.add_argument(
        "--run-id",
        help="a name for this run; give it again to pick the run up after a stop",
    )
    add_command("load-months", _load_months, landing_args, warehouse_args)
    subparser = add_command("apply-resends", _apply_resends, warehouse_args)
    subparser.add_argument("feed", help="a Parquet table of re-sent lines")
    add_command("watch", _watch, landing_args, warehouse_args, stream_args)
    subparser = add_command("stream", _stream, warehouse_args, stream_args)
    subparser.add_argument("table", choices=_STREAMS)
    subparser.add_argument(
        "feed", help="a folder that Parquet files are only ever added to"
    )
    add_command("validate", _validate, warehouse_args)
    add_command("publish", _publish, warehouse_args)
    subparser = add_command("dataset", _dataset, warehouse_args, output_args)
    subparser.add_argument("name", choices=dashboard.DATASETS)
    for dimension in ("lab", "report", "user", "month"):
        subparser.add_argument(
            f"--{dimension}",
            action="append",
            help=f"count only this {dimension}; repeat it to choose several",
        )
    subparser = add_command("register", _register, warehouse_args)
    subparser.add_argument(
        "database", help="the database to list them in; it is created if need be"
    )
    subparser = add_command("compact", _compact, warehouse_args)
    subparser.add_argument("layer", choices=refresh.LAYERS)
    subparser.add_argument(
        "partitions",
        nargs="*",
        help="folder names for bronze, else months as YYYY-MM (default: all)",
    )
    subparser = add_command("sql", _sql, warehouse_args, output_args)
    subparser.add_argument("statement")
    subparser.add_argument(
        "--header-names",
        action="store_true",
        help="name columns as the extracts do: ReportName, ...",
    )
    subparser = add_command("query", _query, output_args)
    subparser.add_argument("name", choices=QUERIES, metavar="name")
    subparser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    subparser.epilog = "queries:\n" + "\n".join(
        f"  {name:26} {query.__doc__}" for name, query in QUERIES.items()
    )
    return parser
