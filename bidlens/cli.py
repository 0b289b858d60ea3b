"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import os
import tomllib
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from bidlens.plans.changes import CHANGED_BIDS, write_changed_bids
from bidlens.plans.etl import STAGES, EtlRun
from bidlens.plans.extract import Snapshot
from bidlens.plans.features import upsert_master, write_master, write_master_from_tables
from bidlens.plans.publish import (
    CELLS,
    publish_surcharges,
    publish_to_database,
    publish_to_store,
)
from bidlens.plans.reprice import reprice_and_publish
from bidlens.queries.catalog import discover_queries
from bidlens.rules import DEFAULT_RULES, ROLLOUT_DIGITS, Rules
from bidlens.session import build_session
from bidlens.sources import csv_files
from bidlens.sources.database import Connection, Database
from bidlens.sources.parquet import write_parquet
from bidlens.sources.store import TableStore, Warehouse
from bidlens.sources.tables import (
    BidList,
    BidTables,
    materialize_bid_list,
    read_parquet_tables,
)

log = logging.getLogger(__name__)

# Read credentials from the environment to keep them out of shell history and process lists.
USER_ENV_VAR = "BIDLENS_DB_USER"
PASSWORD_ENV_VAR = "BIDLENS_DB_PASSWORD"


def _is_jdbc_url(location: str) -> bool:
    return location.startswith("jdbc:")


def _open_database(spark: SparkSession, url: str, args: argparse.Namespace) -> Database:
    credentials = os.environ.get(USER_ENV_VAR), os.environ.get(PASSWORD_ENV_VAR)
    return Database(
        spark, Connection(url, *credentials, max_connections=args.max_connections)
    )


def _load_source_tables(
    spark: SparkSession, args: argparse.Namespace, bids: BidList | None = None
) -> BidTables:
    if _is_jdbc_url(args.source):
        database = _open_database(spark, args.source, args)
        table_names = dict(args.table)
        filtered_tables = database.tables(table_names, bids)
        full_tables = database.tables(table_names)
        # Read the cell table unfiltered, because its stored copy must cover all bids.
        tables = BidTables(
            spark,
            lambda name: (full_tables if name == CELLS else filtered_tables)[name],
        )
    elif args.csv:
        tables = csv_files.read_csv_tables(spark, args.source)
    else:
        tables = read_parquet_tables(spark, args.source)
    if args.product_lookup:
        tables = tables.using(
            service_products=csv_files.read_product_lookup(spark, args.product_lookup)
        )
    if args.caps:
        tables = tables.using(
            incentive_caps=csv_files.read_incentive_caps(spark, args.caps)
        )
    return tables.without_nan() if args.nan_as_null else tables


def _resolve_bid_list(spark: SparkSession, args: argparse.Namespace) -> BidList | None:
    return (
        materialize_bid_list(spark, spark.read.parquet(args.bid_table))
        if args.bid_table
        else args.bid
    )


def _resolve_rollout_digits(
    spark: SparkSession, args: argparse.Namespace
) -> Sequence[int]:
    return (
        csv_files.read_rollout_digits(spark, args.rollout)
        if args.rollout
        else ROLLOUT_DIGITS
    )


def _input_signature(args: argparse.Namespace) -> str:
    """Identify a run's inputs, so that an interrupted run is not resumed with different ones."""
    return repr(
        (
            args.source,
            args.csv,
            args.table,
            args.product_lookup,
            args.caps,
            args.nan_as_null,
        )
    )


def _cell_table_name(args: argparse.Namespace) -> str:
    return dict(args.table).get(CELLS, CELLS)


def _load_rules(path: str) -> Rules:
    try:
        with open(path, "rb") as file:
            config = tomllib.load(file)
        return Rules(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in config.items()
            }
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _run_etl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract, validate, transform, build features and write back, resuming an interrupted run."""
    bids = _resolve_bid_list(spark, args)
    etl_run = EtlRun(
        _load_source_tables(spark, args, bids),
        args.output,
        args.name,
        bids,
        origin=_input_signature(args),
        rules=args.rules,
        rollout_digits=_resolve_rollout_digits(spark, args),
        with_zones=args.with_zones,
        database=args.cells_to and _open_database(spark, args.cells_to, args),
        cell_table=_cell_table_name(args),
    )
    etl_run.run(args.stop_after)


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save a snapshot of the source tables, or refresh selected bids in an existing snapshot."""
    snapshot = Snapshot(spark, args.output)
    bids = _resolve_bid_list(spark, args)
    (snapshot.refresh if args.update else snapshot.save)(
        _load_source_tables(spark, args, bids), bids
    )


def _run_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the bids that differ between two snapshots to a table for use with --bid-table."""
    store = TableStore(spark, args.output)
    changed_bids = write_changed_bids(
        Snapshot(spark, args.older), Snapshot(spark, args.newer), store
    )
    log.info(
        "%d bids differ; they are listed in %s",
        changed_bids.count(),
        *store.folders(CHANGED_BIDS),
    )


def _run_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the pricing model's input from user-supplied header and line tables."""
    headers = spark.read.parquet(args.headers)
    lines = spark.read.parquet(args.lines)
    lookup = csv_files.read_product_lookup(spark, args.product_lookup)
    write_master_from_tables(
        headers, lines, lookup, TableStore(spark, args.output), args.rules
    )


def _run_master(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the pricing model's input, or upsert selected bids into it."""
    bids = _resolve_bid_list(spark, args)
    source = _load_source_tables(spark, args, bids)
    store = TableStore(spark, args.output)
    feature_types = (
        csv_files.read_feature_types(spark, args.feature_types)
        if args.feature_types
        else None
    )
    if args.update:
        upsert_master(
            source,
            store,
            bids,
            args.rules,
            with_zones=args.with_zones,
            feature_types=feature_types,
        )
    else:
        write_master(
            source.for_bids(bids),
            store,
            args.rules,
            with_zones=args.with_zones,
            feature_types=feature_types,
        )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the model's recommendations into a database's cell table, or into a stored copy."""
    bids = _resolve_bid_list(spark, args)
    rollout_digits = _resolve_rollout_digits(spark, args)
    source = _load_source_tables(spark, args, bids)
    if _is_jdbc_url(args.output):
        publish_to_database(
            source.for_bids(bids),
            _open_database(spark, args.output, args),
            _cell_table_name(args),
            rollout_digits,
        )
    else:
        publish_to_store(
            source, TableStore(spark, args.output), rollout_digits, bids=bids
        )


def _run_surcharges(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a copy of the cell table with surcharges set from the model output or a breaks file."""
    publish_surcharges(
        _load_source_tables(spark, args),
        args.breaks,
        TableStore(spark, args.output),
        _resolve_rollout_digits(spark, args),
    )


def _run_reprice(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the pipeline end to end with the built-in pricing model."""
    options = {
        "origin": _input_signature(args),
        "rules": args.rules,
        "rollout_digits": _resolve_rollout_digits(spark, args),
    }
    reprice_and_publish(
        _load_source_tables(spark, args), args.output, args.name, **options
    )


def _run_load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a directory of CSV exports into tables, one per file."""
    sink = (
        _open_database(spark, args.output, args)
        if _is_jdbc_url(args.output)
        else Warehouse(spark, args.output)
    )
    log.info(
        "loaded %s",
        ", ".join(csv_files.ingest_csv_dir(spark, args.source, sink)) or "nothing",
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables."""
    result = discover_queries()[args.query](spark, args.source)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    database_options = argparse.ArgumentParser(add_help=False)
    database_options.add_argument(
        "--max-connections",
        type=int,
        default=Connection.max_connections,
        metavar="N",
        help="per database table",
    )

    table_options = argparse.ArgumentParser(add_help=False, parents=[database_options])
    table_options.add_argument("source", help="folder or JDBC URL of the source tables")
    table_options.add_argument("output", help="where to write")
    table_options.add_argument(
        "--csv", action="store_true", help="the folder holds CSV exports, not Parquet"
    )
    table_options.add_argument(
        "--nan-as-null",
        action="store_true",
        help="the source writes missing numbers as NaN",
    )
    table_options.add_argument(
        "--product-lookup", metavar="CSV", help="use this file as the product lookup"
    )
    table_options.add_argument(
        "--caps", metavar="CSV", help="use this file as the cap table"
    )
    table_options.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="its database name",
    )

    bid_options = argparse.ArgumentParser(add_help=False)
    bid_filter_group = bid_options.add_mutually_exclusive_group()
    bid_filter_group.add_argument(
        "--bid", action="append", help="process only this bid; may be repeated"
    )
    bid_filter_group.add_argument(
        "--bid-table",
        metavar="PARQUET",
        help="process only the bids listed in this table",
    )

    update_options = argparse.ArgumentParser(add_help=False)
    update_options.add_argument(
        "--update",
        action="store_true",
        help="replace the listed bids and keep the others",
    )
    rule_options = argparse.ArgumentParser(add_help=False)
    rule_options.add_argument(
        "--rules",
        type=_load_rules,
        default=DEFAULT_RULES,
        metavar="TOML",
        help="changed rules",
    )
    zone_options = argparse.ArgumentParser(add_help=False)
    zone_options.add_argument(
        "--with-zones", action="store_true", help="fill the weight and zone shares"
    )
    rollout_options = argparse.ArgumentParser(add_help=False)
    rollout_options.add_argument(
        "--rollout",
        metavar="CSV",
        help="which last digits of bid numbers are switched on",
    )
    name_options = argparse.ArgumentParser(add_help=False)
    name_options.add_argument(
        "--name", help="name the run, so that it is not done again once it has finished"
    )

    parser = argparse.ArgumentParser(
        prog="bidlens", description="Prepare and price parcel contract bids."
    )
    parser.add_argument("-q", "--quiet", action="store_true", help="log warnings only")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    etl_parser = add_command(
        "etl",
        _run_etl,
        table_options,
        bid_options,
        rule_options,
        zone_options,
        rollout_options,
        name_options,
    )
    etl_parser.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    etl_parser.add_argument(
        "--cells-to",
        metavar="URL",
        help="update the cells of this database instead of storing a copy",
    )
    add_command("extract", _run_extract, table_options, bid_options, update_options)
    master_parser = add_command(
        "master",
        _run_master,
        table_options,
        bid_options,
        update_options,
        rule_options,
        zone_options,
    )
    master_parser.add_argument(
        "--feature-types", metavar="CSV", help="convert to the model's declared types"
    )
    add_command("publish", _publish, table_options, bid_options, rollout_options)
    surcharges_parser = add_command(
        "surcharges", _run_surcharges, table_options, rollout_options
    )
    surcharges_parser.add_argument(
        "breaks", help="CSV file with the columns Type, Breaks and Incentive"
    )
    add_command(
        "reprice",
        _run_reprice,
        table_options,
        rule_options,
        rollout_options,
        name_options,
    )

    changes_parser = add_command("changes", _run_changes)
    changes_parser.add_argument("older", help="folder of the older snapshot")
    changes_parser.add_argument("newer", help="folder of the newer snapshot")
    changes_parser.add_argument("output", help="where to write")

    features_parser = add_command("features", _run_features, rule_options)
    features_parser.add_argument("headers", help="Parquet table of bid headers")
    features_parser.add_argument("lines", help="Parquet table of service lines")
    features_parser.add_argument(
        "product_lookup", help="CSV file of products by service codes"
    )
    features_parser.add_argument("output", help="where to write")

    load_parser = add_command("load-csv", _run_load_csv, database_options)
    load_parser.add_argument("source", help="folder of CSV exports")
    load_parser.add_argument("output", help="folder or JDBC URL to load them into")

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("query", choices=discover_queries(), metavar="QUERY")
    query_parser.add_argument("source", help="folder of the source tables")
    query_parser.add_argument(
        "--output",
        help="write Parquet to this new folder instead of showing the first rows",
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query)}"
        for name, query in discover_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "update", False) and not (args.bid or args.bid_table):
        parser.error("--update needs --bid or --bid-table")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    args.job(build_session(), args)
