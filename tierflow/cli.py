"""The command line: one subcommand per job that a scheduler or an operator would start."""

import argparse
import importlib
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tierflow.errors import TierflowError
from tierflow.functions.orders import UNIT_PRICE
from tierflow.operators.bounded import create_local_df
from tierflow.operators.versions import APPEND, REPLACE, Version
from tierflow.plans.history import latest_loads, load_history, print_latest_loads
from tierflow.plans.ingest.bronze import (
    ORDERS,
    PRODUCTS,
    Feed,
    load_bronze,
    read_deliveries,
)
from tierflow.plans.ingest.fetch import fetch_json
from tierflow.plans.ingest.fixed_schema import load_text_records
from tierflow.plans.ingest.recovery import recover_missing_pages
from tierflow.plans.layers.daily import run_daily_pipeline
from tierflow.plans.layers.gold import DEVELOPMENT, sync_warehouse
from tierflow.plans.layers.silver import backfill_silver, load_pending, silver_table
from tierflow.plans.marts.customers import customer_summary
from tierflow.plans.marts.sales import daily_revenue, order_totals
from tierflow.plans.upkeep.compaction import TARGET_FILE_BYTES, compact_table
from tierflow.plans.upkeep.erasure import erase_customers
from tierflow.plans.upkeep.expiry import expire_versions
from tierflow.plans.upkeep.landed_erasure import erase_landed_responses
from tierflow.plans.upkeep.reload import restore_table
from tierflow.plans.upkeep.widening import widen_field_types
from tierflow.schemas import (
    BRONZE_ORDERS,
    BRONZE_POSTS,
    GOLD_CUSTOMERS,
    GOLD_DAILY_REVENUE,
    GOLD_ORDER_TOTALS,
    GOLD_ORDERS,
    REQUEST_SCHEMA,
    SILVER_ORDERS,
    BRONZE_POST_SCHEMA,
)
from tierflow.sources.http import HttpTransport
from tierflow.sources.landing import landed_responses
from tierflow.sources.load_log import LoadReport, new_load_id
from tierflow.sources.named import NamedLake
from tierflow.sources.tables import Lake, Table
from tierflow.sources.warehouse import Warehouse

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierflow").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tierflow {arguments.command}").getOrCreate()
    try:
        arguments.run(spark, arguments)
    except TierflowError as error:
        print(f"tierflow {arguments.command}: {error}", file=sys.stderr)
        return 1
    return 0


def bronze(spark: SparkSession, arguments: Arguments) -> None:
    """Load one feed's responses into its bronze table."""
    lake = _lake(spark, arguments)
    feed = {known.name: known for known in (ORDERS, PRODUCTS)}.get(
        arguments.feed, Feed(arguments.feed)
    )
    table = lake.table(f"bronze_{feed.name}", location=arguments.location)
    report = load_bronze(
        _load_responses(lake, feed.name, arguments),
        feed,
        table,
        lake.landing_zone,
        run_dates=arguments.run_date,
        mode=REPLACE if arguments.replace else APPEND,
        strict=arguments.strict,
    )
    print(f"{table.name}: {report}")


def posts(spark: SparkSession, arguments: Arguments) -> None:
    """Append flat posts to their bronze table, whose all-text schema is fixed."""
    lake = _lake(spark, arguments)
    table = lake.table(BRONZE_POSTS, BRONZE_POST_SCHEMA)
    responses = _load_responses(lake, "posts", arguments)
    print(
        f"{table.name}: {load_text_records(responses, 'posts', table, lake.landing_zone, strict=arguments.strict)}"
    )


def silver(spark: SparkSession, arguments: Arguments) -> None:
    """Turn the bronze loads that silver lacks into order lines."""
    lake = _lake(spark, arguments)
    source, target = _get_bronze_and_silver_tables(lake, arguments)
    report = load_pending(
        lake.source(source),
        target,
        unit_price=arguments.unit_price,
        strict=arguments.strict,
    )
    print(f"{target.name}: {report}")


def gold(spark: SparkSession, arguments: Arguments) -> None:
    """Bring a warehouse in step with silver, in production only."""
    lake = _lake(spark, arguments)
    source = silver_table(lake, arguments.silver_location)
    warehouse = _build_warehouse(arguments)
    if warehouse is None:
        raise TierflowError("name the warehouse with --format and --option")
    report = sync_warehouse(lake.source(source), warehouse, lake.log, arguments.env)
    print(
        f"{warehouse.name}: {report.logged}; {source.name} is at version {report.silver_version}"
    )
    _require_no_rejected_days(report.logged)


def daily(spark: SparkSession, arguments: Arguments) -> None:
    """Take the orders of one or more days through bronze, silver and gold."""
    lake = _lake(spark, arguments)
    report = run_daily_pipeline(
        _load_responses(lake, ORDERS.name, arguments),
        lake,
        arguments.run_date,
        arguments.env,
        rerun=arguments.rerun,
        warehouse=_build_warehouse(arguments),
        unit_price=arguments.unit_price,
        strict=arguments.strict,
    )
    for name, version in report.versions.items():
        print(
            f"{name}: at version {version}, {report.loaded[name].row_count} rows loaded"
        )
    _require_no_rejected_days(report.loaded[GOLD_ORDERS])


def recover(spark: SparkSession, arguments: Arguments) -> None:
    """Fetch the order pages again that never arrived, and top up bronze, silver and gold."""
    report = recover_missing_pages(
        spark.read.parquet(arguments.requests),
        HttpTransport(arguments.timeout),
        _lake(spark, arguments),
        arguments.env,
        pause_seconds=1,
        warehouse=_build_warehouse(arguments),
        unit_price=arguments.unit_price,
    )
    report.pages.groupBy("run_date", "recovered").count().orderBy(
        "run_date", "recovered"
    ).show(arguments.rows)


def marts(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild the order, day and customer tables from one version of bronze."""
    lake = _lake(spark, arguments)
    orders = read_deliveries(
        lake.existing_table(BRONZE_ORDERS, arguments.bronze_location)
    )
    contents = {
        GOLD_ORDER_TOTALS: order_totals(orders),
        GOLD_DAILY_REVENUE: daily_revenue(orders),
        GOLD_CUSTOMERS: customer_summary(orders, arguments.until),
    }
    for name, rows in contents.items():
        print(f"{name}: {lake.table(name, partition_by=None).overwrite(rows)}")


def backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Recompute a range of silver's load days from bronze."""
    source, target = _get_bronze_and_silver_tables(_lake(spark, arguments), arguments)
    report = backfill_silver(
        source, target, arguments.first, arguments.last, arguments.unit_price
    )
    print(f"{target.name}: {report}")


def latest(spark: SparkSession, arguments: Arguments) -> None:
    """Show every table's newest version."""
    log = _lake(spark, arguments).log.read()
    print_latest_loads(latest_loads(log, [BRONZE_ORDERS, SILVER_ORDERS, GOLD_ORDERS]))


def history(spark: SparkSession, arguments: Arguments) -> None:
    """Show a table's newest loads."""
    loads = load_history(_lake(spark, arguments).log.read(), arguments.table)
    loads.orderBy("version", "ingest_date", ascending=False).show(
        arguments.rows, truncate=False
    )


def restore(spark: SparkSession, arguments: Arguments) -> None:
    """Restore a table to an earlier version."""
    print(
        f"{arguments.table}: {restore_table(_get_table(spark, arguments), arguments.to)}"
    )


def compact(spark: SparkSession, arguments: Arguments) -> None:
    """Merge a table's small files."""
    moved = compact_table(_get_table(spark, arguments), arguments.target_bytes).loads
    print(
        f"{arguments.table}: {len({load.partition for load in moved})} partitions compacted"
    )


def widen(spark: SparkSession, arguments: Arguments) -> None:
    """Give integer fields of a table a wider type, and recover the values that did not fit."""
    types = {path: DataType.fromDDL(name) for path, name in arguments.field}
    print(
        f"{arguments.table}: {widen_field_types(_get_table(spark, arguments), types)}"
    )


def expire(spark: SparkSession, arguments: Arguments) -> None:
    """Retire data that no recent version needs. Fails, listing them, until its folders have been deleted."""
    _require_deleted(
        expire_versions(_get_table(spark, arguments), arguments.before).left_to_delete,
        "retired data",
    )


def erase(spark: SparkSession, arguments: Arguments) -> None:
    """Erase customers from every version of a table. Fails, listing them, until the old folders have been deleted."""
    requests = spark.read.parquet(arguments.customers)
    report = erase_customers(_get_table(spark, arguments), arguments.column, requests)
    _require_deleted(report.left_to_delete, "erased rows")


def erase_landed(spark: SparkSession, arguments: Arguments) -> None:
    """Erase customers from the landed responses. Fails, listing them, until the old folders have been deleted."""
    zone = landed_responses(spark, _lake(spark, arguments).landing_zone)
    report = erase_landed_responses(zone, spark.read.parquet(arguments.customers))
    _require_deleted(report.left_to_delete, "erased records")


def query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a ready-made query on a folder of input tables."""
    result = arguments.name(spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tierflow",
        description="JSON order feeds to bronze, silver and gold tables.",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *shared: Callable[[argparse.ArgumentParser], None]
    ) -> Callable:
        subparser = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for add_options in shared:
            add_options(subparser)
        return subparser.add_argument

    option = command(bronze, _root_option, _source_options, _strict_option)
    option("--feed", default=ORDERS.name)
    option("--location", help="folder of the table, if not under the root")
    option(
        "--replace",
        action="store_true",
        help="supersede the earlier loads of the run dates",
    )

    command(posts, _root_option, _source_options, _strict_option)
    command(silver, _root_option, _location_options, _price_option, _strict_option)
    command(gold, _root_option, _warehouse_options)(
        "--silver-location", help="if not under the root"
    )

    option = command(
        daily,
        _root_option,
        _source_options,
        _warehouse_options,
        _price_option,
        _strict_option,
    )
    option(
        "--rerun",
        action="store_true",
        help="replace days that are loaded already instead of skipping them",
    )

    option = command(
        recover, _root_option, _warehouse_options, _price_option, _rows_option
    )
    option(
        "--requests",
        required=True,
        help="Parquet table of the pages that the days should have",
    )
    option(
        "--timeout", type=float, default=HttpTransport.timeout, help="seconds per call"
    )

    option = command(marts, _root_option)
    option("--bronze-location", help="if not under the root")
    option(
        "--until",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="last day to grade customers on",
    )

    option = command(backfill, _root_option, _location_options, _price_option)
    option("--first", required=True, type=date.fromisoformat)
    option("--last", required=True, type=date.fromisoformat)

    command(latest, _root_option)
    command(history, _root_option, _rows_option)("table")

    option = command(restore, _root_option, _table_options)
    option("--to", required=True, type=_version, help="a load id, or a time in UTC")

    command(compact, _root_option, _table_options)(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES
    )

    option = command(widen, _root_option, _table_options)
    option(
        "--field",
        required=True,
        action="append",
        type=_key_value,
        metavar="PATH=TYPE",
        help="double or string",
    )

    option = command(expire, _root_option, _table_options)
    option(
        "--before",
        required=True,
        type=datetime.fromisoformat,
        help="versions from this UTC time on stay readable",
    )

    option = command(erase, _root_option, _table_options, _customers_option)
    option("--column", required=True, help="the table's customer column")

    command(erase_landed, _root_option, _customers_option)

    option = command(query, _rows_option)
    option("name", type=_query, help="as in marts.daily_revenue")
    option("--data-dir", required=True)
    option("--output", help="new Parquet folder for the result, instead of showing it")
    return parser


def _root_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--root",
        required=True,
        help="folder of the tables and their load log; any Hadoop URI",
    )
    parser.add_argument(
        "--namespace",
        help="keep the tables queryable by name in this namespace of the catalog",
    )


def _customers_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--customers", required=True, help="Parquet table with the column customer_id"
    )


def _source_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--url", action="append", help="a page to fetch; may be repeated"
    )
    source.add_argument("--requests", help="Parquet table of pages to fetch")
    source.add_argument(
        "--responses", help="Parquet table of responses that were fetched already"
    )
    parser.add_argument(
        "--run-date", action="append", type=date.fromisoformat, help="may be repeated"
    )
    parser.add_argument(
        "--timeout", type=float, default=HttpTransport.timeout, help="seconds per call"
    )


def _location_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--bronze-location", help="if not under the root")
    parser.add_argument("--silver-location", help="if not under the root")


def _warehouse_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--env", default=DEVELOPMENT, help="only 'prod' writes gold")
    parser.add_argument("--format", help="Spark data source of the warehouse")
    parser.add_argument(
        "--option", action="append", default=[], type=_key_value, metavar="KEY=VALUE"
    )
    parser.add_argument(
        "--replace-option",
        help="the connector's option for replacing days, such as replaceWhere",
    )


def _table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table")
    parser.add_argument("--location", help="folder of the table, if not under the root")


def _price_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--unit-price", type=float, default=UNIT_PRICE)


def _strict_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail on bad data instead of reporting it"
    )


def _rows_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")


def _key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _version(text: str) -> Version:
    return int(text) if text.isdigit() else datetime.fromisoformat(text)


def _query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"tierflow.queries.{module}"), function)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


def _load_responses(lake: Lake, feed: str, arguments: Arguments) -> DataFrame:
    """The responses of ``feed`` on the chosen run dates: from a table, or fetched now."""

    def read_chosen(path: str) -> DataFrame:
        rows = lake.spark.read.parquet(path).filter(F.col("feed") == feed)
        return (
            rows.filter(F.col("run_date").isin(arguments.run_date))
            if arguments.run_date
            else rows
        )

    if arguments.responses:
        return read_chosen(arguments.responses)
    requests = (
        read_chosen(arguments.requests)
        if arguments.requests
        else _build_url_requests(lake.spark, feed, arguments)
    )
    transport = HttpTransport(arguments.timeout)
    return fetch_json(
        requests, transport, lake.landing_zone, pause_seconds=1, strict=arguments.strict
    ).responses


def _build_url_requests(
    spark: SparkSession, feed: str, arguments: Arguments
) -> DataFrame:
    now = datetime.now(UTC).replace(tzinfo=None)
    run_date, *more_dates = arguments.run_date or [now.date()]
    if more_dates:
        raise TierflowError("pages given with --url belong to a single --run-date")
    pages = (
        (new_load_id(), feed, run_date, page, url, now)
        for page, url in enumerate(arguments.url, 1)
    )
    return create_local_df(spark, pages, REQUEST_SCHEMA)


def _require_deleted(folders: Sequence[str], content: str) -> None:
    if folders:
        print(*folders, sep="\n")
        raise TierflowError(
            f"the {len(folders)} folders listed are from earlier runs and still hold {content}"
        )


def _require_no_rejected_days(gold_report: LoadReport) -> None:
    if refused := gold_report.refused.get("days"):
        raise TierflowError(
            f"{refused} days have changed in silver, but the warehouse cannot replace days"
        )


def _lake(spark: SparkSession, arguments: Arguments) -> Lake:
    return (
        NamedLake(spark, arguments.root, arguments.namespace)
        if arguments.namespace
        else Lake(spark, arguments.root)
    )


def _get_bronze_and_silver_tables(
    lake: Lake, arguments: Arguments
) -> tuple[Table, Table]:
    return lake.table(BRONZE_ORDERS, location=arguments.bronze_location), silver_table(
        lake, arguments.silver_location
    )


def _get_table(spark: SparkSession, arguments: Arguments) -> Table:
    return _lake(spark, arguments).existing_table(arguments.table, arguments.location)


def _build_warehouse(arguments: Arguments) -> Warehouse | None:
    if arguments.format is None:
        return None
    return Warehouse(
        arguments.format,
        dict(arguments.option),
        replace_option=arguments.replace_option,
    )
