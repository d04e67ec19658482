"""Command-line interface, with one subcommand for each scheduled or ad hoc job."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from binderlake.plans.dashboard.publish import run_daily_pipeline, write_dashboard
from binderlake.plans.dumps.records import COMPRESSIONS, split_dump
from binderlake.plans.warehouse import maintenance
from binderlake.plans.warehouse.append import append_in_batches
from binderlake.plans.warehouse.database import copy_database
from binderlake.plans.warehouse.feed import merge_feed
from binderlake.plans.warehouse.refresh import Refresh
from binderlake.plans.warehouse.repair import repair_tables
from binderlake.plans.warehouse.staging import stage_load
from binderlake.registry import all_plans
from binderlake.schemas import DUMP_TABLES, WAREHOUSE_TABLES, schema_of
from binderlake.session import build_session, require_settings
from binderlake.sources.database import BATCH_ROWS, Database
from binderlake.sources.dumps import read_documents, read_dumps, stream_documents
from binderlake.sources.metastore import CatalogTables
from binderlake.sources.records import stream_records
from binderlake.sources.store import TableStore
from binderlake.sources.tables import Source, Tables, open_tables
from binderlake.streaming import daily, dumps, ingest, prices, repricing
from binderlake.streaming.runner import stream_table

# Passed instead of a path to select the database configured in the JDBC settings.
DATABASE_LOCATION = "database"
# Prefix that marks a location as a Spark catalog namespace.
NAMESPACE_PREFIX = "namespace:"

# Maximum micro-batch input size per cluster core, so a backlog is processed in bounded batches.
BATCH_BYTES_PER_CORE = 256 * 2**20

# Maps each streaming job name to its function and input table.
STREAMS = {
    "first_printings": (dumps.keep_first_printings, "catalog_files"),
    "current_prices": (dumps.keep_current_prices, "price_files"),
    "latest_prices": (prices.keep_latest_prices, "card_price"),
    "weekly_volatility": (prices.keep_weekly_volatility, "card_price"),
    "quotes": (ingest.keep_quotes, "quote_feed"),
    "store_activity": (ingest.keep_store_activity, "quote_feed"),
    "daily_prices": (daily.keep_daily_prices, "quote_feed"),
    "quote_jumps": (repricing.keep_quote_jumps, "quote_feed"),
    "repricing_sessions": (repricing.keep_repricing_sessions, "quote_feed"),
}

_ARGUMENTS = {
    "--catalog": {
        "required": True,
        "help": "the catalog dump: a JSON file, a folder of them, records or an archive",
    },
    "--prices": {"required": True, "help": "the price dump, likewise"},
    "--dump": {
        "required": True,
        "help": "either dump: a JSON file of any size, a folder of them, or an archive",
    },
    "--skip-unreadable": {
        "action": "store_true",
        "help": "leave out damaged documents instead of failing",
    },
    "--feed": {
        "help": "a Parquet table of live quotes, whose daily prices fill the days that no dump covers"
    },
    "--warehouse": {
        "required": True,
        "help": f"the folder of the warehouse; to refresh, also '{DATABASE_LOCATION}'",
    },
    "--source": {
        "required": True,
        "help": f"a data folder, a table store, '{DATABASE_LOCATION}' or '{NAMESPACE_PREFIX}NAME'",
    },
    "--target": {"required": True, "help": "where to store the result"},
    "--run-id": {"help": "a name for this run, under which it resumes after a stop"},
    "--strict": {
        "action": "store_true",
        "help": "fail on any violation instead of quarantining rows",
    },
    "--min-share": {
        "type": float,
        "default": 0.0,
        "help": "fail if a table would shrink below this share, like 0.9",
    },
    "--compression": {"choices": COMPRESSIONS, "default": "none"},
    "--records": {
        "action": "store_true",
        "help": "the inbox gets folders from 'split' instead of JSON files",
    },
    "--keyword-terms": {
        "help": "a Parquet table of terms to use instead of the built-in ones"
    },
    "--days": {
        "type": int,
        "default": maintenance.WINDOW_DAYS,
        "help": "how many days stay live",
    },
    "--table": {"default": "card_price", "choices": WAREHOUSE_TABLES},
    "--work-dir": {
        "help": "a shared folder for an append, or for the refresh of a database; pass it again to resume"
    },
    "--batch-rows": {"type": int, "default": BATCH_ROWS},
    "--namespace": {
        "required": True,
        "help": "a namespace of Spark's catalog without these tables",
    },
    "--buckets": {
        "type": int,
        "required": True,
        "help": "enough for a bucket of prices to suit one task",
    },
    "job": {"choices": STREAMS},
    "--inbox": {"required": True, "help": "the folder in which input files arrive"},
    "--every": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
    "--cards": {"help": "for weekly_volatility, the source of card_mana"},
    "plan": {"help": "a name that the 'plans' command lists"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a further argument of the plan, such as k=10 or target=lake/audit",
    },
    "--output": {
        "help": "a new folder for the whole result as Parquet; without it the first rows are shown"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("binderlake").setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="binderlake",
        description="Trading-card catalog and price analytics on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    refresh_args = (
        "--catalog",
        "--prices",
        "--warehouse",
        "--run-id",
        "--strict",
        "--min-share",
        "--work-dir",
    )
    add_command("daily", _run_daily, *refresh_args, "--target", "--keyword-terms")
    add_command("refresh", _run_refresh, *refresh_args)
    add_command(
        "split", _run_split, "--dump", "--target", "--skip-unreadable", "--compression"
    )
    add_command("merge", _run_merge, "--catalog", "--prices", "--warehouse", "--feed")
    add_command("repair", _run_repair, "--warehouse")
    add_command("roll", _run_roll, "--prices", "--warehouse", "--days")
    add_command("dashboard", _run_dashboard, "--source", "--target", "--keyword-terms")
    add_command("export", _run_export, "--source")
    add_command("import", _run_import, "--target")
    add_command("bucket", _run_bucket, "--source", "--namespace", "--buckets")
    add_command(
        "append",
        _run_append,
        "--source",
        "--target",
        "--work-dir",
        "--table",
        "--batch-rows",
    )
    add_command(
        "stream",
        _run_stream,
        "job",
        "--inbox",
        "--target",
        "--every",
        "--cards",
        "--records",
    )
    add_command("query", _run_query, "plan", "--source", "--set", "--output")
    add_command("plans", _list_plans)
    add_command("unused", _list_unused_folders, "--target")
    return parser


def _run_daily(options: Namespace) -> None:
    """Refresh the warehouse, then publish the dashboard's data."""
    spark = _get_or_create_session()
    locations = (
        options.catalog,
        options.prices,
        _resolve_warehouse(spark, options),
        options.target,
    )
    run_daily_pipeline(
        spark,
        *locations,
        keyword_terms=_read_keyword_terms(spark, options),
        **_get_refresh_settings(options),
    )


def _run_refresh(options: Namespace) -> None:
    """Rebuild the four warehouse tables from the dumps."""
    spark = _get_or_create_session()
    locations = (options.catalog, options.prices, _resolve_warehouse(spark, options))
    Refresh(spark, *locations, **_get_refresh_settings(options)).run()


def _run_split(options: Namespace) -> None:
    """Split a dump into a new folder of JSON Lines files for downstream jobs to read instead."""
    settings = {
        "skip_unreadable": options.skip_unreadable,
        "compression": options.compression,
    }
    split_dump(_get_or_create_session(), options.dump, options.target, **settings)


def _run_merge(options: Namespace) -> None:
    """Merge the dumps, and optionally the live feed, into an existing warehouse, keeping its history."""
    spark = _get_or_create_session()
    store = _open_existing_warehouse(spark, options)
    staged_load = stage_load(*read_dumps(spark, options.catalog, options.prices))
    if options.feed:
        quotes_df = spark.read.schema(schema_of("quote_feed")).parquet(options.feed)
        merge_feed(
            store,
            staged_load,
            quotes_df,
            also=maintenance.build_merged_card_tables(store, staged_load),
        )
    else:
        maintenance.merge_load(store, staged_load)


def _run_repair(options: Namespace) -> None:
    """Quarantine a warehouse's duplicate rows, conflicting prices and rows that reference unknown cards."""
    repair_tables(_open_existing_warehouse(_get_or_create_session(), options))


def _run_roll(options: Namespace) -> None:
    """Move the prices that are older than the dump's window to the archive table."""
    spark = _get_or_create_session()
    dump_tables = {"price_files": read_documents(spark, options.prices)}
    maintenance.roll_price_window(
        spark, dump_tables, options.warehouse, days=options.days
    )


def _run_dashboard(options: Namespace) -> None:
    """Publish the dashboard's data from a warehouse."""
    spark = _get_or_create_session()
    write_dashboard(
        spark,
        _open_source_tables(spark, options.source),
        options.target,
        _read_keyword_terms(spark, options),
    )


def _run_export(options: Namespace) -> None:
    """Export the four warehouse tables to the database, replacing the existing tables in a single swap."""
    spark = _get_or_create_session()
    print(
        Database.from_settings(spark).replace_warehouse(
            _open_source_tables(spark, options.source)
        )
    )


def _run_import(options: Namespace) -> None:
    """Import the four database tables into a folder, provided the copy passes validation."""
    copy_database(Database.from_settings(_get_or_create_session()), options.target)


def _run_bucket(options: Namespace) -> None:
    """Copy a warehouse into bucketed tables, so per-card analyses avoid a shuffle."""
    spark = _get_or_create_session()
    CatalogTables(spark, options.namespace).add_bucketed(
        _open_source_tables(spark, options.source), options.buckets
    )


def _run_append(options: Namespace) -> None:
    """Append a table to a folder or to 'database' in bounded batches."""
    require_settings(work_dir=options.work_dir)
    spark = _get_or_create_session()
    target = (
        Database.from_settings(spark)
        if options.target == DATABASE_LOCATION
        else TableStore(spark, options.target)
    )
    source_df = _open_source_tables(spark, options.source)[options.table]
    append_in_batches(
        source_df,
        target,
        options.table,
        options.work_dir,
        batch_rows=options.batch_rows,
    )


def _run_stream(options: Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in a folder."""
    spark = _get_or_create_session()
    job, table = STREAMS[options.job]
    static_tables = {}
    if job is prices.keep_weekly_volatility:
        require_settings(cards=options.cards)
        static_tables["card_mana"] = _open_source_tables(spark, options.cards)[
            "card_mana"
        ]
    reader_options = {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }
    if table in DUMP_TABLES:
        stream_df = (stream_records if options.records else stream_documents)(
            spark, options.inbox, **reader_options
        )
    else:
        stream_df = stream_table(spark, options.inbox, table, **reader_options)
    job(stream_df, options.target, options.every, **static_tables).awaitTermination()


def _run_query(options: Namespace) -> None:
    """Run one plan."""
    if options.plan not in all_plans():
        raise SystemExit(f"There is no plan {options.plan!r}; see 'binderlake plans'.")
    spark = _get_or_create_session()
    source = _resolve_source(spark, options.source)
    result_df = all_plans()[options.plan](
        spark, source, **dict(map(_parse_key_value, options.set))
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _list_plans(_: Namespace) -> None:
    """List all plans."""
    for name, plan in all_plans().items():
        print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")


def _list_unused_folders(options: Namespace) -> None:
    """List the folders in a table store that its latest version does not reference."""
    for folder in TableStore(_get_or_create_session(), options.target).unused_folders():
        print(folder)


def _parse_key_value(setting: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, _, raw_value = setting.partition("=")
    try:
        return name, json.loads(raw_value)
    except ValueError:
        return name, raw_value


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _resolve_warehouse(spark: SparkSession, options: Namespace) -> str | Database:
    return (
        Database.from_settings(spark)
        if options.warehouse == DATABASE_LOCATION
        else options.warehouse
    )


def _get_refresh_settings(options: Namespace) -> dict[str, object]:
    return {
        name: getattr(options, name)
        for name in ("run_id", "strict", "min_share", "work_dir")
    }


def _open_existing_warehouse(spark: SparkSession, options: Namespace) -> TableStore:
    store = TableStore(spark, options.warehouse)
    if not all(table in store for table in WAREHOUSE_TABLES):
        raise SystemExit(
            f"There is no warehouse in {options.warehouse}; run 'binderlake refresh' first."
        )
    return store


def _resolve_source(spark: SparkSession, location: str) -> Source:
    if location == DATABASE_LOCATION:
        return Database.from_settings(spark)
    return (
        CatalogTables(spark, location.removeprefix(NAMESPACE_PREFIX))
        if location.startswith(NAMESPACE_PREFIX)
        else location
    )


def _open_source_tables(spark: SparkSession, location: str) -> Tables:
    return open_tables(spark, _resolve_source(spark, location))


def _read_keyword_terms(spark: SparkSession, options: Namespace) -> DataFrame | None:
    path = options.keyword_terms
    return (
        None
        if path is None
        else spark.read.schema(schema_of("keyword_terms")).parquet(path)
    )
