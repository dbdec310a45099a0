"""Command-line interface with one subcommand per job. Cluster settings come from ``spark-submit`` or Spark defaults."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesmill.core.lookups import Lookups, stage_products
from salesmill.core.transactions import CleaningRules
from salesmill.functions.numbers import CommaMode
from salesmill.functions.times import STANDARD_FORMAT
from salesmill.incremental.customers import correct_customers, load_customers
from salesmill.incremental.outputs import publish_warehouse
from salesmill.incremental.transactions import load_feed
from salesmill.incremental.warehouse import Warehouse
from salesmill.jobs import raw_folder
from salesmill.jobs.delivered import check_delivery, stage_delivered_files
from salesmill.jobs.partners import stage_partner_feeds
from salesmill.jobs.refresh import PHASES, DailyRun
from salesmill.jobs.stage import write_quarantine
from salesmill.plans.catalog import all_queries
from salesmill.schemas import CUSTOMER_FIELDS, TRANSACTION_FIELDS
from salesmill.session import build_session
from salesmill.sources import files
from salesmill.sources.csv_tables import read_csv_in_order
from salesmill.sources.delivered_files import DeliveredFiles
from salesmill.streaming import delivered, monitors, transactions
from salesmill.streaming.batches import StreamOptions, read_line_stream

Command = Callable[[SparkSession, argparse.Namespace], None]

STREAM_JOBS = (
    "warehouse",
    "staging",
    "facts",
    "agg_daily",
    "quality_counts",
    "rolling_sales",
    "alerts",
)

_PATH_HELP = {
    "raw": "folder of the raw CSV feeds",
    "staging": "folder of the staged tables",
    "output": "folder of the published outputs and reports",
    "warehouse": "folder of the incrementally kept tables",
    "inbox": "folder in which files arrive",
    "landing": "folder of the landing tables",
    "checkpoint": "folder in which the stream saves its progress",
    "lines": "CSV file or folder of new transaction lines",
    "updates": "CSV file or folder of whole customer records, later ones last",
    "data": "a raw folder, or a folder of the feeds as <name>.parquet",
}


def _build_cleaning_rules(args: argparse.Namespace) -> CleaningRules:
    formats = tuple(args.timestamp_layout or [STANDARD_FORMAT])
    return CleaningRules(
        formats,
        formats,
        args.commas,
        order_column=args.order_column,
        type_extras=args.type_extras,
    )


def _load_lookups(
    spark: SparkSession, args: argparse.Namespace, warehouse: Warehouse
) -> Lookups:
    """Load products and regions from the raw folder, and customers from the warehouse (seeded from the raw folder)."""
    load_customers(
        warehouse,
        raw_folder.read_customers(spark, args.raw),
        _build_cleaning_rules(args),
    )
    products_df = stage_products(raw_folder.read_products(spark, args.raw))
    return Lookups(
        products_df,
        warehouse.customers.read(),
        raw_folder.read_region_lookup(spark, args.raw),
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild staging, the outputs and the reports from the raw folder."""
    rules = (
        raw_folder.with_inferred_formats(spark, args.raw, _build_cleaning_rules(args))
        if args.guess_layouts
        else _build_cleaning_rules(args)
    )
    run = DailyRun(
        spark,
        args.raw,
        args.staging,
        args.output,
        rules,
        retry_delay=args.retry_delay,
        compress=args.compress,
    )
    counts = (
        {args.only: run.run_phase(args.only)} if args.only else run.run(args.resume)
    )
    print(json.dumps(counts, indent=2))


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the transaction lines that staging drops, each with its reason."""
    raw_df = raw_folder.read_transactions(spark, args.raw, args.order_column)
    rejected_df = write_quarantine(raw_df, args.staging, _build_cleaning_rules(args))
    print(f"{rejected_df.count()} lines quarantined")


def _check_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a folder of delivered transaction files and infer their column types; fail if one is not loadable."""
    validation_df = check_delivery(
        DeliveredFiles.from_folder(spark, args.inbox), args.staging
    )
    if n_rejected := validation_df.filter("NOT loadable").count():
        raise SystemExit(
            f"{n_rejected} of {validation_df.count()} files lack a required column"
        )
    print(f"All {validation_df.count()} files can be loaded")


def _stage_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage a folder of delivered transaction files with differing layouts."""
    delivery = DeliveredFiles.from_folder(spark, args.inbox)
    rates_df = raw_folder.read_rates(spark, args.raw)
    extra_columns = delivery.extra_columns() if args.type_extras else ()
    print(
        f"{stage_delivered_files(delivery, rates_df, args.staging, _build_cleaning_rules(args), extra_columns).count()} transactions staged"
    )


def _stage_partners(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage transaction lines with a partner column, finding each partner's time layout from its values."""
    raw_df = read_csv_in_order(
        spark, args.lines, ["partner", *TRANSACTION_FIELDS], args.order_column
    )
    staged_df = stage_partner_feeds(
        raw_df,
        raw_folder.read_rates(spark, args.raw),
        args.staging,
        _build_cleaning_rules(args),
    )
    print(f"{staged_df.count()} transactions staged")


def _load_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new transaction lines into the warehouse's staged table, facts and daily aggregate."""
    warehouse = Warehouse(spark, args.warehouse)
    raw_df = read_csv_in_order(spark, args.lines, TRANSACTION_FIELDS, args.order_column)
    rates_df = raw_folder.read_rates(spark, args.raw)
    load_feed(
        warehouse,
        args.name,
        raw_df,
        rates_df,
        _load_lookups(spark, args, warehouse),
        _build_cleaning_rules(args),
    )
    print(f"Feed {args.name} holds {warehouse.staged(args.name).count()} transactions")


def _correct_customers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply customer updates to the warehouse and restate the facts and daily totals that they change."""
    warehouse = Warehouse(spark, args.warehouse)
    updates_df = read_csv_in_order(
        spark, args.updates, CUSTOMER_FIELDS, args.order_column
    )
    correct_customers(
        warehouse,
        args.name,
        updates_df,
        _load_lookups(spark, args, warehouse),
        _build_cleaning_rules(args),
    )
    print(f"Customer updates {args.name} are applied")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the outputs and the reports with those of the warehouse, without a rebuild."""
    print(
        json.dumps(
            publish_warehouse(
                Warehouse(spark, args.warehouse), args.output, args.compress
            ),
            indent=2,
        )
    )


def _start_stream(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    options = StreamOptions(args.checkpoint, args.interval, _build_cleaning_rules(args))
    stream_df = read_line_stream(spark, args.inbox, args.max_files_per_batch)
    rates_df = raw_folder.read_rates(spark, args.raw)
    warehouse = Warehouse(spark, args.warehouse)
    path = files.join_path(args.warehouse, args.job)
    match args.job:
        case "warehouse":
            return transactions.stream_warehouse(
                stream_df,
                rates_df,
                _load_lookups(spark, args, warehouse),
                warehouse,
                options,
            )
        case "staging":
            return transactions.stream_staging(
                stream_df, rates_df, transactions.staged_table(spark, path), options
            )
        case "facts":
            return transactions.stream_facts(
                stream_df,
                rates_df,
                _load_lookups(spark, args, warehouse),
                warehouse,
                options,
            )
        case "agg_daily":
            return transactions.stream_agg_daily(
                stream_df,
                rates_df,
                _load_lookups(spark, args, warehouse),
                warehouse,
                options,
            )
        case "quality_counts":
            return monitors.stream_quality_counts(
                stream_df, monitors.quality_table(spark, path), options
            )
        case "rolling_sales":
            return monitors.stream_rolling_sales(
                stream_df, rates_df, monitors.rolling_sales_table(spark, path), options
            )
        case "alerts":
            return monitors.stream_outlier_alerts(
                stream_df,
                rates_df,
                warehouse,
                monitors.alerts_table(spark, path),
                options,
            )
    raise ValueError(f"No such streaming job: {args.job}")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the warehouse, or one table in it, current from the Parquet files of raw lines that arrive in the inbox."""
    _start_stream(spark, args).awaitTermination()


def _land_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the records of the CSV files that arrive in the inbox to the landing table, each file once."""
    options = StreamOptions(args.checkpoint, args.interval)
    delivered.stream_folder(
        spark, args.inbox, delivered.LandingZone(spark, args.landing), options
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one ready-made query, and show its first rows or save all of them."""
    result_df = all_queries()[args.name].run(spark, args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def _add_cleaning_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--commas",
        type=CommaMode,
        choices=list(CommaMode),
        default=CommaMode.THOUSANDS,
        help="what a comma in an amount means; the default, thousands, reads 12,50 as 1250",
    )
    parser.add_argument(
        "--timestamp-layout",
        action="append",
        help=f"repeatable; by default {STANDARD_FORMAT}",
    )
    parser.add_argument(
        "--order-column",
        help="numeric CSV column that orders the lines; by default their place does",
    )
    parser.add_argument(
        "--type-extras",
        action="store_true",
        help="stage extra columns of numbers as numbers",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``command`` to its handler function."""
    parser = argparse.ArgumentParser(
        prog="salesmill", description="Sales analytics jobs on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_subcommand(
        name: str,
        command: Command,
        *path_options: str,
        with_cleaning_options: bool = True,
    ) -> argparse.ArgumentParser:
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_HELP[option]
            )
        if with_cleaning_options:
            _add_cleaning_options(subparser)
        return subparser

    refresh_parser = add_subcommand("refresh", _refresh, "raw", "staging", "output")
    refresh_parser.add_argument(
        "--guess-layouts",
        action="store_true",
        help="find each feed's time layout from its values",
    )
    refresh_parser.add_argument(
        "--retry-delay",
        type=float,
        default=60,
        help="seconds before a failed phase is retried",
    )
    phase_group = refresh_parser.add_mutually_exclusive_group()
    phase_group.add_argument(
        "--resume",
        action="store_true",
        help="skip the phases that a stopped run had finished",
    )
    phase_group.add_argument(
        "--only", choices=PHASES, help="run this phase alone, once"
    )

    add_subcommand("quarantine", _quarantine, "raw", "staging")
    add_subcommand(
        "check-files", _check_files, "inbox", "staging", with_cleaning_options=False
    )
    add_subcommand("stage-files", _stage_files, "inbox", "raw", "staging")
    add_subcommand("stage-partners", _stage_partners, "lines", "raw", "staging")
    publish_parser = add_subcommand(
        "publish", _publish, "warehouse", "output", with_cleaning_options=False
    )
    for output_parser in (refresh_parser, publish_parser):
        output_parser.add_argument(
            "--compress",
            action="store_true",
            help="store the CSV outputs as gzip files",
        )
    for incremental_parser in (
        add_subcommand("load-feed", _load_feed, "lines", "raw", "warehouse"),
        add_subcommand(
            "correct-customers", _correct_customers, "updates", "raw", "warehouse"
        ),
    ):
        incremental_parser.add_argument(
            "--name",
            required=True,
            help="identifies this input; a name is applied only once",
        )

    stream_parser = add_subcommand(
        "stream", _stream, "inbox", "raw", "warehouse", "checkpoint"
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--max-files-per-batch",
        type=int,
        help="by default a batch takes all files that wait",
    )
    for job_parser in (
        stream_parser,
        add_subcommand(
            "land-files",
            _land_files,
            "inbox",
            "landing",
            "checkpoint",
            with_cleaning_options=False,
        ),
    ):
        job_parser.add_argument(
            "--interval",
            help="time between batches, such as '1 minute'; by default catch up and stop",
        )

    query_parser = add_subcommand("query", _query, "data", with_cleaning_options=False)
    query_parser.add_argument(
        "name",
        choices=all_queries(),
        metavar="NAME",
        help="one of those that 'queries' lists",
    )
    query_parser.add_argument(
        "--save", help="new folder to write the result to as Parquet"
    )
    subcommands.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand in ``argv``, which defaults to the command-line arguments."""
    args = build_parser().parse_args(argv)
    if args.command is None:
        print(
            "\n".join(
                f"{name}: {query.purpose}" for name, query in all_queries().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesmill").setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session(), args)
