"""Command-line interface. Run ``python -m closebook``, or pass ``closebook/__main__.py`` to ``spark-submit``."""

import argparse
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from closebook import defaults, example
from closebook.distributed.checkpoints import new_checkpoint_path
from closebook.functions.dates import Period
from closebook.jobs import consolidation, history, reports
from closebook.jobs.loading import load_company_list
from closebook.plans.catalog import discover_queries
from closebook.session import build_session
from closebook.sources.tables import read_parquet, save_table, stream_table
from closebook.sources.vendor import read_payload_files
from closebook.streaming.catalog import FEED_JOBS


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if none is provided."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("closebook").setLevel(logging.INFO)
    options.run(spark or build_session(dict(options.conf)), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closebook", description="Spark jobs over daily closing prices."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, handler, add_options in [
        ("report", _run_report, _add_report_options),
        ("consolidate", _run_consolidate, _add_consolidate_options),
        ("store", _run_store_history, _add_history_options),
        ("merge", _run_merge, _add_merge_options),
        ("query", _run_query, _add_query_options),
        ("stream", _run_stream, _add_stream_options),
        ("example", _run_example, _add_output_option),
    ]:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        add_options(command)
        command.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", maxsplit=1)
    return key, value


def _add_output_option(command: argparse.ArgumentParser) -> None:
    command.add_argument("--output-dir", required=True)


def _add_report_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--companies", required=True, help="CSV with the header company_name,symbol"
    )
    command.add_argument("--aliases", help="Parquet table of ticker renames")
    command.add_argument(
        "--start-date", type=date.fromisoformat, default=defaults.REPORT_YEAR.start
    )
    command.add_argument(
        "--end-date", type=date.fromisoformat, default=defaults.REPORT_YEAR.end
    )
    source_group = command.add_mutually_exclusive_group()
    source_group.add_argument(
        "--price-files", help="price CSV files; all their dates count"
    )
    source_group.add_argument(
        "--stored",
        help="the output folder of store, merge or consolidate; all its dates count",
    )
    source_group.add_argument(
        "--landing-dir",
        help="answers landed by a download; only the dates asked for count",
    )
    source_group.add_argument(
        "--payload-dir",
        help="answers saved as symbol=NAME/*.json; only the dates asked for count",
    )
    _add_output_option(command)
    command.add_argument(
        "--leftover-strategy",
        choices=defaults.LEFTOVER_STRATEGIES,
        default=defaults.CHEAPEST_FIRST,
    )
    command.add_argument(
        "--allocation",
        type=Decimal,
        default=defaults.ALLOCATION,
        help="dollars per ticker",
    )
    command.add_argument(
        "--growth-year", type=int, default=defaults.FIRST_HALF.start.year
    )


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the four report results from price files, a stored table, vendor responses, or previously saved prices."""
    report_kwargs = {
        "output_dir": options.output_dir,
        "leftover_strategy": options.leftover_strategy,
        "allocation": options.allocation,
        "growth_year": options.growth_year,
    }
    if options.price_files:
        report = reports.report_from_price_files(
            spark, options.companies, options.price_files, **report_kwargs
        )
    elif options.stored:
        prices = history.read_stored_prices(spark, options.stored)
        report = reports.write_report(
            prices, load_company_list(spark, options.companies), **report_kwargs
        )
    elif options.landing_dir or options.payload_dir:
        report = reports.report_from_vendor_responses(
            load_company_list(spark, options.companies),
            _read_vendor_responses(spark, options),
            period=Period(options.start_date, options.end_date),
            aliases=(
                read_parquet(spark, options.aliases, "symbol_aliases")
                if options.aliases
                else None
            ),
            **report_kwargs,
        )
    else:
        report = reports.report_from_saved_prices(
            load_company_list(spark, options.companies), **report_kwargs
        )
    report.results.show(truncate=100, vertical=True)


def _read_vendor_responses(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    if options.payload_dir:
        return read_payload_files(spark, options.payload_dir)
    return read_parquet(spark, options.landing_dir, "vendor_responses")


def _add_consolidate_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--data-dir",
        help="folder of Parquet tables; without it, a small invented example",
    )
    _add_output_option(command)


def _run_consolidate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the update feed, vendor responses, price history and price files into one table, and report on it."""
    data_dir = options.data_dir or example.write_inputs(
        spark, new_checkpoint_path(spark, "example")
    )
    consolidated = consolidation.consolidate(
        consolidation.PriceSources.open(spark, data_dir), options.output_dir
    )
    consolidated.results.show(truncate=100, vertical=True)


def _run_example(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a small synthetic dataset for trying out the other commands."""
    example.write_inputs(spark, options.output_dir)


def _add_history_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--prices", required=True, help="Parquet table of raw daily prices"
    )
    _add_output_option(command)


def _run_store_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate a price history and write it partitioned by year, quarantining rejected rows."""
    history.write_price_history(
        read_parquet(spark, options.prices, "daily_prices"), options.output_dir
    )


def _add_merge_options(command: argparse.ArgumentParser) -> None:
    _add_history_options(command)
    command.add_argument(
        "--updates",
        required=True,
        help="Parquet table of new, corrected and withdrawn closes",
    )


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge updates into a stored price table, initializing it from the price history on the first run."""
    table = history.PriceTable(spark, options.output_dir)
    table.load_history(read_parquet(spark, options.prices, "daily_prices"))
    table.merge(read_parquet(spark, options.updates, "price_updates"))


def _add_table_options(
    command: argparse.ArgumentParser, choices: Mapping[str, object]
) -> None:
    """Add the shared query and stream options. The help lists each choice with the first line of its docstring."""
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {choices[name].__doc__.splitlines()[0]}"
        for name in sorted(choices)
    )
    command.add_argument(
        "name", choices=sorted(choices), metavar="NAME", help="one of the names below"
    )
    command.add_argument("--data-dir", required=True, help="folder of Parquet tables")
    _add_output_option(command)


def _add_query_options(command: argparse.ArgumentParser) -> None:
    _add_table_options(command, discover_queries())


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a directory of Parquet tables and write the result as Parquet."""
    result_df = discover_queries()[options.name](spark, options.data_dir)
    save_table(result_df, f"{options.output_dir}/{options.name}").show()


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    _add_table_options(command, FEED_JOBS)
    command.add_argument("--landing-dir", required=True)
    command.add_argument(
        "--every", help="keep running with a batch at this interval, such as '1 minute'"
    )
    command.add_argument(
        "--files-per-batch",
        type=int,
        help="work through a backlog in batches of this many files",
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files arriving in a landing directory."""
    job = FEED_JOBS[options.name].open(
        spark, f"{options.output_dir}/{options.name}", options.data_dir
    )
    stream_df = stream_table(
        spark, options.landing_dir, job.feed, options.files_per_batch
    )
    job.start(stream_df, options.every).awaitTermination()
    job.result().show()
