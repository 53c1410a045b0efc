"""Load company lists and price files, counting or quarantining every rejected record."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull

from closebook.distributed.checkpoints import checkpoint_counted, observe_metrics
from closebook.sources import csv_files
from closebook.sources.tables import save_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadedPrices:
    """A stored price table and its rejected input rows."""

    prices: DataFrame
    rejected: DataFrame
    rejected_count: int


def load_company_list(spark: SparkSession, path: str) -> DataFrame:
    """Load a company list and log the number of rows without a symbol, which no analysis uses."""
    companies, null_symbol_count = checkpoint_counted(
        csv_files.read_company_list(spark, path), isnull("symbol")
    )
    log.info("%d rows of the company list have no symbol", null_symbol_count)
    return companies


def load_price_lines(lines: DataFrame, output_dir: str) -> LoadedPrices:
    """Parse price lines into a typed table, quarantining each invalid line with its file, text and ``status``.

    The outputs are the ``outcome=accepted`` and ``outcome=quarantined`` partitions of ``loaded_prices``, so
    a single pass over the text writes both.
    """
    parsed = csv_files.parse_price_lines(lines).selectExpr(
        "* EXCEPT (line_text)",
        "IF(status = 'ok', NULL, line_text) AS line_text",
        "IF(status = 'ok', 'accepted', 'quarantined') AS outcome",
    )
    parsed, observation = observe_metrics(
        parsed, rejected=count_if(col("status") != "ok")
    )
    stored = save_table(parsed, f"{output_dir}/loaded_prices", "outcome")
    log.info("%d price lines were quarantined", observation.get["rejected"])
    return LoadedPrices(
        prices=stored.filter("outcome = 'accepted'").drop("outcome", "line_text"),
        rejected=stored.filter("outcome = 'quarantined'").drop(
            "outcome", *csv_files.PRICE_COLUMNS
        ),
        rejected_count=observation.get["rejected"],
    )
