"""Company lookups and ticker renames.

A ticker is always identified by ``requested_symbol``, the symbol on the user's list. ``symbol`` in price data
is only the symbol used to query the vendor.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from closebook.defaults import KNOWN_RENAMES
from closebook.distributed.graphs import resolve_chains
from closebook.operators.bars import pack_weeks, unpack_weeks
from closebook.sources.tables import SCHEMAS


def get_listed_tickers(companies: DataFrame) -> DataFrame:
    """Deduplicate companies by ticker, returning the minimum ``company_name`` and the number of ``listings``."""
    return (
        companies.filter("symbol IS NOT NULL")
        .withColumnRenamed("symbol", "requested_symbol")
        .groupBy("requested_symbol")
        .agg(F.min("company_name").alias("company_name"), count("*").alias("listings"))
    )


def with_company_name(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``company_name``, null for an unlisted ticker. The join preserves the row count."""
    return df.join(
        get_listed_tickers(companies).drop("listings"), "requested_symbol", "left"
    )


def bars_with_company_name(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Return daily bars with ``company_name``, joined once per week rather than once per day."""
    return unpack_weeks(
        with_company_name(pack_weeks(prices), companies), "company_name"
    )


def with_vendor_symbol(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the ``symbol`` used to query the vendor. Renames are not resolved transitively."""
    joined = df.join(aliases, "requested_symbol", "left")
    return joined.withColumn(
        "symbol", coalesce("vendor_symbol", "requested_symbol")
    ).drop("vendor_symbol")


def get_vendor_symbols(
    companies: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Return each listed ticker, its vendor symbol, and a ``renamed`` flag set when the two differ."""
    if aliases is None:
        aliases = companies.sparkSession.createDataFrame(
            list(KNOWN_RENAMES.items()), SCHEMAS["symbol_aliases"]
        )
    tickers = get_listed_tickers(companies).select("requested_symbol")
    return with_vendor_symbol(tickers, aliases).selectExpr(
        "*", "symbol != requested_symbol AS renamed"
    )


def resolve_current_symbols(aliases: DataFrame) -> DataFrame:
    """Resolve each old symbol transitively to its current one. Chains that reach a cycle are flagged ``circular``."""
    return resolve_chains(
        aliases.selectExpr("requested_symbol AS name", "vendor_symbol AS target")
    ).selectExpr(
        "name AS requested_symbol",
        "IF(settled, target, NULL) AS current_symbol",
        "IF(settled, int(hops), NULL) AS hops",
        "NOT settled AS circular",
    )
