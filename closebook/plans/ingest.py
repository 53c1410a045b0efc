"""Ingestion queries: price files, vendor responses, ticker renames, and the price history and its updates."""

from pyspark.sql import DataFrame, SparkSession

from closebook.distributed.checkpoints import new_checkpoint_path
from closebook.jobs import consolidation, history, ingest, loading
from closebook.operators import companies
from closebook.plans import shared_sql as sql
from closebook.sources import vendor
from closebook.sources.csv_files import PRICE_COLUMNS
from closebook.sources.tables import read_table, read_tables


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load price lines into the price and quarantine tables and return each line's status and typed fields."""
    load_result = loading.load_price_lines(
        read_table(spark, data_dir, "price_lines"), new_checkpoint_path(spark, "load")
    )
    lines = load_result.prices.unionByName(
        load_result.rejected, allowMissingColumns=True
    )
    return lines.selectExpr("line_id", "status", *PRICE_COLUMNS)


_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'

LOAD_PRICES_SQL = rf"""
WITH split AS (
    SELECT line_id, regexp_full_match(line_text, '{_FIELD},{_FIELD},{_FIELD},{_FIELD}') AS has_four,
           [regexp_extract(line_text, '^{_FIELD},{_FIELD},{_FIELD},{_FIELD}$', ['a', 'b', 'c', 'd'])] AS found
    FROM price_lines WHERE line_text NOT IN ('', 'symbol,requested_symbol,trade_date,close_price')),
typed AS (
    SELECT line_id, has_four,
           [nullif(IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN [found[1].a, found[1].b, found[1].c, found[1].d]] AS fields
    FROM split),
judged AS (
    SELECT line_id, fields,
           IF(regexp_full_match(fields[3], '\d\d\d\d-\d\d-\d\d') AND fields[3] >= '0001',
              try_cast(fields[3] AS DATE), NULL) AS trade_date,
           IF(regexp_full_match(fields[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
              try_cast(fields[4] AS DOUBLE), NULL) AS close_price,
           CASE WHEN NOT has_four THEN 'malformed' WHEN fields[2] IS NULL THEN 'no_ticker'
                WHEN trade_date IS NULL THEN 'bad_date' WHEN {sql.USABLE_CLOSE} THEN 'ok' ELSE 'bad_close' END AS status
    FROM typed)
SELECT line_id, status, fields[1] AS symbol, fields[2] AS requested_symbol, trade_date, close_price
FROM judged WHERE status = 'ok'
UNION ALL
SELECT line_id, status, NULL, NULL, NULL, NULL FROM judged WHERE status != 'ok'"""


def write_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validated price history partitioned by year and read it back."""
    return history.write_price_history(
        read_table(spark, data_dir, "daily_prices"),
        new_checkpoint_path(spark, "history"),
    ).prices


WRITE_PRICES_SQL = f"""
WITH {sql.BARS}
SELECT min(symbol) AS symbol, requested_symbol, trade_date, close_price, year(trade_date)::INTEGER AS trade_year
FROM bars JOIN daily_prices USING (requested_symbol, trade_date, close_price) GROUP BY ALL"""


def bars_from_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode raw vendor responses into one row per item, without cleaning."""
    return ingest.explode_responses(
        read_table(spark, data_dir, "vendor_responses"),
        new_checkpoint_path(spark, "ingest"),
    )


BARS_FROM_PAYLOAD_SQL = (
    f"WITH {sql.VENDOR_ITEMS} SELECT * EXCLUDE (fetched_at) FROM items"
)


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final outcome of each vendor request."""
    return vendor.request_outcomes(read_table(spark, data_dir, "vendor_responses"))


FETCH_OUTCOMES_SQL = f"""
WITH {sql.VENDOR_ITEMS}
SELECT request_id, symbol, count(DISTINCT attempt) OVER (PARTITION BY request_id) AS attempts,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status = 429 THEN 'throttled'
            WHEN http_status != 200 THEN 'failed' WHEN NOT readable THEN 'unreadable'
            WHEN len(results) = 0 THEN 'empty' WHEN len(results) >= 5000 THEN 'capped' ELSE 'ok' END AS outcome,
       IF(readable, len(results), NULL) AS item_count
FROM answers
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, response_id DESC) = 1"""


def alias_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listed ticker to its vendor symbol."""
    return companies.get_vendor_symbols(
        *read_tables(spark, data_dir, "companies", "symbol_aliases")
    )


ALIAS_SYMBOLS_SQL = f"""
WITH {sql.COMPANY_NAMES}
SELECT requested_symbol, coalesce(vendor_symbol, requested_symbol) AS symbol, symbol != requested_symbol AS renamed
FROM names LEFT JOIN symbol_aliases USING (requested_symbol)"""


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each former ticker to its current symbol through any number of renames."""
    return companies.resolve_current_symbols(
        read_table(spark, data_dir, "symbol_aliases")
    )


RESOLVE_ALIAS_CHAINS_SQL = """
WITH RECURSIVE renames AS (SELECT * FROM symbol_aliases WHERE requested_symbol != vendor_symbol),
walk(origin, name, visited) AS (
    SELECT requested_symbol, requested_symbol, []::VARCHAR[] FROM symbol_aliases
    UNION ALL
    SELECT origin, vendor_symbol, list_append(visited, name)
    FROM walk JOIN renames ON name = requested_symbol WHERE NOT list_contains(visited, name))
SELECT requested_symbol, name AS current_symbol, len(visited)::INTEGER AS hops, name IS NULL AS circular
FROM symbol_aliases
LEFT JOIN (SELECT * FROM walk ANTI JOIN renames ON name = requested_symbol) ON origin = requested_symbol"""


def ingest_vendor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year's prices for listed companies from vendor responses, write them as CSV and read them back."""
    listed_companies, responses, aliases = read_tables(
        spark, data_dir, "companies", "vendor_responses", "symbol_aliases"
    )
    return ingest.ingest_prices(
        listed_companies,
        responses,
        new_checkpoint_path(spark, "ingest"),
        aliases=aliases,
    ).prices


INGEST_VENDOR_PRICES_SQL = f"""
WITH {sql.VENDOR_ITEMS}
SELECT symbol, requested_symbol, trade_date, close_price
FROM ({ALIAS_SYMBOLS_SQL}) JOIN vendor_closes USING (symbol) WHERE year(trade_date) = 2025"""


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor requests still needed to cover the full year for every listed company."""
    listed_companies, responses, aliases = read_tables(
        spark, data_dir, "companies", "vendor_responses", "symbol_aliases"
    )
    return ingest.find_pending_requests(listed_companies, responses, aliases=aliases)


PENDING_REQUESTS_SQL = f"""
WITH {sql.VENDOR_ITEMS},
answered AS (
    SELECT symbol FROM answers
    WHERE readable AND len(results) < 5000 AND range_start <= DATE '2025-01-01' AND range_end >= DATE '2025-12-31')
SELECT symbol, DATE '2025-01-01' AS range_start, DATE '2025-12-31' AS range_end, count(*) AS listed_tickers
FROM ({ALIAS_SYMBOLS_SQL}) ANTI JOIN answered USING (symbol) GROUP BY symbol"""


def upsert_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, corrected and withdrawn closes into the stored price history and return the result."""
    table = history.PriceTable(spark, new_checkpoint_path(spark, "history"))
    table.load_history(read_table(spark, data_dir, "daily_prices"))
    table.merge(read_table(spark, data_dir, "price_updates"))
    return table.bars()


UPSERT_PRICE_TABLE_SQL = f"""
WITH {sql.BARS}, {sql.UPDATES}
SELECT requested_symbol, trade_date, close_price, update_id FROM standing WHERE close_price IS NOT NULL
UNION ALL
SELECT *, NULL FROM bars ANTI JOIN standing USING (requested_symbol, trade_date)"""


def consolidate_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the change feed, vendor responses, history and price files, recording each close's source."""
    sources = consolidation.PriceSources.open(spark, data_dir)
    return consolidation.consolidate(
        sources, new_checkpoint_path(spark, "consolidated")
    ).prices


CONSOLIDATE_PRICE_SOURCES_SQL = f"""
WITH {sql.UPDATES}, {sql.VENDOR_ITEMS}, {sql.BARS},
offers AS (
    SELECT requested_symbol, trade_date, close_price, 1 AS rank, 'feed' AS source FROM standing
    UNION ALL
    SELECT requested_symbol, trade_date, close_price, 2, 'vendor'
    FROM ({ALIAS_SYMBOLS_SQL}) JOIN vendor_closes USING (symbol)
    UNION ALL
    SELECT *, 3, 'history' FROM bars
    UNION ALL
    SELECT requested_symbol, trade_date, max(close_price), 4, 'files'
    FROM ({LOAD_PRICES_SQL}) WHERE status = 'ok' GROUP BY ALL)
SELECT requested_symbol, trade_date, arg_min(offers.close_price, rank) AS close_price, arg_min(source, rank) AS source,
       count(*)::INTEGER AS source_count, count(DISTINCT offers.close_price) > 1 AS disputed
FROM offers WHERE requested_symbol != '' GROUP BY ALL HAVING count(offers.close_price) = count(*)"""


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back every version of each close in the change feed with its validity interval (SCD Type 2)."""
    return history.write_revision_history(
        read_table(spark, data_dir, "price_updates"),
        new_checkpoint_path(spark, "history"),
    )


PRICE_REVISION_HISTORY_SQL = f"""
WITH {sql.UPDATES},
changes AS (
    SELECT * FROM usable_updates
    WINDOW in_order AS (PARTITION BY requested_symbol, trade_date ORDER BY published_at, update_id)
    QUALIFY row_number() OVER in_order = 1 OR close_price IS DISTINCT FROM lag(close_price) OVER in_order)
SELECT requested_symbol, trade_date, row_number() OVER versions AS version_no, update_id, close_price,
       published_at AS valid_from, lead(published_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY requested_symbol, trade_date ORDER BY published_at, update_id)"""
