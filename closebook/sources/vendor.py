"""Landed answers of the price vendor: JSON like ``{"results": [{"t": <epoch ms>, "c": <close>}]}``."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    schema_of_variant,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from closebook.distributed.ordering import latest_per_key
from closebook.functions.arrays import evaluate_once
from closebook.functions.columns import alias_columns
from closebook.functions.dates import Period, utc_date
from closebook.functions.prices import is_valid_close

HTTP_OK = 200
HTTP_THROTTLED = 429

# The vendor truncates responses at this many items.
ITEM_LIMIT = 5_000

# Quotes are deduplicated per symbol and date, keeping the row that ranks highest by QUOTE_ORDER.
QUOTE_KEYS = ["symbol", "trade_date"]
QUOTE_ORDER = ["fetched_at", "response_id", "close_price"]

ITEM_SCHEMA = "struct<t: bigint, c: double>"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def read_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/symbol=<name>/*.json`` as responses, using the file modification time as ``fetched_at``."""
    files = spark.read.schema("payload string, symbol string").text(
        folder, wholetext=True, pathGlobFilter="*.json"
    )
    metadata_cols = alias_columns(
        response_id=xxhash64("_metadata.file_path"),
        http_status=lit(HTTP_OK),
        fetched_at="_metadata.file_modification_time",
    )
    return files.select("symbol", *metadata_cols, "payload")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's parsed ``items`` (null if it failed or is malformed) and its ``outcome``."""
    status = col("http_status")
    item_count = array_size("items")
    # One item of the wrong type fails the typed parse, so fall back to per-item parsing to keep the others.
    fallback_items = zip_with(
        _parse_results("string"),
        coalesce(_parse_results("variant"), array()),
        _parse_item,
    )
    items = when(
        status == HTTP_OK, coalesce(_parse_results(ITEM_SCHEMA), fallback_items)
    )
    outcome = (
        when(status.isNull(), "no_answer")
        .when(status == HTTP_THROTTLED, "throttled")
        .when(status != HTTP_OK, "failed")
        .when(item_count.isNull(), "unreadable")
        .when(item_count == 0, "empty")
        .when(item_count >= ITEM_LIMIT, "capped")
        .otherwise("ok")
    )
    return responses.withColumn("items", items).withColumn("outcome", outcome)


def _parse_item(text: Column, value: Column) -> Column:
    """Parse one item's text. JSON strings are rejected: they arrive unquoted and could be mistaken for objects."""
    return when(
        ~schema_of_variant(value).eqNullSafe("STRING"),
        from_json(text, ITEM_SCHEMA, _STRICT_JSON),
    )


def _parse_results(item_schema: str) -> Column:
    """Parse the payload's results as an array of ``item_schema``: empty if absent, null if malformed.

    ``from_json`` stops after the first complete value and ignores trailing content. To detect this, the
    payload is wrapped in an array between two random sentinels. The array has three elements with a
    sentinel at each end only if the payload is exactly one JSON value.
    """
    sentinel = uuid.uuid4().hex

    def extract_results(envelope: Column) -> Column:
        header, body, trailer = (get(envelope.bodies, index) for index in range(3))
        is_intact = (
            (size(envelope.bodies) == 3)
            & (header.seal == sentinel)
            & (trailer.seal == sentinel)
        )
        return when(
            envelope.fault.isNull() & is_intact & body.isNotNull(),
            coalesce(body.results, array()),
        )

    wrapped = concat(
        lit(f'{{"bodies": [{{"seal": "{sentinel}"}},'),
        "payload",
        lit(f',{{"seal": "{sentinel}"}}]}}'),
    )
    schema = f"bodies array<struct<results: array<{item_schema}>, seal: string>>, fault string"
    return evaluate_once(from_json(wrapped, schema, _STRICT_JSON), extract_results)


def drop_parsed_payloads(responses: DataFrame) -> DataFrame:
    """Reduce row size by setting ``payload`` to null wherever ``items`` was parsed successfully."""
    return responses.withColumn("payload", when(isnull("items"), col("payload")))


def failed_answers(responses: DataFrame) -> DataFrame:
    """Return the responses that timed out, were throttled, failed or had a malformed payload."""
    return responses.filter("items IS NULL").drop("items")


def capped_answers(responses: DataFrame) -> DataFrame:
    """Return the responses truncated at the item limit, with the ``first_date`` and ``last_date`` they cover."""
    date_range = alias_columns(
        first_date=utc_date(array_min("items.t")),
        last_date=utc_date(array_max("items.t")),
    )
    return (
        responses.filter("outcome = 'capped'")
        .select("*", *date_range)
        .drop("items", "payload", "outcome")
    )


def has_quotes_in_period(period: Period) -> Column:
    """Check whether a response has a valid item in the period, without exploding its items."""
    return exists(
        "items", lambda item: period.holds(utc_date(item.t)) & is_valid_close(item.c)
    )


def explode_response_items(responses: DataFrame) -> DataFrame:
    """Return one row per item, valid or not, with its zero-based ``item_no`` and the UTC date of its timestamp."""
    # A non-outer explode would add a filter on the array, causing every payload to be parsed twice.
    items = responses.select(
        "*", posexplode_outer("items").alias("item_no", "item")
    ).filter("item_no IS NOT NULL")
    bar_cols = alias_columns(trade_date=utc_date("item.t"), close_price="item.c")
    return items.select("response_id", "item_no", "symbol", *bar_cols, "fetched_at")


def _is_usable_item() -> Column:
    return (
        isnotnull("trade_date")
        & isnotnull("close_price")
        & is_valid_close("close_price")
    )


def extract_quotes(responses: DataFrame) -> DataFrame:
    """Return the valid items as ``symbol, trade_date`` and the ``QUOTE_ORDER`` columns."""
    return explode_response_items(responses).filter(_is_usable_item()).drop("item_no")


def unusable_items(responses: DataFrame) -> DataFrame:
    """Return the items that lack a timestamp or a valid close."""
    return explode_response_items(responses).filter(~_is_usable_item())


def latest_closes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each symbol and trade date."""
    return latest_per_key(quotes, QUOTE_KEYS, QUOTE_ORDER)


def outcomes_by_symbol(responses: DataFrame) -> DataFrame:
    """Collect the distinct ``outcomes`` for each requested symbol."""
    return responses.groupBy("symbol").agg(
        sort_array(collect_set("outcome")).alias("outcomes")
    )


def has_outcome(*outcomes: str) -> Column:
    """Check whether a row of ``outcomes_by_symbol`` has any of the given outcomes."""
    return arrays_overlap("outcomes", lit(list(outcomes)))


def symbols_without_items(responses: DataFrame) -> DataFrame:
    """Return the symbols for which no response contained any items, with their ``outcomes``."""
    return outcomes_by_symbol(responses).filter(~has_outcome("ok", "capped"))


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Return the outcome of each request's last attempt. Payloads are parsed first to avoid shuffling them."""
    attempt_summary = struct(
        "attempt", "response_id", "symbol", "outcome", "item_count"
    )
    return (
        parse_responses(responses)
        .withColumn("item_count", array_size("items").cast("bigint"))
        .groupBy("request_id")
        .agg(
            F.max(attempt_summary).alias("final"),
            size(collect_set("attempt")).cast("bigint").alias("attempts"),
        )
        .select(
            "request_id",
            "final.symbol",
            "attempts",
            "final.outcome",
            "final.item_count",
        )
    )
