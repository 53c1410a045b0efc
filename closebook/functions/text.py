"""Number and list formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    format_string,
    isnotnull,
    regexp_replace,
    size,
    sort_array,
    transform,
    when,
)

from closebook.functions.arrays import evaluate_once
from closebook.functions.columns import ColumnOrName


def _strip_trailing_zeros(number_str: Column) -> Column:
    return regexp_replace(number_str, r"(\.\d+?)0+$", "$1")


def format_decimal(value: ColumnOrName, decimals: int) -> Column:
    """Format a double in fixed-point notation, rounded half up, with at least one decimal place."""
    return when(
        isnotnull(value), _strip_trailing_zeros(format_string(f"%.{decimals}f", value))
    )


def format_money(amount: ColumnOrName) -> Column:
    """Format an amount rounded half up to cents, with at least one decimal place."""
    return _strip_trailing_zeros(F.round(amount, 2).cast("string"))


def details(**fields: ColumnOrName) -> Column:
    """Format the fields as ``name=value | name=value``, in the order given."""
    return format_string(" | ".join(f"{name}=%s" for name in fields), *fields.values())


def format_list(entries: Column) -> Column:
    """Join an array of strings with semicolons, or return ``none`` if it is empty."""
    return when(size(entries) > 0, array_join(entries, ";")).otherwise("none")


def format_share_counts(lots: ColumnOrName) -> Column:
    """Format lots as ``TICKER:count;TICKER:count``, sorted by ticker, or ``none`` if empty.

    ``lots`` is an array of structs with ``requested_symbol`` as the first field, plus a ``shares`` field.
    """
    entries = transform(
        sort_array(lots), lambda lot: concat_ws(":", lot.requested_symbol, lot.shares)
    )
    return evaluate_once(entries, format_list)
