"""Lookups and comparisons in array columns."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    call_function,
    from_json,
    lit,
    log2,
    sequence,
    size,
    transform,
    try_element_at,
    when,
    zip_with,
)

from closebook.functions.columns import ColumnOrName, as_column


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array that is a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def count_at_most(sorted_values: ColumnOrName, upper_bound: ColumnOrName) -> Column:
    """Count the elements of an ascending array that are at most ``upper_bound``, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(
            try_element_at(sorted_values, candidate) <= as_column(upper_bound),
            candidate,
        ).otherwise(count)

    zero = lit(0)
    highest_bit = log2(size(sorted_values) + 1).cast("int")
    return aggregate(sequence(highest_bit, zero), zero, search_step)


def map_with_previous(
    values: ColumnOrName, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(previous, value)`` to each array element; ``previous`` is null for the first."""
    previous = F.slice(array_prepend(values, None), 1, size(values))
    return zip_with(previous, values, func)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once. Replaces ``withColumn`` inside array functions."""
    return transform(array(value), func)[0]
