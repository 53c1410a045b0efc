"""Helpers for aliasing and combining columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``groupBy`` and ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct from keyword arguments. Structs compare field by field, in the order given."""
    return struct(*alias_columns(**fields))
