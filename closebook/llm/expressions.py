"""Column expressions for processing text, words and spans."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    concat,
    concat_ws,
    explode,
    format_string,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split,
    substr,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from closebook.functions.arrays import evaluate_once
from closebook.functions.columns import ColumnOrName, as_column, named_struct

# In Spark regular expressions, whitespace is the space character plus the range from tab to carriage return.
WORD_PATTERN = r"\S+"


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Text containing non-ASCII characters is converted one uppercase run at a time."""
    uppercase_pattern = "[A-Z]+"
    gaps = split(text, uppercase_pattern)
    uppercase_runs = extract_matches(text, uppercase_pattern)
    segments = zip_with(
        gaps, uppercase_runs, lambda gap, run: concat_ws("", gap, lower(run))
    )
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        concat_ws("", segments)
    )


def extract_matches(
    text: Column, pattern: str = WORD_PATTERN, group: int = 0
) -> Column:
    """Extract the leftmost non-overlapping matches of ``pattern``, which matches words by default."""
    return regexp_extract_all(text, lit(pattern), group)


def index_range(count: Column) -> Column:
    """Return the indices from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def prevent_inlining(expression: Column) -> Column:
    """Evaluate ``expression`` once per row. The result must be a top-level column in a ``select``.

    Spark inlines a regular column's expression into the filters and lambdas that reference it, which
    could tokenize a text again for every word. Generator output is never inlined.
    """
    return explode(array(expression))


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in a logarithmic number of passes."""

    def add_shifted_sums(sums: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            sums, lambda total, index: total + zeroifnull(get(sums, index - stride))
        )

    return evaluate_once(
        numbers,
        lambda arr: aggregate(
            index_range(ceil(log2(size(arr)))), arr, add_shifted_sums
        ),
    )


def format_spans(spans: ColumnOrName) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        as_column(spans), lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def redact_spans(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Replace each span with ``[kind]``. Spans must be sorted by start; overlapping spans share one placeholder."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substring(text, acc.end + 1, span.start - acc.end)
        placeholder = when(span.start >= acc.end, format_string("[%s]", span.kind))
        return named_struct(
            text=concat_ws("", acc.text, preceding_text, placeholder),
            end=greatest(acc.end, span.end),
        )

    def append_remaining_text(acc: Column) -> Column:
        return concat(acc.text, substr(text, acc.end + 1))

    return aggregate(
        spans,
        named_struct(text=lit(""), end=lit(0)),
        redact_span,
        append_remaining_text,
    )


def to_valid_utf8(text: ColumnOrName) -> Column:
    """Make text safe to decode in Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))
