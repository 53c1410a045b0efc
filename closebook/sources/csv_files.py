"""CSV I/O for company lists, prices and results. Files are UTF-8 with a header and quotes escaped by doubling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    from_csv,
    isnull,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    when,
)

from closebook.distributed.checkpoints import new_checkpoint_path
from closebook.functions.columns import named_struct
from closebook.functions.prices import is_valid_close
from closebook.functions.text import format_decimal
from closebook.sources.folders import copy_file
from closebook.sources.versions import (
    SUCCESS_MARKER_OPTIONS,
    resolve_read_path,
    next_version,
)

COMPANY_COLUMNS = ["company_name", "symbol"]
PRICE_COLUMNS = ["symbol", "requested_symbol", "trade_date", "close_price"]
RESULT_SCHEMA = (
    "metric string, symbol string, company_name string, value double, "
    "start_date string, end_date string, details string"
)

# Quoted fields may contain newlines, so output files are not splittable. Cap each at a size suited to one task.
ROWS_PER_FILE = 2_000_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Regexes for a price line, a date and a close. Possessive quantifiers keep matching time linear on long lines.
_QUOTED = '"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!")[^,]*+)'
_FOUR_FIELDS = rf"\A{_FIELD},{_FIELD},{_FIELD},{_FIELD}\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Match the next company list record, skipping any byte order mark and newlines, and capture its first two fields.
_LIST_FIELD = rf"(?>{_QUOTED}(?![^,\r\n])|[^,\r\n]*+)"
_LIST_RECORD = rf"\G(?:\A\uFEFF)?+[\r\n]*+(?!\z)({_LIST_FIELD})(?:,({_LIST_FIELD}))?(?:,{_LIST_FIELD})*+"


def write_csv(rows: DataFrame, output_dir: str) -> None:
    """Write CSV files to a new directory, encoding nulls as empty fields and empty strings as ``""``."""
    rows.write.options(
        **_DIALECT, **SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(output_dir)


def save_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files as a new version that supersedes the output at ``path``."""
    write_csv(rows, next_version(rows.sparkSession, path))


def read_written_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files written by this module. A custom ``nullValue`` stops Spark from reading ``""`` as null."""
    reader = spark.read.schema(schema).options(
        **_DIALECT, multiLine=True, nullValue="\0", mode="FAILFAST"
    )
    return reader.csv(resolve_read_path(spark, path))


def read_company_list(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with the header ``company_name,symbol``, failing on any other. Empty strings become null.

    A pasted list may mix line endings, including inside quoted names. Spark's CSV reader supports only one
    line separator per file, so records are parsed with a regex. Files are not splittable with either
    approach, so very large lists should be supplied as multiple files.
    """

    def extract_column(group: int, name: str) -> Column:
        return regexp_extract_all("value", lit(_LIST_RECORD), group).alias(name)

    records = arrays_zip(
        *(extract_column(group, name) for group, name in enumerate(COMPANY_COLUMNS, 1))
    )
    fields = (_unquote(col("record")[name]).alias(name) for name in COMPANY_COLUMNS)
    rows = spark.read.text(path, wholetext=True).select(
        posexplode(records).alias("place", "record")
    )
    expected_header = ",".join(COMPANY_COLUMNS)
    is_invalid_header = lower(concat_ws(",", *COMPANY_COLUMNS)) != expected_header
    header_error = raise_error(
        lit(f"A company list's CSV header does not conform to {expected_header}.")
    )
    is_data_row = (
        when(col("place") > 0, True)
        .when(is_invalid_header, header_error)
        .otherwise(False)
    )
    return rows.select("place", *fields).filter(is_data_row).drop("place")


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(
        when(field.rlike(rf"\A{_QUOTED}\z"), unquoted).otherwise(field), lit("")
    )


def write_results(results: DataFrame, path: str) -> DataFrame:
    """Write result rows to a CSV directory with values in plain decimal notation, and read them back."""
    save_csv(results.withColumn("value", format_decimal("value", 6)), path)
    return read_written_csv(results.sparkSession, path, RESULT_SCHEMA)


def write_result_file(results: DataFrame, order: Column, output_file: str) -> DataFrame:
    """Like ``write_results``, but write a small result set to a single file at ``output_file``."""
    spark = results.sparkSession
    staging_dir = new_checkpoint_path(spark, "results")
    (part_file,) = write_results(
        results.repartition(1).sortWithinPartitions(order), staging_dir
    ).inputFiles()
    copy_file(
        spark,
        f"{resolve_read_path(spark, staging_dir)}/{part_file.rpartition('/')[2]}",
        output_file,
    )
    return read_written_csv(spark, output_file, RESULT_SCHEMA)


def read_price_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read price CSV files as raw ``file_name, line_text`` rows for ``parse_price_lines``."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_name AS file_name", "value AS line_text"
    )


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line_text``, adding a ``status`` and the four typed ``PRICE_COLUMNS`` (null unless ``ok``).

    Empty lines and headers are dropped. Parsing line by line, instead of with the CSV reader, preserves
    the raw text of malformed lines and stops an unbalanced quote from consuming subsequent lines.
    """
    typed_fields = named_struct(
        symbol="fields.symbol",
        requested_symbol="fields.requested_symbol",
        trade_date=_strict_cast("fields.trade_date", _ISO_DATE, "date"),
        close_price=_strict_cast("fields.close_price", _DECIMAL_NUMBER, "double"),
    )
    status = (
        when(isnull("fields"), "malformed")
        .when(isnull("typed.requested_symbol"), "no_ticker")
        .when(isnull("typed.trade_date"), "bad_date")
        .when(is_valid_close("typed.close_price"), "ok")
        .otherwise("bad_close")
    )
    return (
        _with_fields(lines.filter(~col("line_text").isin("", ",".join(PRICE_COLUMNS))))
        .withColumn("typed", typed_fields)
        .withColumn("status", status)
        .withColumn("accepted", when(col("status") == "ok", col("typed")))
        .select(*lines.columns, "status", "accepted.*")
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` struct of strings, null unless there are four. Only lines with quotes need the CSV parser."""
    text, cells = col("line_text"), col("cells")
    csv_fields = from_csv(
        text, ", ".join(f"{column} string" for column in PRICE_COLUMNS), {"escape": '"'}
    )
    split_fields = named_struct(
        **{column: nullif(cells[i], lit("")) for i, column in enumerate(PRICE_COLUMNS)}
    )
    fields = when(size(cells) == len(PRICE_COLUMNS), split_fields).when(
        text.rlike(_FOUR_FIELDS), csv_fields
    )
    return lines.withColumn(
        "cells", when(~text.contains('"'), split(text, ","))
    ).withColumn("fields", fields)


def _strict_cast(field: str, pattern: str, data_type: str) -> Column:
    """Cast ``field`` to ``data_type`` if it matches ``pattern``; otherwise return null.

    The pattern rejects padding, partial dates and suffixes like ``4.5d``, which Spark's casts accept.
    """
    text = col(field)
    return when(text.rlike(pattern), text.try_cast(data_type))
