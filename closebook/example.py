"""A small sample dataset for trying out the commands. All companies and prices are synthetic."""

import json
from datetime import UTC, date, datetime, time

from pyspark.sql import SparkSession

from closebook.defaults import REPORT_YEAR
from closebook.sources.csv_files import write_csv
from closebook.sources.folders import subfolder_names
from closebook.sources.tables import SCHEMAS

COMPANIES = [
    ("Acorn Robotics", "ACRN"),
    ("Brook & Daughters, Ltd.", "BRKD"),
    ("Cloudberry Foods", "CLDB"),
]

PRICE_FILE = """symbol,requested_symbol,trade_date,close_price
ACRN,ACRN,2025-01-02,40
ACRN,ACRN,2025-06-30,52
ACRN,ACRN,2025-12-31,50
BROOK,BRKD,2025-01-02,310
BROOK,BRKD,2025-06-30,295.5
BROOK,BRKD,2025-12-31,N/A
CLDB,CLDB,2025-01-02,7.25
CLDB,CLDB,2025-06-30,8
CLDB,CLDB,2025-12-31,11.6"""

_FETCHED_AT = datetime(2026, 1, 5, tzinfo=UTC)


def build_example_tables() -> dict[str, list[tuple]]:
    """Return sample rows by table name. The history conflicts with one CSV close, and the feed corrects another."""
    year_end = REPORT_YEAR.end
    bar = {
        "t": int(datetime.combine(year_end, time(21), UTC).timestamp()) * 1_000,
        "c": 330,
    }
    response = (
        1,
        1,
        "BROOK",
        REPORT_YEAR.start,
        year_end,
        1,
        200,
        _FETCHED_AT,
        json.dumps({"results": [bar]}),
    )
    return {
        "companies": COMPANIES,
        "symbol_aliases": [("BRKD", "BROOK")],
        "price_lines": [
            (line_id, "prices.csv", line)
            for line_id, line in enumerate(PRICE_FILE.splitlines())
        ],
        "daily_prices": [
            ("ACRN", "ACRN", date(2025, 1, 2), 40.0),
            ("ACRN", "ACRN", date(2025, 6, 30), 52.5),
        ],
        "vendor_responses": [response],
        "price_updates": [(1, "ACRN", year_end, 42.0, False, _FETCHED_AT)],
    }


def write_inputs(spark: SparkSession, output_dir: str) -> str:
    """Write the tables as Parquet, plus ``company_list`` and ``price_files`` as CSV, and return ``output_dir``."""
    if subfolder_names(spark, output_dir):
        raise FileExistsError(
            f"{output_dir} is not empty, and the example must not take the place of real tables."
        )
    tables = {
        name: spark.createDataFrame(rows, SCHEMAS[name]).repartition(1)
        for name, rows in build_example_tables().items()
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    write_csv(tables["companies"], f"{output_dir}/company_list")
    tables["price_lines"].sortWithinPartitions("line_id").select(
        "line_text"
    ).write.text(f"{output_dir}/price_files")
    return output_dir
