"""Default settings for the standard annual report. Every operator accepts them as parameters."""

from datetime import UTC, date, datetime
from decimal import Decimal

from closebook.functions.dates import Period

REPORT_YEAR = Period(date(2025, 1, 1), date(2025, 12, 31))
FIRST_HALF = Period(date(2025, 1, 1), date(2025, 6, 30))
SECOND_HALF = Period(date(2025, 7, 1), date(2025, 12, 31))
GROWTH_MONTHS = 6

# Point-in-time cutoff: data published later was not available at the end of the report year.
REPORT_CUTOFF = datetime(2026, 1, 1, tzinfo=UTC)

# Dollars allocated to each ticker in an equal-weight portfolio.
ALLOCATION = Decimal(10_000)

# Strategies for ordering a portfolio's tickers when reinvesting leftover cash.
CHEAPEST_FIRST = "maximize_utilization"
MOST_EXPENSIVE_FIRST = "expensive_first"
LEFTOVER_STRATEGIES = (CHEAPEST_FIRST, MOST_EXPENSIVE_FIRST)

# Benchmark fund for ticker and portfolio performance.
BENCHMARK = "MKTIDX"

# Maps former tickers to current ones when no alias table is provided.
KNOWN_RENAMES = {"ANTM": "ELV", "FB": "META"}
