"""Edge-case tables extended with boundary values and strings that resemble nulls, headers or escape sequences.

All data is synthetic.
"""

import json
from decimal import Decimal

from tests import awkward_tables
from tests.building import day, instant, price_rows

EDGE_CASE_TICKERS = [
    "",
    "null",
    "#X",
    "L\nF",
    "C\rR",
    "tab\t",
    "\\",
    "\\N",
    "symbol",
    "a:1;b",
    "%s",
    '""',
    "x" * 3_000,
]
EXTREME_DATES = [
    "0001-01-01",
    "1500-03-01",
    "1582-10-10",
    "1969-12-31",
    "1970-01-01",
    "2025-03-03",
    "9999-12-31",
]
LARGEST_ID = 2**63 - 1
SMALLEST_ID = -(2**63)
UNUSED_ID = 10**6


def build(seed: int) -> dict[str, list[tuple]]:
    tables = awkward_tables.build_tables(seed)
    for extra in [
        _edge_values(),
        *(
            _edge_case_ticker_rows(i, ticker)
            for i, ticker in enumerate(EDGE_CASE_TICKERS)
        ),
    ]:
        for name, rows in extra.items():
            tables[name] += rows
    return tables


def _edge_case_ticker_rows(index: int, ticker: str) -> dict[str, list[tuple]]:
    row_id = UNUSED_ID + index
    date_range = (day("2025-01-01"), day("2025-12-31"))
    closes = {
        trade_date: 5 + index + i * index % 7
        for i, trade_date in enumerate(awkward_tables.SESSIONS[260:290])
    }
    timestamps = [
        int(instant(date_str).timestamp()) * 1000
        for date_str in ("2025-01-02", "2025-01-13", "2025-01-20")
    ]
    payload = json.dumps(
        {
            "results": [
                {"t": ts, "c": 1 + 100 * index * i} for i, ts in enumerate(timestamps)
            ]
        }
    )
    return {
        "daily_prices": price_rows(ticker, closes),
        "companies": [(ticker, ticker)],
        "portfolio_members": [(0, ticker), (1, ticker)],
        "price_updates": [
            (row_id, ticker, day("2025-12-22"), 4.0, False, instant("2025-12-23"))
        ],
        "vendor_responses": [
            (
                row_id,
                row_id,
                ticker,
                *date_range,
                1,
                200,
                instant("2026-01-05"),
                payload,
            )
        ],
    }


def _edge_values() -> dict[str, list[tuple]]:
    histories = {
        "OLD": {trade_date: 3.0 + i for i, trade_date in enumerate(EXTREME_DATES)},
        "HUGE": {
            "2025-01-02": 1e15,
            "2025-03-03": 123456789012345.67,
            "2025-09-03": 2e17,
        },
        "TINY": {"2025-01-02": 7.0, "2025-03-03": 1e-12, "2025-09-03": 7.5},
    }
    min_date = day(EXTREME_DATES[0])
    max_date = day(EXTREME_DATES[-1])
    return {
        "daily_prices": [
            row
            for ticker, closes in histories.items()
            for row in price_rows(ticker, closes)
        ],
        "portfolios": [
            (LARGEST_ID, Decimal("9999999999.99"), "unheard_of", min_date, max_date),
            (SMALLEST_ID, Decimal("0.01"), "", day("2025-01-01"), day("2025-12-31")),
        ],
        "portfolio_members": [
            *(
                (portfolio_id, ticker)
                for portfolio_id in (0, 12)
                for ticker in histories
            ),
            *(
                (portfolio_id, "A")
                for portfolio_id in (LARGEST_ID, SMALLEST_ID, UNUSED_ID)
            ),
        ],
        "price_updates": [
            (
                LARGEST_ID,
                "OLD",
                day("1500-03-01"),
                9.0,
                False,
                instant("1969-12-31T23:30"),
            ),
            (SMALLEST_ID, "OLD", max_date, None, True, instant("2025-12-30")),
        ],
        "stock_splits": [
            (LARGEST_ID, "A", day("2025-05-05"), 2**31 - 1, 2**31 - 2),
            (SMALLEST_ID, "OLD", min_date, -1, 2),
            (UNUSED_ID, "OLD", max_date, 1, 2),
        ],
    }
