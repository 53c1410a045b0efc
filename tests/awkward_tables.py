"""Small tables covering edge cases: ties, gaps, duplicates, nulls, special characters and malformed input.

All data is synthetic, including the corrupted lines and payloads.
"""

import json
import math
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from closebook.defaults import BENCHMARK, LEFTOVER_STRATEGIES
from tests.building import (
    calendar_rows,
    day,
    days_between,
    instant,
    price_rows,
    weekdays_between,
)

# The last two sort differently by code point than by UTF-16 code unit.
TICKERS = [
    BENCHMARK,
    "A",
    "A.B",
    "AA",
    "a",
    " A",
    "007",
    "7",
    'Q"T',
    "B,C",
    "O'N\\",
    "É",
    "Ｚ",
    "𝐀",
]
BAD_CLOSES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5]
HOLIDAYS = {
    day("2024-07-04"),
    day("2025-01-01"),
    day("2025-04-18"),
    day("2025-09-01"),
    day("2025-12-25"),
}
SESSIONS = [
    weekday
    for weekday in weekdays_between("2024-01-02", "2026-01-30")
    if weekday not in HOLIDAYS
]


def build_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    prices = _daily_prices(rng)
    tickers = sorted({row[1] for row in prices if row[1] is not None})
    tables = {
        "daily_prices": prices,
        "price_lines": _price_lines(prices),
        "companies": _companies(),
        "symbol_aliases": _aliases(),
        "vendor_responses": _responses(rng),
        "price_updates": updates(rng, 400),
        "portfolios": _portfolios(rng),
        "portfolio_members": _members(rng, tickers),
        "stock_splits": _splits(rng),
        "trading_days": calendar_rows(SESSIONS),
    }
    return tables | {
        "price_arrivals": _arrivals(rng, tables["price_updates"]),
        "delistings": _delistings(rng),
    }


def _random_walk(
    rng: Random, start_price: float, decimals: int, missing: float
) -> dict[date, float]:
    """Generate random-walk closes with gaps. Fewer decimals produce more ties in closes, peaks and returns."""
    closes = {}
    price = start_price
    halted_until = date.min
    for trade_date in days_between("2023-12-28", "2026-01-04"):
        price *= (
            rng.choice([0.5, 2.0])
            if rng.random() < 0.008
            else math.exp(rng.gauss(0, 0.015))
        )
        if rng.random() < missing / 20:
            halted_until = trade_date + timedelta(rng.choice([9, 40, 135]))
        if trade_date > halted_until and rng.random() > (
            missing if trade_date.weekday() < 5 else 0.96
        ):
            closes[trade_date] = round(price, decimals)
    return closes


def _daily_prices(rng: Random) -> list[tuple]:
    histories = {
        ticker: _random_walk(
            rng,
            rng.choice([3, 40, 900]),
            rng.choice([0, 2, 5]),
            rng.choice([0.01, 0.1]),
        )
        for ticker in TICKERS
    }
    histories["A"] = _random_walk(rng, 40, 2, missing=0.001)
    histories |= {
        "TWIN": histories["A"],
        "DEAR": _random_walk(rng, 250_000, 2, 0.05),
        "FLAT": dict.fromkeys(SESSIONS[100:], 12.5),
        "FLAT2": dict.fromkeys(SESSIONS[:400], 12.5),
        "ONCE": {day("2025-03-09"): 7.0},
        "DUST": {day("2025-02-03"): 0.37, day("2025-02-04"): 0.00004},
        "WEEKENDS": {
            day("2025-05-03"): 5.0,
            day("2025-05-11"): 6.0,
            day("2025-05-18"): 4.0,
        },
    }
    rows = [
        row
        for ticker, closes in histories.items()
        for row in price_rows(ticker, closes)
    ]
    for symbol, ticker, trade_date, close in rng.sample(
        [row for row in rows if row[1] in TICKERS[2:]], 300
    ):
        rows += [
            (
                rng.choice([symbol, None, "OLD"]),
                ticker,
                trade_date,
                rng.choice([close, close + 1, close / 2]),
            ),
            (
                symbol,
                rng.choice([ticker, None]),
                rng.choice([trade_date, None]),
                rng.choice([close, *BAD_CLOSES]),
            ),
        ]
    rows += price_rows("NEVER", dict(zip(SESSIONS, BAD_CLOSES))) + 8 * price_rows(
        BENCHMARK, histories[BENCHMARK]
    )
    rng.shuffle(rows)
    return rows


def _price_lines(prices: list[tuple]) -> list[tuple]:
    def format_csv_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if '"' in text or "," in text else text
        )

    closes = ["N/A", "NaN", "Infinity", "$4.5", '"4,5"', "0", "4.5e+01"]
    closes += ["4.5d", "0x1p3", " 4", "4 ", ".5", "5.", "1e999"]
    dates = [
        "2025-02-30",
        "2025-2-3",
        "02/03/2025",
        "2025-02-03 ",
        "2025-02-03T00",
        "0000-01-01",
        "2024-02-29",
    ]
    lines = [
        "symbol,requested_symbol,trade_date,close_price",
        *(",".join(map(format_csv_field, row)) for row in prices[:3000]),
        *(f"L,L,2025-02-03,{close}" for close in closes),
        *(f"L,L,{date_str},9" for date_str in dates),
        *[
            "",
            " ",
            ",,,",
            "L,L,2025-0",
            "L,L,2025-02-04,9,USD",
            "L,L,2025-02-04,9,",
            '"","L","2025-02-05","9"',
        ],
        "L,L,2025-02-06,9" * 8_000,
    ]
    return [(i, f"prices_{i // 1000}.csv", line) for i, line in enumerate(lines)]


def _companies() -> list[tuple]:
    names = ["Plain Inc.", 'Says "so", Ltd.', "Back\\slash\\"]
    names += ["Two\nlines", "Old\r\nlines", "  padded ", "Ünï 株式", None]
    rows = [
        (names[i % len(names)], ticker)
        for i, ticker in enumerate([*TICKERS[:-1], "TWIN", "UNPRICED"])
    ]
    return [
        *rows,
        *rows[:3],
        ("Another name", "A"),
        (None, "AA"),
        ("No symbol", None),
        (None, None),
    ]


def _aliases() -> list[tuple]:
    chain = [(f"N{i}", f"N{i + 1}") for i in range(37)]
    cycles = [
        ("C1", "C2"),
        ("C2", "C3"),
        ("C3", "C4"),
        ("C4", "C1"),
        ("INTO", "C2"),
        ("P", "Q"),
        ("Q", "P"),
    ]
    aliases_with_prices = [("TWIN", "A"), ("a", "A"), ("7", "007"), ("007", "É")]
    return [
        *aliases_with_prices,
        ("SELF", "SELF"),
        ("TO_SELF", "SELF"),
        *chain,
        *cycles,
    ]


def _responses(rng: Random) -> list[tuple]:
    def make_payload() -> str:
        start_date = rng.choice(["2024-12-20", "2025-06-20", "2025-12-22"])
        midnights_ms = [
            int(instant(start_date).timestamp()) * 1000 + offset * 86_400_000
            for offset in range(20)
        ]
        closes = [10, 10.5, 11.25, 0, None]
        times_of_day_ms = [0, 7_200_000, 86_399_999]
        bars = [
            {
                "c": rng.choice(closes),
                "v": [{}],
                "t": midnight_ms + rng.choice(times_of_day_ms),
            }
            for midnight_ms in rng.choices(midnights_ms, k=20)
        ]
        malformed_bars = rng.choice(
            [
                [],
                [],
                [{"c": 3.0}, {"t": midnights_ms[0]}, None],
                [7, {"t": "noon", "c": 2.0}],
            ]
        )
        return json.dumps(
            {"status": "OK", "results": bars + malformed_bars},
            indent=rng.choice([None, 1]),
        )

    capped_payload = json.dumps(
        {"results": [{"t": i * 86_400_000 - 1, "c": 1.5} for i in range(5000)]}
    )
    edge_cases = [None, "", "null", "[]", "{}", "<html>"]
    edge_cases += [
        '{"results":null}',
        '{"results":[]}',
        '{"results":5}',
        "{'results':[]}",
    ]
    payloads = [*(make_payload() for _ in range(60)), *edge_cases]
    payloads += [
        make_payload()[:-1],
        make_payload()[:-2],
        make_payload() + "}",
        make_payload() * 2,
        capped_payload,
    ]
    responses = (
        [(200, body) for body in payloads]
        + [(429, make_payload())] * 60
        + [(None, None), (502, "<html>")] * 3
    )
    rng.shuffle(responses)
    rows = []
    for response_id, (status, body) in enumerate(responses):
        delay = timedelta(
            seconds=150 * rng.randrange(130), microseconds=rng.randrange(2)
        )
        requested_range = day(rng.choice(["2025-01-01", "2025-06-01"])), day(
            "2025-12-31"
        )
        request = (
            rng.randrange(90),
            rng.choice(TICKERS[:9]),
            *requested_range,
            rng.randint(1, 3),
        )
        rows.append(
            (response_id, *request, status, instant("2026-01-05") + delay, body)
        )
    return rows + [(1000 + row[0], *row[1:]) for row in rng.sample(rows, 15)]


def updates(rng: Random, count: int) -> list[tuple]:
    """Generate an out-of-order feed with few distinct bars, so most are corrected or withdrawn several times."""
    days = [
        day("2023-12-28"),
        day("2025-03-09"),
        *days_between("2025-12-20", "2026-01-12")[::2],
        None,
    ]
    rows = []
    for update_id in rng.sample(range(10 * count), count):
        trade_date = rng.choice(days)
        published_at = instant(
            f"{max(trade_date or date.min, day('2025-12-20'))}T21:00"
        ) + timedelta(
            hours=rng.choice([-2, 0, 6, 6, 30, 200]),
            microseconds=rng.choice([0, 0, 1, -1]),
        )
        close = rng.choice(
            [9.0, 10.0, 10.0, 11.00005, 20.0, 45.5, rng.choice(BAD_CLOSES)]
        )
        ticker = rng.choice([BENCHMARK, BENCHMARK, "A", "O'N\\", "ONCE", "NEW", None])
        rows.append(
            (update_id, ticker, trade_date, close, rng.random() < 0.3, published_at)
        )
    rows += [(-1, "DUST", day("2025-02-03"), None, True, instant("2026-01-02"))]
    rows += [(-2, "DUST", day("2025-02-04"), 1.0, True, instant("2026-01-03"))]
    rows += rng.choices(rows, k=count // 5)
    rng.shuffle(rows)
    return rows


def _arrivals(rng: Random, feed: list[tuple]) -> list[tuple]:
    """Assign arrival times: most shortly after the publish time, some days later and some before it."""
    delays = [
        timedelta(minutes=minutes)
        for minutes in (0, 1, 1, 30, 30, 30, 5_000, -2, -20_000)
    ]
    return [
        (i, (row[-1] + rng.choice(delays)).replace(microsecond=0), *row)
        for i, row in enumerate(feed)
    ]


def _delistings(rng: Random) -> list[tuple]:
    dates = [
        day("2025-04-01"),
        day("2025-06-01"),
        day("2025-08-14"),
        day("2025-10-31"),
        day("2027-01-01"),
    ]
    payouts = [Decimal(0), Decimal("2.5"), Decimal("77.0001"), Decimal(-1), None]
    return [
        (i, rng.choice(TICKERS[4:]), rng.choice(dates), rng.choice(payouts))
        for i in range(16)
    ]


def _portfolios(rng: Random) -> list[tuple]:
    calendar = days_between("2023-12-01", "2026-03-01")
    periods = [
        *[("2025-01-01", "2025-12-31"), ("2024-01-01", "2025-12-31")] * 4,
        ("2025-12-31", "2025-01-01"),
        ("2025-03-09", "2025-03-09"),
        ("2025-03-10", "2025-03-10"),
        ("2030-01-01", "2030-12-31"),
        ("1900-01-01", "9999-12-31"),
        *(map(str, sorted(rng.sample(calendar, 2))) for _ in range(17)),
    ]
    allocations = [
        "10000.00",
        "10000.00",
        "2500.50",
        "1000.00",
        "100.00",
        "0.00",
        "5.00",
        "-50.00",
    ]
    return [
        (
            portfolio_id,
            Decimal(allocations[portfolio_id % 8]),
            rng.choice(LEFTOVER_STRATEGIES),
            *map(day, period),
        )
        for portfolio_id, period in enumerate(periods)
    ]


def _members(rng: Random, tickers: list[str]) -> list[tuple]:
    symbols = [*tickers, "UNPRICED", None]
    baskets = [
        symbols,
        symbols,
        symbols[1:],
        *(rng.sample(symbols, rng.choice([1, 4, 5, 12, 20])) for _ in range(22)),
    ]
    baskets += [[BENCHMARK], [BENCHMARK, BENCHMARK], [BENCHMARK, None], [None]]
    return [
        (portfolio_id, ticker)
        for portfolio_id, basket in enumerate(baskets)
        for ticker in basket
    ]


def _splits(rng: Random) -> list[tuple]:
    dates = [
        *rng.sample(days_between("2024-01-01", "2025-12-31"), 14),
        day("2025-07-01"),
        day("2026-01-20"),
    ]
    share_counts = [1, 1, 2, 2, 3, 10, 0, None]
    return [
        (
            split_id,
            rng.choice(TICKERS[:8]),
            rng.choice(dates),
            rng.choice(share_counts),
            rng.choice(share_counts),
        )
        for split_id in rng.sample(range(1000), 80)
    ]
