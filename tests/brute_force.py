"""Plain Python reference implementations used to verify the distributed versions."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import cycle

TICK = Decimal("0.0001")


def as_money(amount: float) -> Decimal:
    return Decimal(repr(amount)).quantize(TICK, ROUND_HALF_UP)


def share_price(close: float) -> Decimal:
    return max(as_money(close), TICK)


def histories(prices: Iterable[tuple]) -> dict[str, dict[date, float]]:
    """Return each ticker's valid bars in date order."""
    valid_rows = [
        row[1:] for row in prices if None not in row[1:] and 0 < row[3] < math.inf
    ]
    bars = defaultdict(dict)
    for ticker, trade_date, close in sorted(valid_rows):
        bars[ticker][trade_date] = close
    return bars


def ticker_lists(members: Iterable[tuple]) -> dict[int, set[str]]:
    tickers_by_portfolio = defaultdict(set)
    for portfolio_id, ticker in members:
        if ticker is not None:
            tickers_by_portfolio[portfolio_id].add(ticker)
    return tickers_by_portfolio


def buy(
    prices: Mapping[str, Decimal], capital: Decimal, highest_first: bool
) -> tuple[dict[str, int], Decimal]:
    """Allocate capital equally in whole shares, then spend the leftover cash round-robin, one share at a time."""
    shares = {
        ticker: int(capital // (price * len(prices)))
        for ticker, price in prices.items()
    }
    cash = capital - sum(shares[ticker] * price for ticker, price in prices.items())
    buy_order = cycle(
        sorted(
            prices,
            key=lambda ticker: (
                -prices[ticker] if highest_first else prices[ticker],
                ticker,
            ),
        )
    )
    min_price = min(prices.values(), default=math.inf)
    while cash >= min_price:
        ticker = next(buy_order)
        if prices[ticker] <= cash:
            shares[ticker] += 1
            cash -= prices[ticker]
    return shares, cash
