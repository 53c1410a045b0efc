"""Test the monthly growth-leader backtest against a reference implementation and a hand-calculated scenario."""

import math
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from itertools import groupby

import pytest

from closebook.defaults import CHEAPEST_FIRST, MOST_EXPENSIVE_FIRST
from closebook.distributed.skew import GROUP_LIMIT
from closebook.operators.portfolio.backtest import growth_leader_backtest
from closebook.operators.portfolio.book import PortfolioBook
from tests import brute_force
from tests.building import calendar_rows, day, price_rows
from tests.comparing import assert_same_rows


def to_month_index(when):
    return when.year * 12 + when.month


@dataclass
class ReferenceMarket:
    closes: dict[str, dict[date, float]]
    splits: dict[tuple[str, date], float]
    payouts: dict[str, tuple[date, Decimal]]

    @classmethod
    def of(cls, tables):
        trading_days = {row[0] for row in tables["trading_days"]}
        valid_splits = sorted(
            row for row in tables["stock_splits"] if row[3] and row[4]
        )
        valid_delistings = [
            row for row in tables["delistings"] if row[3] is not None and row[3] >= 0
        ]
        payouts = {
            row[1]: row[2:]
            for row in sorted(
                valid_delistings, key=lambda row: (-row[2].toordinal(), row[0])
            )
        }
        bars = [row for row in tables["daily_prices"] if row[2] in trading_days]
        return cls(
            brute_force.histories(
                row
                for row in bars
                if row[1] not in payouts or row[2] < payouts[row[1]][0]
            ),
            {
                (ticker, dt): new_shares / old_shares
                for _, ticker, dt, old_shares, new_shares in valid_splits
            },
            payouts,
        )

    def payout(self, ticker, as_of):
        delisting_date, price = self.payouts.get(ticker, (date.max, None))
        return price if delisting_date <= as_of else None

    def multiple(self, ticker, start_date, end_date):
        splits = sorted(self.splits.items())
        return math.prod(
            ratio
            for (symbol, dt), ratio in splits
            if symbol == ticker and start_date < dt <= end_date
        )

    def last_traded(self, ticker, as_of):
        return max(dt for dt in self.closes[ticker] if dt <= as_of)

    def worth(self, lot, as_of, payout=None):
        ticker, shares, purchase_date = lot
        quote_date = self.last_traded(ticker, as_of)
        price = float(
            brute_force.share_price(self.closes[ticker][quote_date])
            if payout is None
            else payout
        )
        return brute_force.as_money(
            shares * (price * self.multiple(ticker, purchase_date, quote_date))
        )

    def leaders(self, tickers, as_of, top_n):
        ranked = []
        for ticker in tickers:
            closes = self.closes[ticker]
            lookback = [
                dt
                for dt in closes
                if 1 <= to_month_index(as_of) - to_month_index(dt) <= 6
            ]
            if as_of in closes and len(lookback) > 1:
                ratio = (
                    closes[lookback[-1]]
                    * self.multiple(ticker, lookback[0], lookback[-1])
                    / closes[lookback[0]]
                )
                ranked.append((-(ratio ** (1 / 6) - 1), ticker))
        return {
            ticker: brute_force.share_price(self.closes[ticker][as_of])
            for _, ticker in sorted(ranked)[:top_n]
        }


def run_reference_backtest(tables, leaders):
    market = ReferenceMarket.of(tables)
    members = brute_force.ticker_lists(tables["portfolio_members"])
    months = [
        list(days)
        for _, days in groupby(
            sorted(row[0] for row in tables["trading_days"]), to_month_index
        )
    ]
    for portfolio_id, allocation, strategy, start, end in tables["portfolios"]:
        cash = capital = allocation * len(members[portfolio_id])
        lots = []
        for as_of, *_, month_end in (
            days
            for days in months
            if capital > 0 and start <= days[0] and days[-1] <= end
        ):
            prev_day = date.fromordinal(as_of.toordinal() - 1)
            stale = [
                lot
                for lot in lots
                if to_month_index(as_of)
                - to_month_index(market.last_traded(lot[0], prev_day))
                > 3
            ]
            delisted = [
                lot
                for lot in lots
                if lot in stale or market.payout(lot[0], as_of) is not None
            ]
            sold = [
                lot
                for lot in lots
                if lot not in delisted and as_of in market.closes[lot[0]]
            ]
            halted = [lot for lot in lots if lot not in delisted + sold]
            cash += sum(
                market.worth(lot, prev_day, market.payout(lot[0], as_of))
                for lot in delisted
            )
            cash += sum(market.worth(lot, as_of) for lot in sold)
            leader_prices = market.leaders(members[portfolio_id], as_of, leaders)
            shares, cash = brute_force.buy(
                leader_prices, cash, strategy == MOST_EXPENSIVE_FIRST
            )
            bought = [
                (ticker, count, as_of)
                for ticker, count in sorted(shares.items())
                if count
            ]
            lots = halted + bought
            market_value = sum(market.worth(lot, month_end) for lot in lots)
            buy_summary = (
                ";".join(f"{ticker}:{count}" for ticker, count, _ in bought) or "none"
            )
            metrics = (
                cash,
                market_value,
                cash + market_value,
                float(cash + market_value) / float(capital) - 1,
            )
            yield portfolio_id, as_of.replace(day=1), as_of, buy_summary, len(
                halted
            ), len(delisted), *metrics


def run_backtest(frame, tables, group_limit=GROUP_LIMIT, **settings):
    prices_df, portfolios_df, members_df, *event_dfs = (
        frame(name, tables[name])
        for name in (
            "daily_prices",
            "portfolios",
            "portfolio_members",
            "stock_splits",
            "delistings",
            "trading_days",
        )
    )
    book = PortfolioBook(prices_df, portfolios_df, members_df, group_limit)
    return sorted(growth_leader_backtest(book, *event_dfs, **settings).collect())


@pytest.mark.parametrize("leaders, group_limit", [(5, GROUP_LIMIT), (2, 8)])
def test_backtest_matches_reference(frame, awkward, leaders, group_limit):
    rows = run_backtest(frame, awkward, group_limit, leaders=leaders)
    assert_same_rows(rows, run_reference_backtest(awkward, leaders))
    assert any(row.halted for row in rows) and any(row.delisted for row in rows)


def test_backtest_has_no_lookahead_bias(frame, awkward):
    cutoff = day("2025-05-01")
    snapshot = {
        **awkward,
        "daily_prices": [
            row for row in awkward["daily_prices"] if row[2] and row[2] < cutoff
        ],
        "stock_splits": [row for row in awkward["stock_splits"] if row[2] < cutoff],
        "delistings": [row for row in awkward["delistings"] if row[2] < cutoff],
    }
    results = [
        [row for row in run_backtest(frame, tables) if row.month_start < cutoff]
        for tables in (awkward, snapshot)
    ]
    assert results[0] == results[1]


@pytest.mark.parametrize(
    "payouts, last_month",
    [
        ([], ("FLAT:5", 0, 1, 36, 13 * 22)),
        ([Decimal(4), Decimal(10), None], ("FLAT:2", 0, 1, 30, 13 * 10)),
        ([Decimal(0)], ("none", 0, 1, 0, 0)),
    ],
)
def test_handles_split_followed_by_halt_and_delisting(frame, payouts, last_month):
    trading_days = [
        date(2025, month, day_of_month)
        for month in range(1, 7)
        for day_of_month in (3, 20)
    ]
    tables = {
        "daily_prices": [
            *price_rows("UP", dict(zip(trading_days, [10, 20, 30, 16, 20, 22]))),
            *price_rows("FLAT", dict.fromkeys(trading_days, 50)),
        ],
        "portfolios": [
            (1, Decimal(100), CHEAPEST_FIRST, day("2025-01-01"), day("2025-05-31"))
        ],
        "portfolio_members": [(1, "UP"), (1, "FLAT")],
        "stock_splits": [(1, "UP", day("2025-02-10"), 1, 2)],
        "delistings": [
            (notice_id, "UP", day("2025-04-10"), payout)
            for notice_id, payout in enumerate(payouts)
        ],
        "trading_days": calendar_rows(trading_days),
    }
    rows = run_backtest(frame, tables, leaders=1, silent_months=1)
    assert [
        (row.bought, row.halted, row.delisted, row.cash, row.wealth) for row in rows
    ] == [
        ("none", 0, 0, 200, 200),
        ("UP:6", 0, 0, 20, 20 + 12 * 16),
        ("UP:13", 0, 0, 0, 13 * 22),
        ("none", 1, 0, 0, 13 * 22),
        last_month,
    ]
