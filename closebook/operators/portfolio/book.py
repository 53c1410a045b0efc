"""Many portfolios at once, each with its own tickers, period, allocation and leftover strategy."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_from_unix_date,
    expr,
    lit,
    unix_date,
)

from closebook.defaults import MOST_EXPENSIVE_FIRST
from closebook.distributed.actions import run_concurrently
from closebook.distributed.checkpoints import checkpoint, checkpoint_counted
from closebook.distributed.skew import BROADCAST_LIMIT, GROUP_LIMIT, HotKeys
from closebook.functions.columns import ColumnOrName, alias_columns
from closebook.functions.prices import bar_price, to_money
from closebook.operators.histories import (
    close_at,
    day_at,
    price_histories,
    with_period_bar_indexes,
)
from closebook.operators.portfolio.allocation import (
    buy_shares_distributed,
    buy_shares_single_task,
    validate_strategy,
)
from closebook.sources.tables import read_tables


class PortfolioBook:
    """Portfolios, their members and the prices used to value them.

    The constructor eagerly counts members to detect skew. Portfolios and tickers with more than
    ``group_limit`` member rows are salted in joins, and such portfolios are never collected into one row.
    """

    def __init__(
        self,
        prices: DataFrame,
        portfolios: DataFrame,
        members: DataFrame,
        group_limit: int = GROUP_LIMIT,
    ) -> None:
        self.prices = prices
        self.portfolios = portfolios
        self.group_limit = group_limit
        # Collect epoch days because very old dates do not survive conversion to Python unchanged.
        date_range = portfolios.agg(
            unix_date(F.min("start_date")), unix_date(F.max("end_date"))
        )
        self.member_bound, self._span = run_concurrently(
            prices.sparkSession, members.count, date_range.first
        )
        self.members = members.filter("requested_symbol IS NOT NULL").distinct()
        self._held_tickers = (
            members.select("requested_symbol")
            if self.member_bound <= BROADCAST_LIMIT
            else None
        )
        if self.member_bound > group_limit:
            self.members, self.member_bound = checkpoint_counted(self.members)
        self.long_lists = HotKeys.find(
            self.members, ["portfolio_id"], group_limit, self.member_bound
        )
        self.popular_tickers = HotKeys.find(
            self.members, ["requested_symbol"], group_limit, self.member_bound
        )

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "PortfolioBook":
        """Load a book from a directory of Parquet tables."""
        return cls(
            *read_tables(
                spark, data_dir, "daily_prices", "portfolios", "portfolio_members"
            )
        )

    @cached_property
    def histories(self) -> DataFrame:
        """Price histories over the book's overall date range, limited to member tickers if the book is small."""
        start_date, end_date = (
            date_from_unix_date(lit(epoch_day)) for epoch_day in self._span
        )
        prices = self.prices.filter(col("trade_date").between(start_date, end_date))
        if self._held_tickers is not None:
            prices = prices.join(
                broadcast(self._held_tickers), "requested_symbol", "left_semi"
            )
        return price_histories(prices, self.popular_tickers)

    def terms(self, leftover_strategy: str | None = None) -> DataFrame:
        """Return each portfolio's settings; ``leftover_strategy``, if given, overrides the configured strategy."""
        strategy = col("leftover_strategy")
        if leftover_strategy is not None:
            validate_strategy(leftover_strategy)
            strategy = lit(leftover_strategy)
        allocation = to_money(expr("greatest(allocation_per_stock, 0)"))
        settings = alias_columns(
            allocation=allocation, dearest_first=strategy == MOST_EXPENSIVE_FIRST
        )
        return self.portfolios.select(
            "portfolio_id", *settings, "start_date", "end_date"
        )

    def funded_terms(self, leftover_strategy: str | None = None) -> DataFrame:
        return self.terms(leftover_strategy).filter("allocation > 0")

    def members_with(
        self, per_portfolio: DataFrame, per_ticker: DataFrame
    ) -> DataFrame:
        """Join members to portfolio-level and ticker-level data."""
        return self.join_tickers(
            self.long_lists.join(self.members, per_portfolio, "requested_symbol"),
            per_ticker,
        )

    def join_tickers(self, per_member: DataFrame, per_ticker: DataFrame) -> DataFrame:
        """Join member rows to ticker-level data with a sort-merge hint.

        Spark underestimates array sizes and would otherwise broadcast histories that are too large.
        """
        return self.popular_tickers.join(
            per_member, per_ticker.hint("merge"), "portfolio_id"
        )

    def priced_members(self, terms: DataFrame) -> DataFrame:
        """Return members that have bars in their period, with their history and ``first_bar, last_bar`` indexes.

        Each member joins to one history row rather than one row per day; binary search locates the period.
        """
        return with_period_bar_indexes(self.members_with(terms, self.histories)).filter(
            "first_bar <= last_bar"
        )

    def by_size(self, positions: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split positions into portfolios that fit in one task and larger ones (``None`` if there are none)."""
        if not self.long_lists:
            return positions, None
        positions = checkpoint(positions)
        distinct_members = positions.select(
            "portfolio_id", "requested_symbol"
        ).distinct()
        large_portfolios = HotKeys.find(
            distinct_members, ["portfolio_id"], self.group_limit
        )
        return (
            large_portfolios.split(positions) if large_portfolios else (positions, None)
        )

    def buy(self, positions: DataFrame, *extra_keys: str) -> DataFrame:
        """Buy shares for the positions, with one purchase per combination of portfolio and ``extra_keys``."""
        keys = ["portfolio_id", *extra_keys]
        small_portfolios, large_portfolios = self.by_size(positions)
        holdings = buy_shares_single_task(small_portfolios, keys)
        return (
            holdings
            if large_portfolios is None
            else holdings.unionByName(buy_shares_distributed(large_portfolios, keys))
        )

    def holdings(
        self, *extra_columns: ColumnOrName, leftover_strategy: str | None = None
    ) -> DataFrame:
        """Return the holdings of all portfolios with a positive allocation."""
        return self.buy(
            to_positions(
                self.priced_members(self.funded_terms(leftover_strategy)),
                *extra_columns
            )
        )


def to_positions(priced_members: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Replace each member's history with money-typed ``start_close`` and ``end_close``, keeping ``extra_columns``."""
    start_close, end_close = (
        bar_price(close_at(bar), day_at(bar)) for bar in ("first_bar", "last_bar")
    )
    price_columns = alias_columns(start_close=start_close, end_close=end_close)
    return priced_members.select(
        "portfolio_id",
        "requested_symbol",
        "allocation",
        "dearest_first",
        *price_columns,
        *extra_columns
    )
