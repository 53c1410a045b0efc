"""Test that approximate aggregates match the exact results within their documented error bounds."""

import math

import numpy as np
import pytest

from closebook.plans import market, shared_sql
from closebook.plans.returns import DAILY_RETURNS_SQL, WEEKLY_RETURNS_SQL
from tests.comparing import run_sql, to_tuples


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact_sql = f"""SELECT date_trunc('month', trade_date)::DATE, list(daily_return ORDER BY daily_return)
                   FROM ({DAILY_RETURNS_SQL}) GROUP BY ALL"""
    returns_by_month = dict(to_tuples(run_sql(exact_sql, data_dir)))
    rows = market.approx_return_quantiles(spark, data_dir).collect()
    assert {row.month_start: row.return_count for row in rows} == {
        month: len(returns_by_month[month]) for month in returns_by_month
    }
    for month, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip([0.01, 0.05, 0.5, 0.95, 0.99], estimates):
            min_rank = math.floor((quantile - 0.001) * count)
            max_rank = math.ceil((quantile + 0.001) * count) + 1
            assert (
                returns_by_month[month][max(min_rank, 1) - 1]
                <= estimate
                <= returns_by_month[month][min(max_rank, count) - 1]
            )


def test_percentile_ranks_are_within_error_bound_and_monotonic(spark, data_dir):
    exact_sql = f"""SELECT requested_symbol, week_start, weekly_return, cume_dist() OVER in_week AS at_most,
                        (rank() OVER in_week - 1) / count(*) OVER (PARTITION BY week_start) AS below
                 FROM ({WEEKLY_RETURNS_SQL}) WINDOW in_week AS (PARTITION BY week_start ORDER BY weekly_return)"""
    exact = run_sql(exact_sql, data_dir).to_pandas()
    approx = market.approx_weekly_percentiles(spark, data_dir).toArrow().to_pandas()
    joined = exact.merge(approx).sort_values(["week_start", "weekly_return"])
    assert len(joined) == len(exact) == len(approx)
    assert joined.standing.between(
        np.maximum(joined.below - 0.01, 0), np.minimum(joined.at_most + 0.01, 1)
    ).all()
    diffs = joined.groupby("week_start")[["weekly_return", "standing"]].diff().dropna()
    assert (diffs.standing >= 0).all() and (
        diffs.standing[diffs.weekly_return == 0] == 0
    ).all()


def test_ticker_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""SELECT label, count(*), count(DISTINCT requested_symbol)
                 FROM (SELECT *, unnest([strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'all']) AS label
                       FROM daily_prices
                       WHERE requested_symbol IS NOT NULL AND trade_date IS NOT NULL AND {shared_sql.USABLE_CLOSE})
                 GROUP BY ALL ORDER BY ALL"""
    exact = to_tuples(run_sql(exact_sql, data_dir))
    approx = sorted(market.approx_active_tickers(spark, data_dir).collect())
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    assert all(
        abs(row.ticker_estimate - exact_row[2]) <= max(2, 0.05 * exact_row[2])
        for row, exact_row in zip(approx, exact)
    )
