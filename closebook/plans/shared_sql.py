"""Common table expressions (CTEs) shared by the ``*_SQL`` queries."""

USABLE_CLOSE = "close_price > 0 AND isfinite(close_price)"
IN_FIRST_HALF = "trade_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'"

BARS = f"""bars AS (
    SELECT requested_symbol, trade_date, max(close_price) AS close_price
    FROM daily_prices
    WHERE requested_symbol IS NOT NULL AND trade_date IS NOT NULL AND {USABLE_CLOSE}
    GROUP BY ALL)"""

LAGGED_BARS = """moves AS (
    SELECT *, lag(trade_date) OVER by_day AS previous_date, lag(close_price) OVER by_day AS previous_close,
           lead(close_price) OVER by_day AS next_close, row_number() OVER by_day AS bar_no
    FROM bars
    WINDOW by_day AS (PARTITION BY requested_symbol ORDER BY trade_date))"""

COMPANY_NAMES = """names AS (
    SELECT symbol AS requested_symbol, min(company_name) AS company_name
    FROM companies WHERE symbol IS NOT NULL GROUP BY ALL)"""

FIRST_AND_LAST = """min(trade_date) AS start_date, arg_min(close_price, trade_date) AS start_close,
           max(trade_date) AS end_date, arg_max(close_price, trade_date) AS end_close"""

GAINS = f"""gains AS (
    SELECT *, (end_close - start_close) / start_close AS relative_gain
    FROM (SELECT requested_symbol, {FIRST_AND_LAST} FROM bars GROUP BY ALL))"""

GROWTH = f"""growth AS (
    SELECT *, pow(end_close / start_close, 1 / 6) - 1 AS monthly_cagr
    FROM (SELECT requested_symbol, {FIRST_AND_LAST} FROM bars WHERE {IN_FIRST_HALF} GROUP BY ALL))"""

WEEKS = """weeks AS (
    SELECT requested_symbol, date_trunc('week', trade_date)::DATE AS week_start, max(trade_date) AS week_end,
           arg_max(close_price, trade_date) AS week_close, max(close_price) AS week_high,
           min(close_price) AS week_low, count(*) AS bar_count
    FROM bars GROUP BY ALL),
week_returns AS (
    SELECT requested_symbol, week_start, week_end, lag(week_close) OVER by_week AS previous_week_close, week_close,
           (week_close - previous_week_close) / previous_week_close AS weekly_return,
           ((week_start - lag(week_start) OVER by_week) // 7)::INTEGER AS weeks_apart
    FROM weeks
    WINDOW by_week AS (PARTITION BY requested_symbol ORDER BY week_start)
    QUALIFY previous_week_close IS NOT NULL)"""

SPLITS = """splits AS (
    SELECT * FROM stock_splits WHERE shares_before > 0 AND shares_after > 0
    QUALIFY row_number() OVER (PARTITION BY requested_symbol, split_date ORDER BY split_id DESC) = 1)"""

UPDATES = f"""usable_updates AS (
    SELECT DISTINCT requested_symbol, trade_date, IF(withdrawn, NULL, close_price) AS close_price,
           published_at, update_id
    FROM price_updates
    WHERE requested_symbol IS NOT NULL AND trade_date IS NOT NULL AND (withdrawn OR {USABLE_CLOSE})),
standing AS (
    SELECT * FROM usable_updates
    QUALIFY row_number() OVER (
        PARTITION BY requested_symbol, trade_date ORDER BY published_at DESC, update_id DESC) = 1)"""

VENDOR_ITEMS = f"""answers AS (
    SELECT *, IF(http_status = 200 AND json_valid(payload), payload, 'null')::JSON AS body,
           json_type(body) = 'OBJECT'
           AND coalesce(json_type(body, '$.results'), 'NULL') IN ('NULL', 'ARRAY') AS readable,
           json_extract(body, '$.results[*]') AS results
    FROM vendor_responses),
items AS (
    SELECT response_id, (item_no - 1)::INTEGER AS item_no, symbol, fetched_at,
           IF(json_type(item, '$.t') IN ('BIGINT', 'UBIGINT'),
              DATE '1970-01-01' + floor((item ->> 't')::DOUBLE / 86400000)::INTEGER, NULL) AS trade_date,
           IF(json_type(item, '$.c') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), (item ->> 'c')::DOUBLE, NULL) AS close_price
    FROM (SELECT response_id, symbol, fetched_at, unnest(results) AS item, generate_subscripts(results, 1) AS item_no
          FROM answers WHERE readable)),
vendor_closes AS (
    SELECT symbol, trade_date, close_price, response_id FROM items WHERE trade_date IS NOT NULL AND {USABLE_CLOSE}
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, response_id DESC, close_price DESC) = 1)"""


def as_money(close: str) -> str:
    """Build SQL that casts a close to ``DECIMAL(28, 4)``, with a minimum of 0.0001.

    Casting through ``VARCHAR`` rounds the decimal digits rather than the binary value.
    """
    return f"IF({close} < 0.0001, 0.0001, {close})::VARCHAR::DECIMAL(28, 4)"


# Derive ``holdings`` from ``positions``, using a recursive CTE to spend leftover cash one share at a time.
HOLDINGS = """lots AS (
    SELECT *, ((allocation * 10000)::HUGEINT // (start_close * 10000)::HUGEINT)::BIGINT AS base_shares,
           (allocation - base_shares * start_close)::DECIMAL(28, 4) AS leftover,
           row_number() OVER (
               PARTITION BY portfolio_id
               ORDER BY IF(dearest_first, -start_close, start_close), requested_symbol) AS turn
    FROM positions),
buys(portfolio_id, prices, cash, turn) AS (
    SELECT portfolio_id, list(start_close ORDER BY turn), sum(leftover), 0::BIGINT FROM lots GROUP BY portfolio_id
    UNION ALL
    SELECT portfolio_id, prices, cash - prices[next_turn], next_turn
    FROM (SELECT *, coalesce(turn + list_position(affordable[turn + 1:], true),
                             list_position(affordable, true)) AS next_turn
          FROM (SELECT *, [price <= cash FOR price IN prices] AS affordable FROM buys))
    WHERE next_turn IS NOT NULL),
holdings AS (
    SELECT lots.*, coalesce(bought, 0) AS extra_shares, base_shares + coalesce(bought, 0) AS shares, cash_remaining
    FROM lots
    LEFT JOIN (SELECT portfolio_id, turn, count(*) AS bought FROM buys GROUP BY ALL) USING (portfolio_id, turn)
    JOIN (SELECT portfolio_id, min(cash)::DECIMAL(28, 4) AS cash_remaining FROM buys GROUP BY ALL)
    USING (portfolio_id))"""

HOLDING_TOTALS = """coalesce(sum(shares), 0)::BIGINT AS total_shares,
       coalesce(sum(shares * start_close), 0)::DECIMAL(28, 4) AS total_invested,
       coalesce(max(cash_remaining), 0)::DECIMAL(28, 4) AS cash_remaining,
       coalesce(sum(shares * end_close), 0)::DECIMAL(28, 4) AS end_value"""

EXTRA_SHARE_BUYS = """coalesce(
    string_agg(requested_symbol || ':' || extra_shares, ';' ORDER BY requested_symbol) FILTER (extra_shares > 0),
    'none') AS extra_share_buys"""

UNIVERSE_POSITIONS = f"""positions AS (
    SELECT 0 AS portfolio_id, requested_symbol, 10000 AS allocation, false AS dearest_first,
           {as_money("start_close")} AS start_close, {as_money("end_close")} AS end_close
    FROM gains)"""


def portfolio_holdings(
    expensive_first: str = "leftover_strategy = 'expensive_first'",
) -> str:
    """Build the ``member_bars``, ``positions`` and ``holdings`` CTEs for all portfolios."""
    return f"""{BARS},
member_bars AS (
    SELECT portfolio_id, requested_symbol, trade_date, close_price
    FROM (SELECT DISTINCT * FROM portfolio_members)
    JOIN portfolios USING (portfolio_id) JOIN bars USING (requested_symbol)
    WHERE trade_date BETWEEN start_date AND end_date),
positions AS (
    SELECT portfolio_id, requested_symbol, allocation_per_stock AS allocation, {expensive_first} AS dearest_first,
           {as_money("start_close")} AS start_close, {as_money("end_close")} AS end_close
    FROM (SELECT portfolio_id, requested_symbol, {FIRST_AND_LAST} FROM member_bars GROUP BY ALL)
    JOIN portfolios USING (portfolio_id)
    WHERE allocation_per_stock > 0),
{HOLDINGS}"""
