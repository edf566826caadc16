"""DuckDB queries for the price-limit audit."""

from barvault.plans.common_sql import BARS, CALENDAR, SECURITIES

_FLAGGED_BARS = f"""(
    SELECT *, lag(is_trading) OVER (PARTITION BY symbol ORDER BY event_date) AS prev_trading
    FROM {BARS})"""


def _with_listing_day(bars: str) -> str:
    return f"""(
        WITH days AS (
            SELECT event_date AS day, count(*) OVER (ORDER BY event_date) AS so_far
            FROM {CALENDAR} WHERE is_trading_day),
        stocks AS (
            SELECT symbol, sec_name, board, list_date, delist_date, so_far - 1 AS before_listing
            FROM {SECURITIES} ASOF JOIN days ON list_date <= day)
        SELECT *, (so_far - before_listing)::INT AS listing_day
        FROM {bars} JOIN stocks USING (symbol) JOIN days ON day = event_date WHERE is_trading)"""


def bars_with_limits(bars: str) -> str:
    """Build a subquery of traded bars on known boards with their limit fractions and prices."""
    return f"""(
        SELECT *, CASE
            WHEN board = 'bse' THEN if(listing_day <= 1, NULL, 0.30)
            WHEN board = 'star' THEN if(listing_day <= 5, NULL, 0.20)
            WHEN board = 'chinext' AND event_date >= '2020-08-24'
                THEN if(list_date >= '2020-08-24' AND listing_day <= 5, NULL, 0.20)
            WHEN board <> 'chinext' AND list_date >= '2023-04-10' AND listing_day <= 5 THEN NULL
            WHEN listing_day <= 1 THEN if(event_date < '2014-06-13', NULL, 0.44)
            WHEN is_st AND event_date < '2026-07-06' THEN 0.05
            ELSE 0.10 END::DOUBLE AS limit_up_pct,
            limit_up_pct > 0.4 AS is_band,
            if(is_band, 0.36, limit_up_pct) AS limit_down_pct,
            if(preclose > 0, preclose, NULL) AS base,
            floor(100 * (base * (1 + limit_up_pct)) + 0.5 + 1e-9) / 100 AS limit_up,
            floor(100 * (base * (1 - limit_down_pct)) + 0.5 + 1e-9) / 100 AS limit_down,
            close_price > limit_up + 1e-6 OR close_price < limit_down - 1e-6 AS is_breach,
            abs(close_price - limit_up) <= 1e-6 AS at_top,
            abs(close_price - limit_down) <= 1e-6 AS at_bottom
        FROM {_with_listing_day(bars)} WHERE board IN ('main', 'chinext', 'star', 'bse', 'b_share'))"""


AUDITED_BARS = f"""(
    SELECT *, (delist_date - event_date)::INT AS days_to_delist, CASE
        WHEN is_breach IS NOT TRUE THEN NULL
        WHEN days_to_delist BETWEEN 1 AND 45 THEN 'delisting_period_first_day?'
        WHEN prev_trading IS FALSE THEN 'first_trade_after_suspension (relisting?)'
        WHEN listing_day = 1 THEN 'non_ipo_listing_day1?'
        ELSE 'unexplained' END AS reason
    FROM {bars_with_limits(_FLAGGED_BARS)})"""

PREV_TRADING = (
    f"SELECT symbol, event_date, is_trading, prev_trading FROM {_FLAGGED_BARS}"
)

LISTING_DAY = f"""
    SELECT symbol, event_date, board, list_date, listing_day, prev_trading
    FROM {_with_listing_day(_FLAGGED_BARS)}"""

LIMIT_RULES = f"""
    SELECT symbol, event_date, board, is_st, listing_day, limit_up_pct, limit_down_pct, is_band
    FROM {AUDITED_BARS}"""

LIMIT_PRICES = f"""
    SELECT symbol, event_date, preclose, limit_up, limit_down
    FROM {AUDITED_BARS} WHERE limit_up_pct IS NOT NULL AND preclose > 0"""

LIMIT_BREACHES = f"""
    SELECT symbol, event_date, board, preclose, close_price, limit_up_pct, limit_down_pct,
        limit_up, limit_down, close_price / preclose - 1 AS ret
    FROM {AUDITED_BARS} WHERE is_breach"""

LIMIT_HITS = f"""
    SELECT event_date, board, count(*) AS limited_bars,
        count(*) FILTER (at_top) AS limit_up_closes,
        count(*) FILTER (at_bottom) AS limit_down_closes
    FROM {AUDITED_BARS} WHERE limit_up IS NOT NULL AND close_price IS NOT NULL GROUP BY 1, 2"""

CLASSIFY_BREACHES = f"""
    SELECT symbol, event_date, listing_day, prev_trading, days_to_delist, reason
    FROM {AUDITED_BARS} WHERE is_breach"""

BREACH_SUMMARY = f"""
    SELECT board, year(event_date)::INT AS event_year,
        count(*) AS checked_rows, count(reason) AS breaches,
        count(*) FILTER (reason LIKE 'delisting%') AS near_delisting,
        count(*) FILTER (reason LIKE 'first_trade%') AS after_suspension,
        count(*) FILTER (reason LIKE 'non_ipo%') AS first_day,
        count(*) FILTER (reason = 'unexplained') AS unexplained
    FROM ({LISTING_DAY}) LEFT JOIN ({CLASSIFY_BREACHES}) USING (symbol, event_date) GROUP BY 1, 2"""

UNEXPLAINED_BREACH_EXAMPLES = f"""
    SELECT symbol, sec_name, board, event_date, is_st, listing_day, preclose, close_price,
        limit_up_pct, limit_down_pct,
        round_even((close_price / preclose - 1) * 10000, 0) / 10000 AS ret, reason
    FROM {AUDITED_BARS} WHERE reason = 'unexplained' ORDER BY symbol, event_date LIMIT 15"""

LIMIT_STREAKS = f"""
    WITH sided AS (
        SELECT *, CASE WHEN at_top THEN 'up' WHEN at_bottom THEN 'down' END AS direction
        FROM {AUDITED_BARS}),
    turned AS (
        SELECT *, direction IS DISTINCT FROM
            lag(direction) OVER (PARTITION BY symbol ORDER BY event_date) AS is_turn
        FROM sided)
    SELECT symbol, min(event_date) AS start_date, max(event_date) AS end_date, direction,
        count(*) AS n_days, arg_min(listing_day, event_date) AS start_listing_day
    FROM (
        SELECT *, count_if(is_turn) OVER (PARTITION BY symbol ORDER BY event_date) AS n
        FROM turned)
    WHERE direction IS NOT NULL GROUP BY symbol, direction, n HAVING n_days >= 2"""
