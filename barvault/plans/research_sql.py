"""DuckDB queries for the research results that can be computed exactly."""

from barvault.plans.common_sql import BARS, CALENDAR, RETURNS
from barvault.plans.limits_sql import LIMIT_PRICES
from barvault.plans.series_sql import DAILY_BARS_ADJ

TRAILING_RETURN_STATS = f"""
    SELECT symbol, event_date, close_hfq / lag(close_hfq, 20) OVER stock - 1 AS momentum_20,
        CASE WHEN count(*) OVER stock >= 20 THEN stddev_samp(ret) OVER (stock ROWS 19 PRECEDING) END
            AS volatility_20
    FROM ({DAILY_BARS_ADJ})
    WHERE is_trading AND close_price > 0 AND preclose > 0 AND back_adj_factor > 0
    WINDOW stock AS (PARTITION BY symbol ORDER BY event_date)"""

MOMENTUM_BACKTEST = f"""
    WITH dates AS (SELECT max(event_date) AS start_date FROM {CALENDAR}
        WHERE is_trading_day GROUP BY date_trunc('week', event_date)),
    periods AS (SELECT start_date, lead(start_date) OVER (ORDER BY start_date) AS end_date
        FROM dates QUALIFY end_date <= (SELECT max(event_date) FROM daily_bars)),
    stats AS (FROM ({TRAILING_RETURN_STATS}) JOIN ({DAILY_BARS_ADJ}) USING (symbol, event_date)),
    bought AS (
        SELECT symbol, start_date, end_date, close_hfq,
            (5 * (row_number() OVER (week ORDER BY momentum_20, symbol) - 1)
                // count(*) OVER week + 1)::INT AS quintile
        FROM stats LEFT JOIN ({LIMIT_PRICES}) USING (symbol, event_date)
        JOIN periods ON event_date = start_date
        WHERE momentum_20 IS NOT NULL AND NOT is_st
            AND (limit_up IS NULL OR limit_up - close_price > 1e-6)
        WINDOW week AS (PARTITION BY start_date)),
    quintiles AS (
        SELECT b.start_date, b.quintile, b.end_date, count(*) AS n_stocks,
            count(*) - count(earlier.symbol) AS n_entered,
            avg(sold.close_hfq / b.close_hfq - 1) AS mean_ret
        FROM bought AS b
        ASOF JOIN stats AS sold ON b.symbol = sold.symbol AND b.end_date >= sold.event_date
        LEFT JOIN bought AS earlier ON earlier.symbol = b.symbol
            AND earlier.end_date = b.start_date AND earlier.quintile = b.quintile
        GROUP BY ALL)
    SELECT *, product(1 + mean_ret) OVER (PARTITION BY quintile ORDER BY start_date) AS net_value
    FROM quintiles"""

_TRADING_DAYS = f"""(
    SELECT event_date, row_number() OVER (ORDER BY event_date) AS day_no
    FROM {CALENDAR} WHERE is_trading_day)"""

SIGNAL_RANK_IC = f"""
    WITH stats AS MATERIALIZED (
        SELECT symbol, event_date, close_hfq, momentum_20, volatility_20, turnover_pct
        FROM ({TRAILING_RETURN_STATS}) JOIN ({DAILY_BARS_ADJ}) USING (symbol, event_date)
        JOIN {BARS} USING (symbol, event_date)),
    periods AS MATERIALIZED (
        SELECT a.event_date, horizon, b.event_date AS end_date
        FROM {_TRADING_DAYS} AS a, unnest([1, 5, 20]) AS horizons(horizon), {_TRADING_DAYS} AS b
        WHERE b.day_no = a.day_no + horizon
            AND b.event_date <= (SELECT max(event_date) FROM daily_bars)),
    observed AS MATERIALIZED (
        FROM stats UNPIVOT (signal FOR signal_name IN (momentum_20, volatility_20, turnover_pct))
        JOIN periods USING (event_date)),
    outcomes AS (
        SELECT o.*, later.close_hfq / o.close_hfq - 1 AS ret FROM observed AS o
        ASOF JOIN stats AS later ON o.symbol = later.symbol AND o.end_date >= later.event_date),
    ranked AS (
        SELECT *, rank() OVER (day ORDER BY signal) - rank() OVER (day ORDER BY signal DESC) AS x,
            rank() OVER (day ORDER BY ret) - rank() OVER (day ORDER BY ret DESC) AS y
        FROM outcomes WINDOW day AS (PARTITION BY signal_name, horizon, event_date))
    SELECT signal_name, horizon, event_date, end_date, count(*) AS n_stocks,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_ic
    FROM ranked GROUP BY ALL"""

EVENT_STUDY = f"""
    WITH changes AS (
        SELECT symbol, event_date, is_st > lag(is_st) OVER stock AS st_start,
            is_st < lag(is_st) OVER stock AS st_end,
            is_trading > lag(is_trading) OVER stock AS resumption,
            back_adj_factor <> lag(back_adj_factor) OVER stock AS factor_change
        FROM ({DAILY_BARS_ADJ}) WINDOW stock AS (PARTITION BY symbol ORDER BY event_date)),
    happenings AS (
        FROM changes
        UNPIVOT (happened FOR event_kind IN (st_start, st_end, resumption, factor_change))
        JOIN {_TRADING_DAYS} USING (event_date) WHERE happened),
    moves AS (
        SELECT symbol, day_no, ret - avg(ret) OVER (PARTITION BY event_date) AS abnormal
        FROM {RETURNS} JOIN {_TRADING_DAYS} USING (event_date)),
    profile AS (
        SELECT event_kind, (m.day_no - h.day_no)::INT AS day_offset, count(*) AS n_events,
            avg(abnormal) AS mean_abnormal, stddev_samp(abnormal) AS std_abnormal
        FROM happenings AS h JOIN moves AS m USING (symbol)
        WHERE m.day_no - h.day_no BETWEEN -10 AND 20 GROUP BY ALL)
    SELECT *, sum(mean_abnormal) OVER (PARTITION BY event_kind ORDER BY day_offset) AS cum_abnormal
    FROM profile"""

MARKET_BETA = f"""
    SELECT symbol, count(*) AS n_days,
        CASE WHEN count(DISTINCT market) > 1 THEN covar_pop(ret, market) / var_pop(market) END
            AS beta,
        avg(ret) - beta * avg(market) AS intercept,
        CASE WHEN beta IS NOT NULL AND count(DISTINCT ret) > 1 THEN corr(ret, market) ^ 2 END
            AS r_squared
    FROM (SELECT *, avg(ret) OVER (PARTITION BY event_date) AS market FROM {RETURNS})
    GROUP BY symbol HAVING n_days >= 60"""

CLIPPED_RETURN_OUTLIERS = f"""
    WITH RECURSIVE passes AS (
        SELECT symbol, event_date, ret, 0 AS round_no, false AS is_out, true AS goes_on
        FROM {RETURNS}
        UNION ALL
        SELECT *, bool_or(is_out) OVER (PARTITION BY symbol) FROM (
            SELECT symbol, event_date, ret, round_no + 1,
                abs(ret - avg(ret) OVER stock) > 4 * stddev_samp(ret) OVER stock + 1e-12 AS is_out
            FROM passes WHERE goes_on AND NOT passes.is_out WINDOW stock AS (PARTITION BY symbol)))
    SELECT symbol, event_date, ret, round_no FROM passes WHERE is_out"""

COMOVEMENT_GROUPS = f"""
    WITH RECURSIVE members AS (
        SELECT DISTINCT index_code, symbol FROM index_constituents
        QUALIFY event_date = max(event_date) OVER (PARTITION BY index_code)),
    series AS (
        SELECT index_code, symbol, event_date, ret FROM members JOIN {RETURNS} USING (symbol)),
    links AS (
        SELECT index_code, a.symbol, b.symbol AS other
        FROM series AS a JOIN series AS b USING (index_code, event_date)
        GROUP BY ALL HAVING count(*) >= 60 AND corr(a.ret, b.ret) >= 0.5
            AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)),
    reached AS (
        SELECT index_code, symbol, symbol AS other FROM members
        UNION
        SELECT r.index_code, r.symbol, l.other
        FROM reached AS r JOIN links AS l ON l.index_code = r.index_code AND l.symbol = r.other)
    SELECT index_code, symbol, min(other) AS group_id, count(*) AS group_size
    FROM reached GROUP BY 1, 2"""
