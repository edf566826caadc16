"""DuckDB queries for the expected final state of each streaming job."""

from barvault.plans.common_sql import BAR_CONTENT, BARS, FEED_BARS, TYPED_BARS
from barvault.plans.limits_sql import bars_with_limits
from barvault.plans.series_sql import BARS_WITH_FACTOR, ST_PERIODS

STREAM_INGEST_BARS = f"""
    SELECT DISTINCT ON (symbol, event_date) {BAR_CONTENT}
    FROM (FROM {FEED_BARS} UNION ALL BY NAME FROM {BARS})
    ORDER BY fetched_at DESC NULLS LAST, row_id DESC"""

STREAM_COVERAGE = """
    SELECT dataset, log_key,
        min(start_date) FILTER (status = 'ok') AS covered_start,
        max(end_date) FILTER (status = 'ok') AS covered_end,
        count(*) FILTER (status = 'ok') AS ok_ranges,
        count(*) FILTER (status = 'error') AS failed_ranges,
        max(ingested_at) AS last_run_at,
        first(status = 'error' ORDER BY ingested_at DESC, status = 'error' DESC) AS is_failing
    FROM (SELECT DISTINCT * FROM ingest_log) GROUP BY 1, 2"""

STREAM_FEED_HEALTH = f"""
    SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_rows,
        count(*) FILTER (symbol IS NULL) AS bad_symbols,
        count(symbol) FILTER (event_date IS NULL) AS bad_dates,
        count(symbol) FILTER (event_date IS NOT NULL AND close_price IS NULL) AS null_closes,
        count(symbol) FILTER (event_date < fetched_at::DATE - 7) AS backfilled_rows,
        max(event_date) FILTER (symbol IS NOT NULL) AS newest_event_date
    FROM {TYPED_BARS} GROUP BY 1"""

STREAM_LIMIT_ALERTS = f"""
    SELECT row_id, symbol, event_date, fetched_at, close_price, limit_up, limit_down,
        CASE WHEN close_price > limit_up THEN 'up' ELSE 'down' END AS direction
    FROM {bars_with_limits(FEED_BARS)} WHERE is_breach"""

STREAM_ADJUSTED_CLOSE = f"""
    SELECT symbol, event_date, close_price, factor_date, back_adj_factor,
        close_price * back_adj_factor AS close_hfq
    FROM {BARS_WITH_FACTOR}"""

STREAM_ST_PERIODS = ST_PERIODS
