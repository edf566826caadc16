"""DuckDB reference queries for coverage, failures and worklists."""

from barvault.plans.common_sql import (
    CALENDAR,
    REQUEST_END,
    REQUEST_START,
    REQUESTS,
    SECURITIES,
    covered,
    symbol_worklist,
    uncovered,
)

COVERAGE = """
    SELECT dataset, log_key, min(start_date) AS covered_start, max(end_date) AS covered_end
    FROM ingest_log WHERE status = 'ok' GROUP BY 1, 2"""

COVERAGE_HOLES = """
    WITH days AS (
        SELECT DISTINCT dataset, log_key,
            unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
        FROM ingest_log WHERE status = 'ok')
    SELECT dataset, log_key, day + 1 AS hole_start,
        lead(day) OVER (PARTITION BY dataset, log_key ORDER BY day) - 1 AS hole_end,
        (hole_end - day)::INT AS n_days
    FROM days QUALIFY n_days > 0"""

RUN_SUMMARY = """
    SELECT run_id, dataset, min(ingested_at) AS run_at, count(*) AS n_ranges,
        sum(rows_fetched)::BIGINT AS rows_fetched,
        CASE WHEN bool_and(rows_inserted IS NOT NULL) THEN sum(rows_inserted)::BIGINT END
            AS rows_inserted,
        count(*) FILTER (status = 'error') AS failures,
        CASE WHEN bool_or(status = 'error') THEN 'partial' ELSE 'ok' END AS status
    FROM (SELECT DISTINCT * FROM ingest_log) GROUP BY 1, 2"""

UNRESOLVED_FAILURES = """
    SELECT dataset, log_key, count(*) AS failed_attempts,
        min(start_date) AS retry_start, max(end_date) AS retry_end,
        max(ingested_at) AS last_failed_at,
        first(error_text ORDER BY ingested_at DESC, error_text DESC NULLS LAST) AS last_error
    FROM (SELECT DISTINCT * FROM ingest_log) AS e
    WHERE status = 'error' AND NOT EXISTS (
        FROM ingest_log AS ok
        WHERE ok.status = 'ok' AND ok.dataset = e.dataset AND ok.log_key = e.log_key
            AND ok.ingested_at > e.ingested_at
            AND (e.start_date IS NULL OR e.end_date IS NULL
                OR ok.start_date <= e.start_date AND ok.end_date >= e.end_date))
    GROUP BY 1, 2"""

SELECT_UNIVERSE = f"""
    SELECT r.symbol, s.symbol IS NOT NULL AS is_known, count(*) AS n_requests,
        list_date, delist_date
    FROM {REQUESTS} AS r LEFT JOIN {SECURITIES} AS s ON s.symbol = r.symbol
    WHERE r.symbol IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT symbol, true, 0, list_date, delist_date FROM {SECURITIES}
    WHERE NOT EXISTS (FROM symbol_requests)"""

CLIP_TO_LISTING = f"""
    SELECT symbol, greatest({REQUEST_START}, list_date) AS clipped_start,
        least({REQUEST_END}, delist_date) AS clipped_end
    FROM {SECURITIES} WHERE clipped_start <= clipped_end"""

BACKFILL_WORKLIST = f"""
    SELECT 'daily_bars' AS dataset, * FROM {symbol_worklist("daily_bars")}
    UNION ALL SELECT 'adjust_factors', * FROM {symbol_worklist("adjust_factors")}"""

_CLIPPED_REQUESTS = f"""(
    SELECT request_id, symbol, cs, ce,
        greatest(coalesce(start_date, {REQUEST_START}), list_date) AS s,
        least(coalesce(end_date, requested_at::DATE - 1), delist_date) AS e
    FROM {REQUESTS} JOIN {SECURITIES} USING (symbol)
    LEFT JOIN {covered("daily_bars")} ON log_key = symbol AND refetch IS NOT TRUE)"""

MISSING_RANGES = f"""
    SELECT request_id, side, symbol, s AS clipped_start, e AS clipped_end, start_date, end_date
    FROM {uncovered(_CLIPPED_REQUESTS)}"""

WEEKLY_SAMPLE_DATES = f"""
    SELECT date_trunc('week', event_date)::DATE AS week_start, max(event_date) AS sample_date
    FROM {CALENDAR}
    WHERE is_trading_day AND event_date BETWEEN {REQUEST_START} AND DATE '2026-12-09' GROUP BY 1"""

RUN_FAILURES = """
    WITH entries AS (SELECT DISTINCT * FROM ingest_log),
    attempts AS (
        SELECT run_id, dataset, log_key, min(ingested_at) AS run_at, count(*) AS n_ranges,
            count(*) FILTER (status = 'error') AS failed_ranges,
            row_number() OVER (PARTITION BY dataset, log_key ORDER BY run_at, run_id) AS number
        FROM entries GROUP BY run_id, dataset, log_key),
    placed AS (
        SELECT *, max(if(failed_ranges = 0, number, 0)) OVER history AS last_success,
            min(if(failed_ranges = 0, run_at, NULL))
                OVER (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovered_at
        FROM attempts WINDOW history AS (PARTITION BY dataset, log_key ORDER BY number)),
    errors AS (SELECT DISTINCT ON (run_id, dataset, log_key) * FROM entries WHERE status = 'error'
        ORDER BY start_date NULLS LAST, end_date NULLS LAST, error_text NULLS LAST)
    SELECT run_id, dataset, log_key, run_at, n_ranges, failed_ranges, start_date, end_date,
        error_text, number - last_success AS failures_in_a_row, recovered_at
    FROM placed JOIN errors USING (run_id, dataset, log_key)"""
