"""DuckDB reference queries for landing, parsing and profiling feeds."""

from barvault.plans.common_sql import (
    BAR_CONTENT,
    BOARD,
    CONTENT,
    FEED_BARS,
    FEED_FACTORS,
    KEYS,
    REQUESTS,
    SECURITIES,
    TYPED_BARS,
    day,
    parse_flag,
    has_exchange_affix,
    is_bare_code,
    latest,
    symbol,
)
from barvault.plans.coverage_sql import BACKFILL_WORKLIST


def _pull_summary_sql(feed: str) -> str:
    return f"""
        SELECT '{feed}' AS feed, fetched_at::DATE AS fetch_date, run_id, count(*) AS n_rows,
            min(row_id) AS first_row_id, max(row_id) AS last_row_id,
            sum(len([1 FOR cell IN cells IF cell = '']))::BIGINT AS blank_values,
            sum(len(cells) - list_count(cells))::BIGINT AS null_values
        FROM (
            SELECT row_id, fetched_at, run_id,
                list_value(*COLUMNS(lambda c: c NOT IN ('row_id', 'fetched_at', 'query_date')))
                    AS cells
            FROM {feed})
        GROUP BY 2, 3"""


LAND_RAW = " UNION ALL ".join(
    map(
        _pull_summary_sql,
        [
            "raw_calendar",
            "raw_listings",
            "raw_bars",
            "raw_factors",
            "raw_index_members",
        ],
    )
)

SCAN_RAW = f"""
    WITH landed AS (
        SELECT 'daily_bars' AS dataset, row_id, code, trade_date AS day, close_price AS value_text
        FROM raw_bars
        UNION ALL
        SELECT 'adjust_factors', row_id, code, divid_operate_date, back_adjust_factor
        FROM raw_factors),
    keyed AS (SELECT *, {symbol("code")} AS symbol, {day("day")} AS event_date FROM landed)
    SELECT DISTINCT ON (dataset, row_id)
        dataset, row_id, symbol, event_date, start_date, end_date, code, value_text
    FROM keyed JOIN ({BACKFILL_WORKLIST}) USING (dataset, symbol)
    WHERE event_date BETWEEN start_date AND end_date ORDER BY start_date, end_date"""

CONFORM_BATCH = f"""
    SELECT row_id, {BAR_CONTENT},
        CASE WHEN symbol IS NULL THEN 'bad_symbol' WHEN event_date IS NULL THEN 'bad_date' END
            AS reject_reason
    FROM {TYPED_BARS}"""

REJECTED_ROWS = f"""
    WITH keyed (feed, run_id, row_id, symbol, event_date) AS (
        SELECT 'raw_calendar', run_id, row_id, 'not needed', {day("calendar_date")}
        FROM raw_calendar
        UNION ALL SELECT 'raw_listings', run_id, row_id, {symbol("code")}, DATE 'epoch'
        FROM raw_listings
        UNION ALL SELECT 'raw_bars', run_id, row_id, {symbol("code")}, {day("trade_date")}
        FROM raw_bars
        UNION ALL
        SELECT 'raw_factors', run_id, row_id, {symbol("code")}, {day("divid_operate_date")}
        FROM raw_factors
        UNION ALL SELECT 'raw_index_members', run_id, row_id, {symbol("code")}, {day("update_date")}
        FROM raw_index_members)
    SELECT feed, run_id, if(symbol IS NULL, 'bad_symbol', 'bad_date') AS reject_reason,
        count(*) AS n_rows, min(row_id) AS first_row_id
    FROM keyed WHERE symbol IS NULL OR event_date IS NULL GROUP BY 1, 2, 3"""

DEDUP_KEEP_LAST = f"""
    SELECT DISTINCT ON (run_id, symbol, event_date) run_id, row_id, {BAR_CONTENT},
        count(*) OVER (PARTITION BY run_id, symbol, event_date) - 1 AS rows_dropped
    FROM {FEED_BARS} ORDER BY fetched_at DESC, row_id DESC"""

NORMALIZE_SYMBOLS = f"""
    SELECT request_id, symbol, CASE
        WHEN symbol IS NOT NULL THEN NULL
        WHEN {is_bare_code("symbol_text")} THEN 'no_exchange'
        WHEN {has_exchange_affix("symbol_text")} THEN 'unknown_exchange'
        ELSE 'bad_shape' END AS reject_reason
    FROM {REQUESTS}"""

ENRICH_SYMBOLS = f"""
    SELECT row_id, symbol, symbol[1:6] AS bare_code, symbol[8:9] AS exchange_code, {BOARD} AS board,
        lower(exchange_code) || '.' || bare_code AS vendor_code
    FROM {TYPED_BARS}"""


def _duplicate_keys_sql(feed: str, rows: str, table: str) -> str:
    return f"""
        SELECT '{feed}' AS feed, run_id, symbol, event_date, count(*) AS n_rows,
            count(DISTINCT ({CONTENT[table]})) AS n_contents
        FROM {rows} GROUP BY 2, 3, 4 HAVING n_rows > 1"""


DUPLICATE_KEYS = f"""
    {_duplicate_keys_sql("raw_bars", FEED_BARS, "daily_bars")}
    UNION ALL {_duplicate_keys_sql("raw_factors", FEED_FACTORS, "adjust_factors")}"""

DROPPED_LISTINGS = f"""
    WITH seen AS (
        SELECT {symbol("code")} AS symbol, fetched_at FROM raw_listings WHERE sec_type = '1')
    SELECT symbol, sec_name, is_listed, delist_date,
        (SELECT max(fetched_at) FROM seen WHERE seen.symbol = s.symbol) AS last_pulled_at
    FROM {SECURITIES} AS s
    WHERE NOT EXISTS (
        FROM seen
        WHERE seen.symbol = s.symbol AND fetched_at = (SELECT max(fetched_at) FROM raw_listings))"""

_TYPED_CALENDAR = f"""(
    SELECT row_id, fetched_at, run_id, {day("calendar_date")} AS event_date,
        {parse_flag("is_trading_day")} AS is_trading_day, NULL::DATE AS publish_date
    FROM raw_calendar)"""

_TYPED_STOCKS = f"""(
    SELECT row_id, fetched_at, run_id, {symbol("code")} AS symbol, code_name AS sec_name,
        symbol[8:9] AS exchange_code, {BOARD} AS board, {day("ipo_date")} AS list_date,
        {day("out_date")} AS delist_date, {parse_flag("status")} AS is_listed, list_date AS event_date,
        NULL::DATE AS publish_date
    FROM raw_listings WHERE sec_type = '1')"""

_TYPED_MEMBERS = f"""(
    SELECT row_id, fetched_at, run_id, index_code, {day("update_date")} AS event_date,
        {symbol("code")} AS symbol, code_name AS sec_name, NULL::DATE AS publish_date
    FROM raw_index_members)"""


def _pull_audit_sql(feed: str, table: str, typed_rows: str) -> str:
    key = KEYS[table]
    content = f"row({CONTENT[table]})"
    is_listing = feed == "raw_listings"
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in key.split(", "))
    not_stock = "sec_type IS DISTINCT FROM '1'" if is_listing else "false"
    no_beijing = (
        "count(*) FILTER (exchange_code = 'BJ') = 0" if is_listing else "NULL::BOOLEAN"
    )
    return f"""(
        WITH keyed AS (FROM {typed_rows} WHERE {has_key}),
        survivors AS (SELECT DISTINCT ON (run_id, {key}) * FROM keyed
            ORDER BY fetched_at DESC, row_id DESC),
        stored AS (SELECT {key}, {content} AS stored FROM {latest(table)}),
        compared AS (
            SELECT *, {content} AS now, coalesce(
                lag({content}) OVER (PARTITION BY {key} ORDER BY fetched_at, row_id), stored) AS was
            FROM survivors LEFT JOIN stored USING ({key}))
        SELECT '{feed}' AS feed, r.run_id, count(*) AS n_rows,
            count(*) FILTER ({not_stock}) AS not_stocks,
            n_rows - not_stocks - count(k.row_id) AS null_keys,
            count(k.row_id) - count(c.row_id) AS repeats,
            count(c.row_id) - count(was) AS new_rows,
            count(was) FILTER (was IS DISTINCT FROM now) AS revised_rows,
            count(was) - revised_rows AS unchanged_rows, {no_beijing} AS no_beijing
        FROM {feed} AS r LEFT JOIN (SELECT row_id FROM keyed) AS k ON k.row_id = r.row_id
        LEFT JOIN compared AS c ON c.row_id = r.row_id GROUP BY r.run_id)"""


PULL_AUDIT = " UNION ALL ".join(
    [
        _pull_audit_sql("raw_calendar", "trading_calendar", _TYPED_CALENDAR),
        _pull_audit_sql("raw_listings", "securities", _TYPED_STOCKS),
        _pull_audit_sql("raw_bars", "daily_bars", FEED_BARS),
        _pull_audit_sql("raw_factors", "adjust_factors", FEED_FACTORS),
        _pull_audit_sql("raw_index_members", "index_constituents", _TYPED_MEMBERS),
    ]
)
