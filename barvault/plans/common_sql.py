"""Shared DuckDB SQL fragments: latest-version views, typed feeds and worklists."""

RUN_TIME = "TIMESTAMP '2026-12-31 20:00:00'"
KNOWN_AT = "TIMESTAMP '2026-01-01 00:30:00'"
KNOWN_LATER = "TIMESTAMP '2026-08-01 00:30:00'"
MARKET_OPENED = "DATE '1990-12-19'"
REQUEST_START = "DATE '2015-01-01'"
REQUEST_END = "DATE '2026-12-30'"

KEYS = {
    "trading_calendar": "event_date",
    "securities": "symbol",
    "daily_bars": "symbol, event_date",
    "adjust_factors": "symbol, event_date",
    "index_constituents": "index_code, event_date, symbol",
}

CONTENT = {
    "trading_calendar": "event_date, is_trading_day, publish_date",
    "securities": (
        "symbol, sec_name, exchange_code, board, list_date, delist_date, is_listed, "
        "event_date, publish_date"
    ),
    "daily_bars": (
        "symbol, event_date, open_price, high_price, low_price, close_price, preclose, volume, "
        "amount, turnover_pct, is_trading, pct_chg, is_st, publish_date"
    ),
    "adjust_factors": "symbol, event_date, back_adj_factor, publish_date",
    "index_constituents": "index_code, event_date, symbol, sec_name, publish_date",
}
BAR_CONTENT = CONTENT["daily_bars"]


def latest(
    table: str, known_at: str = "TIMESTAMP 'infinity'", source: str | None = None
) -> str:
    return f"""(
        SELECT DISTINCT ON ({KEYS[table]}) * FROM {source or table}
        WHERE ingested_at <= {known_at} ORDER BY ingested_at DESC)"""


BARS = latest("daily_bars")
FACTORS = latest("adjust_factors")
SECURITIES = latest("securities")
CALENDAR = latest("trading_calendar")

RETURNS = f"""(
    SELECT *, close_price / preclose - 1 AS ret FROM {BARS}
    WHERE is_trading AND close_price > 0 AND preclose > 0)"""


def strip_whitespace(expr: str) -> str:
    whitespace = r"[\pZ\t-\r\x{85}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def _matches_pattern(expr: str, pattern: str) -> str:
    return f"regexp_full_match({strip_whitespace(expr)}, '{pattern}')"


def day(expr: str) -> str:
    is_iso_date = _matches_pattern(expr, r"\d{4}-\d\d-\d\d")
    trimmed = strip_whitespace(expr)
    return f"CASE WHEN {is_iso_date} AND {trimmed} > '0001' THEN try_cast({trimmed} AS DATE) END"


def number(expr: str) -> str:
    value = f"try_cast({strip_whitespace(expr)} AS DOUBLE)"
    is_numeric = _matches_pattern(expr, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
    return f"CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END"


def parse_integer(expr: str) -> str:
    decimal_value = f"try_cast({strip_whitespace(expr)} AS DECIMAL(38, 18))"
    is_integer = f"{number(expr)} IS NOT NULL AND {decimal_value} % 1 = 0"
    return f"CASE WHEN {is_integer} THEN try_cast({decimal_value} AS BIGINT) END"


def parse_flag(expr: str) -> str:
    return f"coalesce({expr} = '1', false)"


def is_bare_code(expr: str) -> str:
    return _matches_pattern(expr, r"\d{1,6}")


def has_exchange_affix(expr: str) -> str:
    return _matches_pattern(expr, r"\d{6}[._-][A-Za-z]{2,4}|[A-Za-z]{2,4}[._-]?\d{6}")


def symbol(expr: str) -> str:
    digits = f"lpad(regexp_replace({expr}, '[^0-9]', '', 'g'), 6, '0')"
    letters = f"upper(regexp_replace({expr}, '[^A-Za-z]', '', 'g'))"
    return f"""({digits} || '.' || CASE
        WHEN {is_bare_code(expr)} THEN CASE
            WHEN {digits} LIKE '920%' OR {digits}[1] IN ('4', '8') THEN 'BJ'
            WHEN {digits}[1] IN ('6', '9') THEN 'SH'
            WHEN {digits}[1] IN ('0', '2', '3') THEN 'SZ' END
        WHEN {has_exchange_affix(expr)} THEN CASE
            WHEN {letters} IN ('SH', 'SS', 'SSE', 'XSHG') THEN 'SH'
            WHEN {letters} IN ('SZ', 'SZSE', 'XSHE') THEN 'SZ'
            WHEN {letters} IN ('BJ', 'BSE', 'BJSE') THEN 'BJ' END
        END)"""


BOARD = """CASE
    WHEN symbol LIKE '%.BJ' THEN 'bse'
    WHEN symbol LIKE '%.SH' AND symbol[1:3] IN ('688', '689') THEN 'star'
    WHEN symbol LIKE '%.SZ' AND symbol[1:3] IN ('300', '301', '302') THEN 'chinext'
    WHEN symbol LIKE '900%.SH' OR symbol LIKE '200%.SZ' THEN 'b_share'
    WHEN symbol IS NOT NULL THEN 'main' END"""

TYPED_BARS = f"""(
    SELECT row_id, fetched_at, run_id,
        {symbol("code")} AS symbol, {day("trade_date")} AS event_date,
        {number("open_price")} AS open_price, {number("high_price")} AS high_price,
        {number("low_price")} AS low_price, {number("close_price")} AS close_price,
        {number("preclose")} AS preclose, {parse_integer("volume")} AS volume,
        {number("amount")} AS amount, {number("turn")} AS turnover_pct,
        {parse_flag("tradestatus")} AS is_trading, {number("pct_chg")} AS pct_chg,
        {parse_flag("is_st")} AS is_st, {day("trade_date")} AS publish_date
    FROM raw_bars)"""

FEED_BARS = f"(FROM {TYPED_BARS} WHERE symbol IS NOT NULL AND event_date IS NOT NULL)"

FEED_FACTORS = f"""(
    SELECT row_id, fetched_at, run_id, {symbol("code")} AS symbol,
        {day("divid_operate_date")} AS event_date,
        {number("back_adjust_factor")} AS back_adj_factor, NULL::DATE AS publish_date
    FROM raw_factors WHERE symbol IS NOT NULL AND event_date IS NOT NULL)"""

REQUESTS = f"(SELECT *, {symbol('symbol_text')} AS symbol FROM symbol_requests)"


def covered(dataset: str, ledger: str = "ingest_log") -> str:
    """Build SQL for each key's coverage `(log_key, cs, ce)`, omitting keys with a null bound."""
    return f"""(
        SELECT log_key, min(start_date) AS cs, max(end_date) AS ce FROM {ledger}
        WHERE dataset = '{dataset}' AND status = 'ok'
        GROUP BY log_key HAVING cs IS NOT NULL AND ce IS NOT NULL)"""


def uncovered(requests: str) -> str:
    """Build SQL for the ranges needed to extend coverage `[cs, ce]` over each request `[s, e]`."""
    return f"""(
        WITH valid AS (FROM {requests} WHERE s <= e)
        SELECT *, 'whole' AS side, s AS start_date, e AS end_date FROM valid WHERE cs IS NULL
        UNION ALL SELECT *, 'before', s, cs - 1 FROM valid WHERE s < cs
        UNION ALL SELECT *, 'after', ce + 1, e FROM valid WHERE e > ce)"""


def symbol_worklist(
    dataset: str,
    end: str = REQUEST_END,
    ledger: str = "ingest_log",
    securities: str = SECURITIES,
) -> str:
    """Build SQL for the pending `(symbol, start_date, end_date)` ranges of bars or factors."""
    start = REQUEST_START if dataset == "daily_bars" else MARKET_OPENED
    requests = f"""(
        SELECT symbol, greatest({start}, list_date) AS s, least({end}, delist_date) AS e, cs, ce
        FROM {securities} LEFT JOIN {covered(dataset, ledger)} ON log_key = symbol)"""
    return f"(SELECT DISTINCT symbol, start_date, end_date FROM {uncovered(requests)})"


def within(rows: str, worklist: str) -> str:
    """Build SQL that filters daily rows to the worklist date ranges for their symbol."""
    return f"""(
        FROM {rows} AS r WHERE EXISTS (
            FROM {worklist} AS w
            WHERE w.symbol = r.symbol AND r.event_date BETWEEN w.start_date AND w.end_date))"""


def appended(
    table: str, fetched: str, run_time: str = RUN_TIME, stored: str | None = None
) -> str:
    """Build SQL for the versions appended to `table` by loading the `fetched` feed rows."""
    return f"""(
        SELECT *, {run_time} AS ingested_at FROM (
            (SELECT DISTINCT ON ({KEYS[table]}) {CONTENT[table]} FROM {fetched}
             ORDER BY fetched_at DESC, row_id DESC)
            EXCEPT SELECT {CONTENT[table]} FROM {latest(table, source=stored)}))"""


def with_row_counts(worklist: str, fetched: str, inserted: str) -> str:
    """Build SQL that adds the `fetched` and `inserted` row counts to each worklist range."""
    in_range = (
        "r.symbol = w.symbol AND r.event_date BETWEEN w.start_date AND w.end_date"
    )
    return f"""(
        SELECT *, (SELECT count(*) FROM {fetched} AS r WHERE {in_range}) AS rows_fetched,
            (SELECT count(*) FROM {inserted} AS r WHERE {in_range}) AS rows_inserted
        FROM {worklist} AS w)"""
