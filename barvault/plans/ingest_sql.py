"""DuckDB queries for the rows that each load appends and records in the ledger."""

from barvault.plans.common_sql import (
    BAR_CONTENT,
    BOARD,
    CALENDAR,
    CONTENT,
    FEED_BARS,
    FEED_FACTORS,
    MARKET_OPENED,
    REQUEST_END,
    REQUEST_START,
    SECURITIES,
    appended,
    with_row_counts,
    covered,
    day,
    parse_flag,
    latest,
    symbol,
    symbol_worklist,
    uncovered,
    within,
)
from barvault.plans.coverage_sql import SELECT_UNIVERSE
from barvault.plans.quality_sql import GAP_REFETCH_RANGES

_FEEDS = {"daily_bars": FEED_BARS, "adjust_factors": FEED_FACTORS}


def _key_worklist(dataset: str, keys_query: str, start: str) -> str:
    return uncovered(f"""(SELECT *, {start} AS s, {REQUEST_END} AS e
            FROM ({keys_query}) LEFT JOIN {covered(dataset)} USING (log_key))""")


def _with_change_kind(table: str, inserted_rows: str) -> str:
    return f"""
        SELECT *, CASE WHEN (symbol, event_date) IN (SELECT (symbol, event_date) FROM {table})
            THEN 'revised' ELSE 'new' END AS change_kind
        FROM {inserted_rows}"""


_FETCHED_CALENDAR = f"""(
    FROM (
        SELECT row_id, fetched_at, {day("calendar_date")} AS event_date,
            {parse_flag("is_trading_day")} AS is_trading_day, NULL::DATE AS publish_date
        FROM raw_calendar)
    SEMI JOIN {_key_worklist("calendar", "SELECT 'ALL' AS log_key", MARKET_OPENED)}
        ON event_date BETWEEN start_date AND end_date)"""

INGEST_CALENDAR = f"SELECT * FROM {appended('trading_calendar', _FETCHED_CALENDAR)}"

_FETCHED_LISTINGS = f"""(
    SELECT row_id, {symbol("code")} AS symbol, code_name AS sec_name, symbol[8:9] AS exchange_code,
        {BOARD} AS board, {day("ipo_date")} AS list_date, {day("out_date")} AS delist_date,
        {parse_flag("status")} AS is_listed, list_date AS event_date, NULL::DATE AS publish_date,
        fetched_at AS ingested_at
    FROM raw_listings
    WHERE sec_type = '1' AND symbol IS NOT NULL AND fetched_at > ALL (
        SELECT l.ingested_at FROM ingest_log AS l
        WHERE l.dataset = 'universe' AND l.status = 'ok'))"""

INGEST_SECURITIES = f"""
    WITH states AS (
        (SELECT DISTINCT ON (symbol, ingested_at)
            {CONTENT["securities"]}, ingested_at, true AS pulled
         FROM {_FETCHED_LISTINGS} ORDER BY row_id DESC)
        UNION ALL SELECT *, false FROM {SECURITIES})
    SELECT * EXCLUDE (pulled) FROM states
    QUALIFY pulled AND row({CONTENT["securities"]}) IS DISTINCT FROM
        lag(row({CONTENT["securities"]})) OVER (PARTITION BY symbol ORDER BY pulled, ingested_at)"""


def _fetched_symbol_rows(dataset: str, securities: str = SECURITIES) -> str:
    return within(_FEEDS[dataset], symbol_worklist(dataset, securities=securities))


INGEST_DAILY_BARS = (
    f"SELECT * FROM {appended('daily_bars', _fetched_symbol_rows('daily_bars'))}"
)

INGEST_ADJUST_FACTORS = f"""
    SELECT * FROM {appended("adjust_factors", _fetched_symbol_rows("adjust_factors"))}"""

_ALL_LISTED_DAYS = symbol_worklist("daily_bars", ledger="(FROM ingest_log WHERE false)")

REFETCH_DAILY_BARS = _with_change_kind(
    "daily_bars", appended("daily_bars", within(FEED_BARS, _ALL_LISTED_DAYS))
)

REPAIR_GAPS = f"""
    WITH work AS (SELECT symbol, start_date, end_date FROM ({GAP_REFETCH_RANGES})),
    taken AS {within(FEED_BARS, "work")},
    added AS {appended("daily_bars", "taken")}
    FROM {with_row_counts("work", "taken", "added")}"""

APPEND_FACTOR_CHANGES = _with_change_kind(
    "adjust_factors", appended("adjust_factors", FEED_FACTORS)
)


def _fetched_members(calendar: str) -> str:
    index_codes_query = "SELECT DISTINCT index_code AS log_key FROM raw_index_members"
    return f"""(
        SELECT row_id, fetched_at, index_code, {day("update_date")} AS event_date,
            {symbol("code")} AS symbol, code_name AS sec_name, NULL::DATE AS publish_date
        FROM raw_index_members SEMI JOIN (
            SELECT log_key AS index_code, max(c.event_date) AS query_date
            FROM {_key_worklist("index_constituents", index_codes_query, REQUEST_START)}
            JOIN {calendar} AS c ON is_trading_day AND c.event_date BETWEEN start_date AND end_date
            GROUP BY log_key, side, date_trunc('week', c.event_date)
        ) USING (index_code, query_date)
        WHERE symbol IS NOT NULL AND event_date IS NOT NULL)"""


INGEST_INDEX_CONSTITUENTS = f"""
    SELECT * FROM {appended("index_constituents", _fetched_members(CALENDAR))}"""


def _requested_load_sql(dataset: str) -> str:
    universe = f"(FROM ({SELECT_UNIVERSE}) WHERE is_known)"
    return f"""(
        WITH work AS {symbol_worklist(dataset, securities=universe)},
        taken AS {within(_FEEDS[dataset], "work")},
        added AS {appended(dataset, "taken")}
        SELECT '{dataset}' AS dataset, symbol, count(*) AS n_ranges,
            (SELECT count(*) FROM taken WHERE taken.symbol = work.symbol) AS rows_fetched,
            (SELECT count(*) FROM added WHERE added.symbol = work.symbol) AS rows_inserted
        FROM work GROUP BY symbol)"""


INGEST_REQUESTED_PRICES = " UNION ALL ".join(
    f"SELECT * FROM {_requested_load_sql(dataset)}" for dataset in _FEEDS
)


def _job_summary_sql(job_name: str, fetched_rows: str, inserted_rows: str) -> str:
    return f"""
        SELECT '{job_name}' AS job, 'ok' AS status, (SELECT count(*) FROM {fetched_rows}) AS rows_fetched,
            (SELECT count(*) FROM {inserted_rows}) AS rows_inserted"""


INGEST_ALL = f"""
    WITH new_days AS ({INGEST_CALENDAR}),
    new_securities AS ({INGEST_SECURITIES}),
    days AS {latest("trading_calendar", source="(FROM trading_calendar UNION ALL FROM new_days)")},
    stocks AS {latest("securities", source="(FROM securities UNION ALL FROM new_securities)")},
    bars AS {_fetched_symbol_rows("daily_bars", "stocks")},
    factors AS {_fetched_symbol_rows("adjust_factors", "stocks")},
    members AS {_fetched_members("days")}
    {_job_summary_sql("calendar", _FETCHED_CALENDAR, "new_days")}
    UNION ALL {_job_summary_sql("universe", _FETCHED_LISTINGS, "new_securities")}
    UNION ALL {_job_summary_sql("daily_bars", "bars", appended("daily_bars", "bars"))}
    UNION ALL {_job_summary_sql("adjust_factors", "factors", appended("adjust_factors", "factors"))}
    UNION ALL {_job_summary_sql("index_constituents", "members", appended("index_constituents", "members"))}"""

RESUME_INTERRUPTED_INGEST = f"""
    WITH stored AS (
        SELECT symbol, count(DISTINCT event_date) AS n_bars, count(is_added) AS rows_added
        FROM (
            FROM daily_bars UNION ALL BY NAME
            SELECT *, true AS is_added FROM ({INGEST_DAILY_BARS}))
        GROUP BY symbol),
    logged AS (
        SELECT symbol, min(start_date) AS covered_start, max(end_date) AS covered_end
        FROM (
            FROM {symbol_worklist("daily_bars")} UNION ALL
            SELECT log_key, start_date, end_date FROM ingest_log
            WHERE dataset = 'daily_bars' AND status = 'ok')
        GROUP BY symbol)
    SELECT symbol, coalesce(n_bars, 0) AS n_bars, coalesce(rows_added, 0) AS rows_added,
        covered_start, covered_end
    FROM stored FULL JOIN logged USING (symbol)"""


def _scheduled_run_ctes(n: int, run_time: str) -> str:
    """Build the CTEs for run `n`, which reads its initial state from `bars_{n}` and `ledger_{n}`."""
    run_at = f"TIMESTAMP '{run_time}'"
    return f"""
        work_{n} AS {symbol_worklist("daily_bars", end=f"{run_at}::DATE - 1", ledger=f"ledger_{n}")},
        taken_{n} AS {within(f"(FROM feed WHERE fetched_at <= {run_at})", f"work_{n}")},
        added_{n} AS {appended("daily_bars", f"taken_{n}", run_at, stored=f"bars_{n}")},
        run_{n} AS (
            SELECT {run_at} AS run_at, * FROM {with_row_counts(f"work_{n}", f"taken_{n}", f"added_{n}")}),
        bars_{n + 1} AS (FROM bars_{n} UNION ALL FROM added_{n}),
        ledger_{n + 1} AS (
            FROM ledger_{n} UNION ALL BY NAME
            SELECT 'daily_bars' AS dataset, symbol AS log_key, start_date, end_date, 'ok' AS status
            FROM work_{n})"""


SCHEDULED_CATCH_UP = f"""
    WITH feed AS {FEED_BARS}, bars_1 AS (FROM daily_bars), ledger_1 AS (FROM ingest_log),
    {_scheduled_run_ctes(1, "2026-11-01 00:00:00")},
    {_scheduled_run_ctes(2, "2026-11-29 00:00:00")},
    {_scheduled_run_ctes(3, "2026-12-31 20:00:00")}
    FROM run_1 UNION ALL FROM run_2 UNION ALL FROM run_3"""

REBUILD_FROM_LANDING = f"""
    SELECT {BAR_CONTENT}, fetched_at AS ingested_at
    FROM (
        SELECT DISTINCT ON (symbol, event_date, fetched_at) * FROM {FEED_BARS}
        ORDER BY row_id DESC)
    QUALIFY row({BAR_CONTENT}) IS DISTINCT FROM
        lag(row({BAR_CONTENT})) OVER (PARTITION BY symbol, event_date ORDER BY fetched_at)"""
