"""DuckDB queries for the data quality checks."""

from barvault.plans.common_sql import (
    BARS,
    CALENDAR,
    CONTENT,
    FACTORS,
    KEYS,
    SECURITIES,
    covered,
    latest,
)
from barvault.plans.limits_sql import BREACH_SUMMARY, CLASSIFY_BREACHES, LIMIT_HITS
from barvault.plans.series_sql import BARS_WITH_FACTOR

TABLE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, (SELECT count(*) FROM {table}) AS versions,
        min(event_date) AS min_event_date, max(event_date) AS max_event_date,
        count(*) - count(DISTINCT ({key})) AS duplicate_keys
    FROM {latest(table)}""" for table, key in KEYS.items())

NULL_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, n_nulls
    FROM (SELECT count(*) - count(COLUMNS('(.*)')) AS "\\1" FROM {latest(table)})
    UNPIVOT (n_nulls FOR column_name IN ({columns})) WHERE n_nulls > 0"""
    for table, columns in CONTENT.items()
)

EXACT_DUPLICATES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {"symbol" if "symbol" in columns else "'ALL'"} AS symbol,
        count(*) - count(DISTINCT ({columns})) AS surplus_rows
    FROM {table} GROUP BY 2 HAVING surplus_rows > 0"""
    for table, columns in CONTENT.items()
)

SECURITIES_BY_BOARD = f"""
    SELECT board, count(*) AS n_securities, count(*) FILTER (NOT is_listed) AS delisted
    FROM {SECURITIES} GROUP BY board"""

TRADING_DAYS_BY_YEAR = f"""
    SELECT year(event_date)::INT AS event_year, count(*) AS calendar_days,
        sum(is_trading_day::INT)::BIGINT AS trading_days
    FROM {CALENDAR} GROUP BY event_year"""

INDEX_SNAPSHOT_CHECKS = """
    SELECT index_code, event_date, count(DISTINCT symbol) AS n_members,
        size::BIGINT AS expected_members, coalesce(n_members <> size, false) AS wrong_size,
        count(*) OVER (PARTITION BY index_code) AS index_snapshots
    FROM index_constituents
    LEFT JOIN (VALUES ('000300.SH', 300), ('000905.SH', 500)) AS sizes (index_code, size)
        USING (index_code)
    GROUP BY index_code, event_date, size"""

FACTOR_CHECKS = f"""
    SELECT symbol, count(*) AS n_factors,
        count(*) FILTER (back_adj_factor <= 0) AS non_positive_factors,
        count(*) - count(back_adj_factor) AS null_factors,
        min(event_date) AS first_ex_date, max(event_date) AS last_ex_date
    FROM {FACTORS} GROUP BY symbol"""

_EXPECTED_DAYS = f"""(
    SELECT s.symbol, c.event_date,
        EXISTS (FROM daily_bars AS b WHERE b.symbol = s.symbol AND b.event_date = c.event_date)
            AS has_bar
    FROM {SECURITIES} AS s, {covered("daily_bars")}, {CALENDAR} AS c
    WHERE log_key = s.symbol AND is_trading_day AND cs <= c.event_date AND c.event_date <= ce
        AND c.event_date < coalesce(delist_date, DATE 'infinity'))"""

CALENDAR_GAPS = f"""
    SELECT symbol, len(days) AS missing, days[1] AS first_missing, days[-1] AS last_missing
    FROM (
        SELECT symbol, list(event_date ORDER BY event_date) AS days
        FROM {_EXPECTED_DAYS} WHERE NOT has_bar GROUP BY symbol)"""

GAP_SUMMARY = f"""
    SELECT rank() OVER (ORDER BY missing DESC, symbol)::INT AS gap_rank, *,
        count(*) OVER () AS symbols_with_missing_days,
        sum(missing) OVER ()::BIGINT AS missing_days_total
    FROM ({CALENDAR_GAPS}) QUALIFY gap_rank <= 15"""

GAP_REFETCH_RANGES = f"""
    SELECT symbol, min(event_date) AS start_date, max(event_date) AS end_date,
        count(*) AS missing_days
    FROM (
        SELECT *, count_if(has_bar) OVER (PARTITION BY symbol ORDER BY event_date) AS bars_so_far
        FROM {_EXPECTED_DAYS})
    WHERE NOT has_bar GROUP BY symbol, bars_so_far"""

LEDGER_RECONCILIATION = """
    SELECT * FROM (
        SELECT DISTINCT
            run_id, log_key AS symbol, start_date, end_date, rows_fetched, ingested_at, (
            SELECT count(DISTINCT event_date) FROM daily_bars AS b
            WHERE b.symbol = l.log_key AND b.ingested_at <= l.ingested_at
                AND event_date BETWEEN start_date AND end_date) AS bars_stored
        FROM ingest_log AS l
        WHERE dataset = 'daily_bars' AND status = 'ok'
            AND start_date IS NOT NULL AND end_date IS NOT NULL)
    WHERE bars_stored <> rows_fetched"""

NON_TRADING_DAY_BARS = f"""
    SELECT symbol, event_date, is_trading, close_price, volume FROM {BARS}
    WHERE event_date IN (SELECT event_date FROM {CALENDAR} WHERE NOT is_trading_day)"""

BAR_STATUS_COUNTS = f"""
    SELECT symbol, count(*) AS n_bars, count_if(NOT is_trading)::BIGINT AS suspended_days,
        count_if(is_st)::BIGINT AS st_days,
        count_if(is_trading AND (volume IS NULL OR volume = 0))::BIGINT AS trading_with_zero_volume
    FROM {BARS} GROUP BY symbol"""

OHLC_INCONSISTENT = f"""
    SELECT symbol, event_date, open_price, high_price, low_price, close_price,
        (high_price < open_price OR high_price < low_price OR high_price < close_price) IS TRUE
            AS bad_high,
        (low_price > open_price OR low_price > high_price OR low_price > close_price) IS TRUE
            AS bad_low,
        (open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0) IS TRUE
            AS non_positive
    FROM {BARS} WHERE is_trading AND (bad_high OR bad_low OR non_positive)"""

PCT_CHG_MISMATCH = f"""
    SELECT symbol, event_date, preclose, close_price, pct_chg,
        100 * (close_price / preclose - 1) AS computed_pct
    FROM {BARS} WHERE is_trading AND preclose > 0 AND abs(pct_chg - computed_pct) > 0.01"""

FACTOR_PRECLOSE_MISMATCH = f"""
    WITH bars AS {BARS_WITH_FACTOR}
    SELECT b.symbol, b.event_date, a.event_date AS prev_date, b.preclose,
        a.close_price * a.back_adj_factor / b.back_adj_factor AS expected_preclose,
        a.back_adj_factor <> b.back_adj_factor AS factor_changed
    FROM bars AS b ASOF JOIN bars AS a ON a.symbol = b.symbol AND b.event_date > a.event_date
    WHERE a.close_price > 0 AND b.preclose > 0 AND a.back_adj_factor > 0 AND b.back_adj_factor > 0
        AND abs(b.preclose - expected_preclose) > 0.015"""

BARS_OUTSIDE_LISTING = f"""
    SELECT b.symbol, CASE
            WHEN s.symbol IS NULL THEN 'no_security'
            WHEN list_date IS NULL THEN 'no_list_date'
            WHEN b.event_date < list_date THEN 'before_listing'
            WHEN b.event_date > delist_date THEN 'after_delisting' END AS problem,
        count(*) AS n_bars, min(b.event_date) AS first_date, max(b.event_date) AS last_date
    FROM {BARS} AS b LEFT JOIN {SECURITIES} AS s ON s.symbol = b.symbol
    WHERE problem IS NOT NULL GROUP BY 1, 2"""


def _metric(
    table: str, metric: str, value_expr: str, source_query: str, dimension: str = "''"
) -> str:
    """Build the query for a table-specific count metric, which is omitted if the table is empty."""
    return f"""
        FROM (SELECT '{table}', '{metric}', {dimension}::VARCHAR, coalesce({value_expr}, 0)::BIGINT, NULL
              FROM ({source_query}))
        WHERE EXISTS (FROM {table})"""


def _limit_metric(metric: str, value_expr: str, source_query: str) -> str:
    return f"{_metric('daily_bars', metric, value_expr, source_query)} AND EXISTS (FROM summary)"


_TABLE_METRICS = [
    _metric("daily_bars", "symbols", "count(*)", BAR_STATUS_COUNTS),
    *[
        _metric("daily_bars", metric, f"sum({metric})", BAR_STATUS_COUNTS)
        for metric in ("suspended_days", "st_days", "trading_with_zero_volume")
    ],
    _metric("daily_bars", "symbols_with_missing_days", "count(*)", CALENDAR_GAPS),
    _metric("daily_bars", "missing_days_total", "sum(missing)", CALENDAR_GAPS),
    _metric("daily_bars", "bars_on_non_trading_days", "count(*)", NON_TRADING_DAY_BARS),
    _metric("daily_bars", "ohlc_inconsistent", "count(*)", OHLC_INCONSISTENT),
    _metric("daily_bars", "pct_chg_mismatch", "count(*)", PCT_CHG_MISMATCH),
    _limit_metric("limit_up_closes", "sum(limit_up_closes)", LIMIT_HITS),
    _limit_metric("limit_down_closes", "sum(limit_down_closes)", LIMIT_HITS),
    _limit_metric("price_limit_checked_rows", "sum(checked_rows)", "FROM summary"),
    _limit_metric("price_limit_breaches", "sum(breaches)", "FROM summary"),
    _limit_metric("price_limit_unexplained", "sum(unexplained)", "FROM summary"),
    _metric(
        "daily_bars",
        "price_limit_breaches_by_reason",
        "n",
        f"SELECT reason, count(*) AS n FROM ({CLASSIFY_BREACHES}) GROUP BY reason",
        "reason",
    ),
    _metric("securities", "by_board", "n_securities", SECURITIES_BY_BOARD, "board"),
    _metric("securities", "delisted", "sum(delisted)", SECURITIES_BY_BOARD),
    _metric(
        "trading_calendar",
        "trading_days_by_year",
        "trading_days",
        TRADING_DAYS_BY_YEAR,
        "event_year",
    ),
    _metric(
        "index_constituents",
        "snapshots",
        "index_snapshots",
        f"SELECT DISTINCT index_code, index_snapshots FROM ({INDEX_SNAPSHOT_CHECKS})",
        "index_code",
    ),
    _metric(
        "index_constituents",
        "snapshots_with_wrong_size",
        "count_if(wrong_size)",
        INDEX_SNAPSHOT_CHECKS,
    ),
    _metric("adjust_factors", "symbols", "count(*)", FACTOR_CHECKS),
    _metric(
        "adjust_factors",
        "non_positive_factors",
        "sum(non_positive_factors)",
        FACTOR_CHECKS,
    ),
]

QUALITY_REPORT = f"""
    WITH profile AS ({TABLE_PROFILE}), summary AS ({BREACH_SUMMARY})
    SELECT table_name, 'rows' AS metric, '' AS dimension, n_rows AS metric_value,
        NULL::VARCHAR AS text_value
    FROM profile
    UNION ALL SELECT table_name, 'versions', '', versions, NULL FROM profile
    UNION ALL SELECT table_name, 'duplicate_keys', '', duplicate_keys, NULL FROM profile
    UNION ALL SELECT table_name, 'min_event_date', '', NULL, min_event_date::VARCHAR FROM profile
    UNION ALL SELECT table_name, 'max_event_date', '', NULL, max_event_date::VARCHAR FROM profile
    UNION ALL SELECT table_name, 'exact_duplicate_rows', '',
            coalesce(sum(surplus_rows), 0)::BIGINT, NULL
        FROM profile LEFT JOIN ({EXACT_DUPLICATES}) USING (table_name) GROUP BY table_name
    UNION ALL SELECT table_name, 'nulls', column_name, n_nulls, NULL FROM ({NULL_COUNTS})
    UNION ALL {" UNION ALL ".join(_TABLE_METRICS)}"""


def _latest_versions_per_run(table: str, condition: str = "true") -> str:
    """Build a subquery of the latest version per key as of each run, filtered by `condition`."""
    return f"""(
        SELECT * FROM runs JOIN (
            SELECT *, lead(ingested_at, 1, TIMESTAMP 'infinity')
                OVER (PARTITION BY {KEYS[table]} ORDER BY ingested_at) AS replaced_at
            FROM {table} QUALIFY {condition})
        ON ingested_at <= run_at AND run_at < replaced_at)"""


_BAR_FAULTS = {
    "ohlc_inconsistent": """high_price < greatest(open_price, low_price, close_price)
        OR low_price > least(open_price, high_price, close_price)
        OR least(open_price, high_price, low_price, close_price) <= 0""",
    "pct_chg_mismatch": """preclose > 0
        AND abs(pct_chg - 100 * (close_price / preclose - 1)) > 0.01""",
    "trading_with_zero_volume": "coalesce(volume, 0) = 0",
}

_FAULTY_BARS = " UNION ALL ".join(
    f"""
    SELECT run_no, '{check_name}', symbol, event_date
    FROM {_latest_versions_per_run("daily_bars", f"is_trading AND ({condition})")}"""
    for check_name, condition in _BAR_FAULTS.items()
)

DEFECT_HISTORY = f"""
    WITH runs AS MATERIALIZED (
        SELECT ingested_at AS run_at, row_number() OVER (ORDER BY ingested_at) AS run_no FROM (
            SELECT ingested_at FROM daily_bars UNION SELECT ingested_at FROM trading_calendar
            UNION SELECT ingested_at FROM securities UNION SELECT ingested_at FROM ingest_log)),
    debuts AS (SELECT symbol, event_date, min(ingested_at) AS stored_at FROM daily_bars
        GROUP BY ALL),
    spans AS (
        SELECT run_no, log_key AS symbol, min(start_date) AS first_day, max(end_date) AS last_day
        FROM runs JOIN ingest_log ON ingested_at <= run_at
        WHERE dataset = 'daily_bars' AND status = 'ok' GROUP BY ALL),
    barless AS MATERIALIZED (
        SELECT run_no, symbol, event_date FROM (
            SELECT run_no, run_at, symbol, first_day + unnest(range(last_day - first_day + 1))::INT
                AS event_date, delist_date
            FROM spans JOIN {_latest_versions_per_run("securities")} USING (run_no, symbol))
        LEFT JOIN debuts USING (symbol, event_date)
        WHERE coalesce(stored_at > run_at, true) AND coalesce(event_date < delist_date, true)),
    defects AS (
        SELECT run_no, 'missing_days' AS check_name, symbol, event_date FROM barless
        JOIN {_latest_versions_per_run("trading_calendar", "is_trading_day")} USING (run_no, event_date)
        UNION ALL SELECT run_no, 'non_trading_day_bars', symbol, event_date FROM debuts
        JOIN {_latest_versions_per_run("trading_calendar", "NOT is_trading_day")} USING (event_date)
        WHERE stored_at <= run_at
        UNION ALL {_FAULTY_BARS}),
    counts AS (
        SELECT run_no, check_name, count(*) AS n, count(*) FILTER (is_new) AS n_new FROM (
            SELECT *, run_no - 1 IS DISTINCT FROM lag(run_no)
                OVER (PARTITION BY check_name, symbol, event_date ORDER BY run_no) AS is_new
            FROM defects)
        GROUP BY ALL)
    SELECT run_at, check_name, coalesce(n, 0) AS n_open, coalesce(n_new, 0) AS n_opened,
        lag(n_open, 1, 0) OVER (PARTITION BY check_name ORDER BY run_no) + n_opened - n_open
            AS n_cleared
    FROM (FROM runs, unnest({["missing_days", "non_trading_day_bars", *_BAR_FAULTS]})
        AS checks(check_name))
    LEFT JOIN counts USING (run_no, check_name)"""
