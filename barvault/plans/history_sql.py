"""DuckDB reference queries for point-in-time reads."""

from barvault.plans.common_sql import (
    BAR_CONTENT,
    BARS,
    CONTENT,
    KNOWN_AT,
    KNOWN_LATER,
    REQUESTS,
    SECURITIES,
    latest,
)

LATEST_BARS = f"SELECT * FROM {BARS}"

BARS_AS_KNOWN_AT = f"SELECT * FROM {latest('daily_bars', KNOWN_AT)}"

LATEST_SECURITIES = f"SELECT * FROM {SECURITIES}"

SECURITIES_AS_KNOWN_AT = f"SELECT * FROM {latest('securities', KNOWN_AT)}"

POINT_IN_TIME_LOOKUP = f"""
    WITH asked AS (
        SELECT *, coalesce(end_date, requested_at::DATE - 1) AS event_date FROM {REQUESTS}),
    versions AS (
        SELECT *, ingested_at < max(ingested_at) OVER (PARTITION BY symbol, event_date)
            AS revised_later
        FROM daily_bars)
    SELECT DISTINCT ON (request_id)
        request_id, a.symbol, a.event_date, close_price, turnover_pct, ingested_at, revised_later
    FROM asked AS a LEFT JOIN versions AS v
        ON v.symbol = a.symbol AND v.event_date = a.event_date AND ingested_at <= requested_at
    ORDER BY ingested_at DESC"""

_BAR_COLUMNS = BAR_CONTENT.split(", ")

_CHANGED_COLUMNS = "concat_ws(',', {})".format(
    ", ".join(
        f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _BAR_COLUMNS
    )
)

BARS_CHANGED_BETWEEN = f"""
    SELECT n.symbol, n.event_date,
        CASE WHEN o.ingested_at IS NULL THEN 'added' ELSE 'revised' END AS change_kind,
        o.close_price AS old_close, n.close_price AS new_close,
        o.ingested_at AS old_ingested_at, n.ingested_at AS new_ingested_at
    FROM {latest("daily_bars", KNOWN_LATER)} AS n
    LEFT JOIN {latest("daily_bars", KNOWN_AT)} AS o USING (symbol, event_date)
    WHERE {_CHANGED_COLUMNS} <> ''"""

BAR_REVISION_LOG = f"""
    WITH versions AS (
        SELECT *, rank() OVER (PARTITION BY symbol, event_date ORDER BY ingested_at) AS version_no,
            rank() OVER (PARTITION BY {BAR_CONTENT} ORDER BY ingested_at) > 1 AS seen_before
        FROM (SELECT DISTINCT * FROM daily_bars))
    SELECT n.symbol, n.event_date, n.ingested_at, n.version_no, o.ingested_at AS prev_ingested_at,
        {_CHANGED_COLUMNS} AS changed_columns, changed_columns <> '' AND n.seen_before AS is_revert
    FROM versions AS n JOIN versions AS o
        ON o.symbol = n.symbol AND o.event_date = n.event_date
            AND o.version_no = n.version_no - 1"""

SECURITY_NAME_HISTORY = """
    WITH marked AS (
        SELECT *, sec_name IS DISTINCT FROM
            lag(sec_name) OVER (PARTITION BY symbol ORDER BY ingested_at) AS renamed
        FROM (SELECT DISTINCT symbol, ingested_at, sec_name FROM securities)),
    periods AS (
        SELECT symbol, sec_name, min(ingested_at) AS valid_from, count(*) AS n_versions
        FROM (
            SELECT *, count_if(renamed) OVER (PARTITION BY symbol ORDER BY ingested_at) AS n
            FROM marked)
        GROUP BY symbol, sec_name, n)
    SELECT symbol, sec_name, valid_from,
        lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from) AS valid_to, n_versions
    FROM periods"""

_HASHED_TEXT = " || chr(31) || ".join(
    f"ifnull({name}::VARCHAR, '<NULL>')" for name in CONTENT["securities"].split(", ")
)

ROW_HASH = f"SELECT DISTINCT symbol, ingested_at, md5({_HASHED_TEXT}) AS row_hash FROM securities"

BAR_ARRIVAL_LAG = """
    WITH bars AS (
        SELECT event_date, min(ingested_at)::DATE - arg_min(publish_date, ingested_at) AS lag,
            count(DISTINCT ingested_at) AS versions
        FROM daily_bars GROUP BY symbol, event_date)
    SELECT date_trunc('month', event_date)::DATE AS month_start, count(*) AS n_bars,
        list(lag ORDER BY lag)[(count(*) + 1) // 2]::INT AS median_lag_days,
        max(lag)::INT AS max_lag_days, count(*) FILTER (versions > 1) AS revised_bars
    FROM bars GROUP BY 1"""

MONTHLY_KNOWN_PANEL = """
    WITH known AS (
        SELECT DISTINCT ON (known_at, symbol, event_date)
            known_at, symbol, event_date, close_price, is_st
        FROM generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2026-11-01', INTERVAL 1 MONTH)
            AS months (known_at)
        JOIN daily_bars ON ingested_at <= known_at ORDER BY ingested_at DESC)
    SELECT known_at, symbol, count(*) AS bars_known,
        min(event_date) AS first_event_date, max(event_date) AS last_event_date,
        arg_max_null(close_price, event_date) AS last_close, arg_max(is_st, event_date) AS is_st
    FROM known GROUP BY 1, 2"""

UPSERT_CURRENT_BARS = f"""
    SELECT n.*, CASE WHEN o.ingested_at IS NULL THEN 'inserted'
        WHEN o.ingested_at < n.ingested_at THEN 'updated' ELSE 'kept' END AS merge_action
    FROM {BARS} AS n LEFT JOIN {latest("daily_bars", KNOWN_AT)} AS o USING (symbol, event_date)"""

COMPACT_BAR_HISTORY = """
    SELECT year(event_date)::INT AS event_year, count(*) AS rows_before,
        count(DISTINCT (symbol, event_date, ingested_at)) AS rows_after,
        count(DISTINCT (symbol, event_date)) AS n_keys, max(ingested_at) AS last_ingested_at
    FROM daily_bars GROUP BY 1"""
