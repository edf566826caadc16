"""DuckDB queries for adjusted prices, risk warnings, suspensions and views."""

from barvault.plans.common_sql import BARS, CALENDAR, FACTORS, KEYS, KNOWN_AT, latest


def _build_factor_join_sql(bars: str, factors: str) -> str:
    return f"""(
        SELECT b.*, f.event_date AS factor_date, coalesce(f.back_adj_factor, 1) AS back_adj_factor
        FROM {bars} AS b ASOF LEFT JOIN {factors} AS f
            ON b.symbol = f.symbol AND b.event_date >= f.event_date)"""


def _build_adjusted_bars_sql(bars: str, factors: str) -> str:
    return f"""
        SELECT symbol, event_date, is_trading, is_st, volume, amount,
            open_price, high_price, low_price, close_price, preclose, back_adj_factor,
            open_price * back_adj_factor AS open_hfq, high_price * back_adj_factor AS high_hfq,
            low_price * back_adj_factor AS low_hfq, close_price * back_adj_factor AS close_hfq,
            close_price * back_adj_factor / nullif(coalesce((
                SELECT n.back_adj_factor FROM {factors} AS n
                WHERE n.symbol = a.symbol AND n.back_adj_factor IS NOT NULL
                ORDER BY n.event_date DESC LIMIT 1), 1), 0) AS close_qfq,
            close_price / nullif(preclose, 0) - 1 AS ret
        FROM {_build_factor_join_sql(bars, factors)} AS a"""


DAILY_BARS_ADJ = _build_adjusted_bars_sql(BARS, FACTORS)

FILLED_DAILY_PANEL = f"""
    WITH days AS (SELECT event_date, row_number() OVER (ORDER BY event_date) AS day_no
        FROM {CALENDAR} WHERE is_trading_day),
    bars AS (FROM ({DAILY_BARS_ADJ}) JOIN days USING (event_date)),
    lives AS (SELECT symbol, min(day_no) AS first_no, max(day_no) AS last_no
        FROM bars GROUP BY ALL),
    grid AS (SELECT symbol, days.* FROM lives JOIN days ON day_no BETWEEN first_no AND last_no),
    priced AS (FROM bars WHERE is_trading AND close_price > 0 AND back_adj_factor > 0)
    SELECT g.symbol, g.event_date,
        CASE WHEN b.day_no < g.day_no THEN 'missing' WHEN b.is_trading THEN 'traded'
            ELSE 'suspended' END AS day_status,
        b.is_st, p.event_date AS price_date, p.close_hfq, (g.day_no - p.day_no)::INT AS stale_days
    FROM grid AS g ASOF JOIN bars AS b ON g.symbol = b.symbol AND g.day_no >= b.day_no
    ASOF LEFT JOIN priced AS p ON g.symbol = p.symbol AND g.day_no >= p.day_no"""

ADJUSTED_BARS_AS_KNOWN_AT = _build_adjusted_bars_sql(
    latest("daily_bars", KNOWN_AT), latest("adjust_factors", KNOWN_AT)
)

BARS_WITH_FACTOR = _build_factor_join_sql(BARS, FACTORS)

ASOF_FACTOR = (
    f"SELECT symbol, event_date, factor_date, back_adj_factor FROM {BARS_WITH_FACTOR}"
)

BACK_ADJUSTED_PRICES = f"""
    SELECT symbol, event_date, open_hfq, high_hfq, low_hfq, close_hfq FROM ({DAILY_BARS_ADJ})"""

FORWARD_ADJUSTED_CLOSE = f"""
    SELECT symbol, event_date, close_price, close_qfq FROM ({DAILY_BARS_ADJ})"""

WEEKLY_ADJUSTED_BARS = f"""
    SELECT symbol, date_trunc('week', event_date)::DATE AS week_start,
        max(event_date) AS last_date, count(*) AS n_days,
        any_value(open_hfq ORDER BY event_date) AS open_hfq,
        max(high_hfq) AS high_hfq, min(low_hfq) AS low_hfq,
        any_value(close_hfq ORDER BY event_date DESC) AS close_hfq,
        sum(volume)::BIGINT AS volume, sum(amount) AS amount
    FROM ({DAILY_BARS_ADJ}) WHERE is_trading GROUP BY 1, 2"""

ST_PERIODS = f"""
    SELECT symbol, min(event_date) AS start_date, max(event_date) AS end_date, count(*) AS n_days
    FROM (
        SELECT *, count_if(NOT is_st) OVER (PARTITION BY symbol ORDER BY event_date) AS clear_days
        FROM {BARS})
    WHERE is_st GROUP BY symbol, clear_days"""

SUSPENSIONS = f"""
    SELECT symbol, event_date, publish_date, ingested_at FROM {BARS} WHERE NOT is_trading"""

SUSPENSION_PERIODS = f"""
    WITH halts AS (
        SELECT symbol, min(event_date) AS start_date, max(event_date) AS end_date,
            count(*) AS n_days
        FROM (
            SELECT *, count_if(is_trading) OVER (PARTITION BY symbol ORDER BY event_date) AS traded
            FROM {BARS})
        WHERE NOT is_trading GROUP BY symbol, traded)
    SELECT h.*, b.event_date AS resume_date, close_price / nullif(preclose, 0) - 1 AS resume_ret
    FROM halts AS h ASOF LEFT JOIN {BARS} AS b
        ON h.symbol = b.symbol AND h.end_date < b.event_date"""

INDEX_SPELLS = """
    WITH members AS (SELECT DISTINCT index_code, event_date, symbol FROM index_constituents),
    grid AS (
        SELECT index_code, symbol, event_date, m.symbol IS NOT NULL AS is_in
        FROM (SELECT DISTINCT index_code, symbol FROM members)
        JOIN (SELECT DISTINCT index_code, event_date FROM members) USING (index_code)
        LEFT JOIN members AS m USING (index_code, symbol, event_date))
    SELECT index_code, symbol, event_date AS first_seen,
        min(CASE WHEN NOT is_in THEN event_date END) OVER (
            stock ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS first_absent
    FROM grid WINDOW stock AS (PARTITION BY index_code, symbol ORDER BY event_date)
    QUALIFY is_in AND NOT lag(is_in, 1, false) OVER stock"""


def _build_view_summary_sql(
    name: str, view_sql: str, date_col: str = "event_date"
) -> str:
    symbol_count_sql = (
        "NULL::BIGINT"
        if name == "trading_calendar_latest"
        else "count(DISTINCT symbol)"
    )
    return f"""
        SELECT '{name}' AS view_name, count(*) AS n_rows, {symbol_count_sql} AS n_symbols,
            min({date_col}) AS min_date, max({date_col}) AS max_date
        FROM ({view_sql})"""


REFRESH_VIEWS = " UNION ALL ".join(
    [
        *[_build_view_summary_sql(f"{table}_latest", latest(table)) for table in KEYS],
        _build_view_summary_sql("daily_bars_adj", DAILY_BARS_ADJ),
        _build_view_summary_sql("st_periods", ST_PERIODS, "start_date"),
        _build_view_summary_sql("suspensions", SUSPENSIONS),
        _build_view_summary_sql("index_membership", INDEX_SPELLS, "first_seen"),
    ]
)
