"""DuckDB reference queries for index membership and the panels built on it."""

from barvault.plans.common_sql import RETURNS
from barvault.plans.series_sql import DAILY_BARS_ADJ, INDEX_SPELLS

_MEMBERS = "(SELECT DISTINCT index_code, event_date, symbol FROM index_constituents)"

_SNAPSHOTS = """(
    SELECT *, lead(event_date) OVER (PARTITION BY index_code ORDER BY event_date) AS next_date
    FROM (SELECT DISTINCT index_code, event_date FROM index_constituents))"""

INDEX_MEMBERSHIP = INDEX_SPELLS

INDEX_CHANGES = f"""
    WITH steps AS (
        SELECT index_code, event_date AS prev_date, next_date FROM {_SNAPSHOTS}
        WHERE next_date IS NOT NULL)
    SELECT index_code, next_date AS event_date, symbol,
        CASE WHEN min(m.event_date) = next_date THEN 'added' ELSE 'removed' END AS change_kind,
        prev_date
    FROM steps JOIN {_MEMBERS} AS m USING (index_code)
    WHERE m.event_date IN (prev_date, next_date)
    GROUP BY index_code, prev_date, next_date, symbol HAVING count(*) = 1"""


def _join_index_members(daily_rows: str) -> str:
    return f"""(
        SELECT index_code, d.*
        FROM {_SNAPSHOTS} AS s JOIN {_MEMBERS} AS m USING (index_code, event_date)
        JOIN {daily_rows} AS d ON d.symbol = m.symbol AND d.event_date >= s.event_date
            AND d.event_date < coalesce(s.next_date, DATE 'infinity'))"""


TRADABLE_UNIVERSE = f"""
    SELECT index_code, event_date, symbol, close_hfq, ret, amount
    FROM {_join_index_members(f"({DAILY_BARS_ADJ})")} WHERE is_trading AND NOT is_st"""

INDEX_MEMBER_RETURNS = f"""
    SELECT index_code, event_date, count(*) AS n_members, avg(ret) AS mean_ret,
        product(1 + avg(ret)) OVER (PARTITION BY index_code ORDER BY event_date) AS index_level
    FROM {_join_index_members(RETURNS)} GROUP BY index_code, event_date"""
