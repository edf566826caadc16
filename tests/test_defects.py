"""Tests for defect history, with hand-computed expected results for each run."""

from barvault.quality.defects import defect_changes, defect_history
from barvault.tables import BARS, CALENDAR, LEDGER, SECURITIES
from tests.building import attempt, bar, make_df, listed, security

MONDAY = "2024-01-01"
TUESDAY = "2024-01-02"
WEDNESDAY = "2024-01-03"
RUN_TIMES = [f"2024-02-0{1 + n // 3} 1{n}:00" for n in range(9)]


def make_history_dfs(spark, *rows_per_table):
    tables = (BARS, LEDGER, SECURITIES, CALENDAR)
    return [
        make_df(spark, table, rows * 2)
        for table, rows in zip(tables, rows_per_table, strict=True)
    ]


def test_changes_to_any_table_open_and_clear_defects(spark):
    def with_run_time(run_index: int, row: dict) -> dict:
        return row | {"ingested_at": RUN_TIMES[run_index]}

    def make_calendar_row(run_index: int, event_date: str, is_open: bool) -> dict:
        return with_run_time(
            run_index, {"event_date": event_date, "is_trading_day": is_open}
        )

    bars = [
        with_run_time(1, bar(MONDAY, volume=0)),
        with_run_time(2, bar(MONDAY)),
        with_run_time(7, bar(MONDAY, volume=None)),
    ]
    bars += [with_run_time(8, bar(TUESDAY, pct_chg=5.0))]
    ledger = [
        with_run_time(1, attempt(MONDAY, None)),
        with_run_time(2, attempt(None, WEDNESDAY)),
    ]
    ledger += [with_run_time(0, attempt(MONDAY, WEDNESDAY, status="error"))]
    delist_dates = {0: None, 3: "2030-01-01", 4: WEDNESDAY}
    securities = [
        with_run_time(run_index, security(delist_date=date))
        for run_index, date in delist_dates.items()
    ]
    calendar = [
        make_calendar_row(0, date, True) for date in (MONDAY, TUESDAY, WEDNESDAY)
    ]
    calendar += [
        make_calendar_row(run_index, date, run_index == 6)
        for run_index in (5, 6)
        for date in (MONDAY, TUESDAY)
    ]
    history_dfs = make_history_dfs(spark, bars, ledger, securities, calendar)

    actual_rows = listed(defect_history(*history_dfs))
    assert len(actual_rows) == 5 * len(RUN_TIMES)
    assert [
        (RUN_TIMES.index(run_at), *rest)
        for run_at, *rest in actual_rows
        if any(rest[2:])
    ] == [
        (1, "trading_with_zero_volume", 1, 1, 0),
        (2, "missing_days", 2, 2, 0),
        (2, "trading_with_zero_volume", 0, 0, 1),
        (4, "missing_days", 1, 0, 1),
        (5, "missing_days", 0, 0, 1),
        (5, "non_trading_day_bars", 1, 1, 0),
        (6, "missing_days", 1, 1, 0),
        (6, "non_trading_day_bars", 0, 0, 1),
        (7, "trading_with_zero_volume", 1, 1, 0),
        (8, "missing_days", 0, 0, 1),
        (8, "pct_chg_mismatch", 1, 1, 0),
    ]
    wednesday_df = defect_changes(*history_dfs).filter(f"event_date = '{WEDNESDAY}'")
    assert listed(wednesday_df, "run_at", "change") == [
        (RUN_TIMES[2], 1),
        (RUN_TIMES[4], -1),
    ]


def test_empty_store_has_no_defect_history(spark):
    assert defect_history(*make_history_dfs(spark, [], [], [], [])).collect() == []
