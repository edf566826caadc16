"""Tests for the predefined queries, using small inputs and hand-calculated expected results."""

import math

import pytest

from barvault.plans import coverage, feeds, indexes, ingest, quality, research, series
from barvault.sources.feeds import (
    FEEDS,
    RAW_BARS,
    RAW_CALENDAR,
    RAW_FACTORS,
    RAW_LISTINGS,
)
from barvault.tables import (
    BARS,
    CALENDAR,
    CONSTITUENTS,
    FACTORS,
    LEDGER,
    REQUESTS,
    SECURITIES,
)
from tests.building import (
    at,
    attempt,
    bar,
    calendar,
    day,
    make_date_range,
    make_factor,
    listed,
    members,
    make_pull,
    raw_bar,
    make_raw_listing,
    security,
    write,
)
from tests.comparing import assert_same_rows

A, B, C = "600001.SH", "600002.SH", "600003.SH"
REVISED = {"ingested_at": "2025-01-01"}


@pytest.fixture
def answer(spark, tmp_path):
    """Write the given tables and run a query on them."""

    def run_query(plan, tables: dict, **options):
        for table, rows in tables.items():
            write(tmp_path, table, rows)
        return plan(spark, str(tmp_path), **options)

    return run_query


def test_volatility_requires_20_traded_bars_and_momentum_requires_21(answer):
    # Returns alternate between 10% and 0, and a split doubles the last adjusted close.
    dates = make_date_range("2024-01-01", 22)
    bars = [bar(dates.pop(5), is_trading=False)] + [
        bar(x, 11.0 - n % 2) for n, x in enumerate(dates)
    ]
    stats_df = answer(
        research.trailing_return_stats,
        {BARS: bars, FACTORS: [make_factor(dates[20], 2.0)]},
    )
    stddev = 0.05 * math.sqrt(20 / 19)
    assert_same_rows(
        listed(stats_df, "event_date", "momentum_20", "volatility_20")[18:],
        [(dates[18], None, None), (dates[19], None, stddev), (dates[20], 1.0, stddev)],
    )


def test_index_level_compounds_mean_return_of_point_in_time_constituents(answer):
    constituents = members("X", "2024-01-02", [A, B]) + members("X", "2024-01-04", [B])
    closes = {A: [20.0, 11.0, 9.0, 20.0], B: [20.0, 13.0, None, 15.0]}
    bars = [
        bar(f"2024-01-0{n}", x, symbol)
        for symbol in closes
        for n, x in enumerate(closes[symbol], 1)
    ]
    levels_df = answer(
        indexes.index_member_returns, {BARS: bars, CONSTITUENTS: constituents}
    )
    assert_same_rows(
        listed(levels_df, "event_date", "n_members", "mean_ret", "index_level"),
        [
            ("2024-01-02", 2, 0.2, 1.2),
            ("2024-01-03", 1, -0.1, 1.08),
            ("2024-01-04", 1, 0.5, 1.62),
        ],
    )


def test_tradable_universe_includes_only_traded_constituents_without_risk_warning(
    answer,
):
    bars = [bar("2024-01-01"), bar("2024-01-02", 11.0), bar("2024-01-03", is_st=True)]
    bars += [
        bar("2024-01-04", is_trading=False),
        bar("2024-01-05"),
        bar("2026-01-05", symbol=B),
    ]
    constituents = members("X", "2024-01-02", [A]) + members("X", "2024-01-05", [B])
    tables = {
        BARS: bars,
        CONSTITUENTS: constituents,
        FACTORS: [make_factor("2020-01-02", 2.0)],
    }
    panel = listed(
        answer(indexes.tradable_universe, tables), "event_date", "symbol", "close_hfq"
    )
    assert panel == [("2024-01-02", A, 22.0), ("2026-01-05", B, 10.0)]


def test_catch_up_skips_late_rows_in_already_logged_ranges(answer):
    raw_rows = make_pull(
        [raw_bar("2025-01-02"), raw_bar("2025-01-10")], "2025-01-10 20:00"
    )
    raw_rows += make_pull(
        [raw_bar("2025-01-03"), raw_bar("2025-01-13")], "2025-01-15", first_row_id=3
    )
    run_times = [at("2025-01-10 20:00"), at("2025-01-20 20:00")]
    tables = {SECURITIES: [security()], RAW_BARS: raw_rows}
    ledger_df = answer(ingest.scheduled_catch_up, tables, times=run_times)
    assert listed(ledger_df) == [
        ("2025-01-10 20:00", A, "2015-01-01", "2025-01-09", 1, 1),
        ("2025-01-20 20:00", A, "2025-01-10", "2025-01-19", 2, 2),
    ]


def test_requested_prices_are_loaded_once_per_known_symbol(answer):
    raw_symbols = ["600001", " sh.600001", "600009", "nonsense"]
    raw_factor = {
        "code": "600001",
        "divid_operate_date": "2011-05-05",
        "back_adjust_factor": "2",
    }
    dates = ["2019-06-03", "2020-06-01", "2021-06-01", "2021-06-01"]
    tables = {
        SECURITIES: [security(A), security(B)],
        REQUESTS: [
            {"request_id": n, "symbol_text": text} for n, text in enumerate(raw_symbols)
        ],
        LEDGER: [attempt("2020-01-01", "2020-12-31")],
        RAW_BARS: make_pull([*map(raw_bar, dates), raw_bar("2021-06-01", code=B)]),
        RAW_FACTORS: make_pull([raw_factor]),
    }
    assert listed(answer(ingest.ingest_requested_prices, tables)) == [
        ("adjust_factors", A, 1, 1, 1),
        ("daily_bars", A, 2, 3, 2),
    ]


def test_rejected_rows_and_blank_values_are_counted_per_pull(answer):
    calendar_rows = [
        {"calendar_date": "", "is_trading_day": ""},
        {"calendar_date": "2024-01-02"},
    ]
    bars = [
        raw_bar("2024-01-02"),
        raw_bar("2024-02-30"),
        raw_bar("x", code="x"),
        raw_bar(None),
    ]
    tables = dict.fromkeys(FEEDS, []) | {
        RAW_CALENDAR: make_pull(calendar_rows),
        RAW_BARS: make_pull(bars),
    }
    assert listed(answer(feeds.rejected_rows, tables).drop("run_id")) == [
        ("raw_bars", "bad_date", 2, 2),
        ("raw_bars", "bad_symbol", 1, 3),
        ("raw_calendar", "bad_date", 1, 1),
    ]
    # Seven of the fourteen fields are null in each bar, and one bar also has a null date.
    assert listed(answer(feeds.land_raw, {}).drop("run_id")) == [
        ("raw_bars", "2025-01-01", 4, 1, 4, 0, 29),
        ("raw_calendar", "2025-01-01", 2, 1, 2, 2, 1),
    ]


def test_pull_audit_counts_each_row_exactly_once(answer, caplog):
    first = [
        make_raw_listing(name="Draft"),
        make_raw_listing(),
        make_raw_listing(B),
        make_raw_listing("x"),
    ]
    second = [
        make_raw_listing(B, "Renamed"),
        make_raw_listing("920001"),
        make_raw_listing("x", sec_type=None),
    ]
    tables = dict.fromkeys(FEEDS, []) | {
        RAW_LISTINGS: make_pull(first) + make_pull(second, "2025-01-02", 5),
        SECURITIES: [security(sec_name="First", event_date="2010-01-04")],
    }
    assert listed(answer(feeds.pull_audit, tables).drop("feed", "run_id")) == [
        (3, 1, 0, 0, 1, 1, 0, False),
        (4, 0, 1, 1, 1, 0, 1, True),
    ]
    assert "raw_listings: 1 rows have a null key" in caplog.text


def test_bar_status_and_non_trading_day_checks_use_latest_versions(answer):
    bars = [
        bar("2024-01-02", is_st=True),
        bar("2024-01-02", volume=0, **REVISED),
        bar("2024-01-03", is_trading=False, is_st=True, volume=0),
        bar("2024-01-06", volume=None),
        bar("2024-01-13", symbol=B),
    ]
    holiday = {"event_date": "2024-01-03", "is_trading_day": False, **REVISED}
    tables = {BARS: bars, CALENDAR: [*calendar("2024-01-01", 7), holiday]}
    assert listed(answer(quality.bar_status_counts, tables)) == [
        (A, 3, 1, 1, 2),
        (B, 1, 0, 0, 0),
    ]
    non_trading_df = answer(quality.non_trading_day_bars, {})
    assert listed(non_trading_df, "symbol", "event_date") == [
        (A, "2024-01-03"),
        (A, "2024-01-06"),
    ]


def test_securities_are_counted_by_latest_board_and_listing_status(answer):
    securities = [security(A), security(A, is_listed=False, **REVISED), security(B)]
    securities += [security(C), security(C, board="star", **REVISED)]
    counts_df = answer(quality.securities_by_board, {SECURITIES: securities})
    assert listed(counts_df, "board", "n_securities", "delisted") == [
        ("main", 2, 1),
        ("star", 1, 0),
    ]


def test_year_without_trading_days_has_zero_count(answer):
    calendar_rows = calendar("2023-12-30", 9, holidays=["2024-01-01"])
    counts_df = answer(quality.trading_days_by_year, {CALENDAR: calendar_rows * 2})
    assert listed(counts_df, "event_year", "trading_days") == [(2023, 0), (2024, 4)]


def test_non_positive_factor_count_excludes_null_and_corrected_factors(answer):
    factors = [
        make_factor(f"2024-01-0{n}", value)
        for n, value in enumerate([0.0, -1.0, None, -2.0], 1)
    ]
    factors += [
        make_factor("2024-01-04", 2.0, **REVISED),
        make_factor("2024-01-04", 1.0, B),
    ]
    counts_df = answer(quality.factor_checks, {FACTORS: factors})
    assert listed(counts_df, "symbol", "n_factors", "non_positive_factors") == [
        (A, 4, 2),
        (B, 1, 0),
    ]


def test_request_range_defaults_to_2015_through_day_before_request(answer):
    tables = {
        REQUESTS: [
            {
                "request_id": 1,
                "symbol_text": "600001",
                "requested_at": "2025-03-01 00:10",
            }
        ],
        SECURITIES: [security()],
        LEDGER: [attempt("2020-01-01", "2020-12-31")],
    }
    ranges = listed(answer(coverage.missing_ranges, tables), "start_date", "end_date")
    assert ranges == [("2015-01-01", "2019-12-31"), ("2021-01-01", "2025-02-28")]


def test_consecutive_failure_count_resets_after_fully_successful_run(answer):
    def make_attempt(run_number, error=None, start="2024-01-01"):
        fields = {
            "run_id": f"run{run_number}",
            "ingested_at": f"2025-01-0{run_number}",
            "error_text": error,
        }
        return attempt(start, None, status="error" if error else "ok", **fields)

    entries = [
        *[make_attempt(1, "a")] * 2,
        make_attempt(2),
        make_attempt(2, "b", None),
        make_attempt(2, "c"),
        make_attempt(3),
    ]
    failures_df = answer(
        coverage.run_failures, {LEDGER: [*entries, make_attempt(4, "d")]}
    )
    columns = ["run_id", "n_ranges", "error_text", "failures_in_a_row", "recovered_at"]
    assert listed(failures_df, *columns) == [
        ("run1", 1, "a", 1, "2025-01-03 00:00"),
        ("run2", 3, "c", 2, "2025-01-03 00:00"),
        ("run4", 1, "d", 1, None),
    ]


def test_daily_panel_forward_fills_prices_without_backfilling(answer):
    bars = [
        bar("2024-01-03", None),
        bar("2024-01-04", is_st=True),
        bar("2024-01-06", 99.0),
    ]
    tables = {
        BARS: [*bars, bar("2024-01-08", is_trading=False)],
        FACTORS: [make_factor("2024-01-04", 2.0), make_factor("2024-01-05", 3.0)],
        CALENDAR: calendar("2024-01-01", 14),
    }
    assert listed(answer(series.filled_daily_panel, tables).drop("symbol")) == [
        ("2024-01-03", "traded", False, None, None, None),
        ("2024-01-04", "traded", True, "2024-01-04", 20.0, 0),
        ("2024-01-05", "missing", True, "2024-01-04", 20.0, 1),
        ("2024-01-08", "suspended", False, "2024-01-04", 20.0, 2),
    ]


def test_backtest_skips_stocks_at_price_limit_and_keeps_halted_stocks(answer):
    calendar_rows = calendar("2024-01-01", 54)
    warmup_dates = [
        row["event_date"] for row in calendar_rows[:32] if row["is_trading_day"]
    ]
    closes = {
        A: {"2024-02-02": 9.5, "2024-02-09": 7.6, "2024-02-16": 11.4},
        B: {"2024-02-02": 10.5, "2024-02-06": 12.6},
        C: {"2024-02-02": 11.0},
    }
    bars = [bar(date, symbol=symbol) for symbol in closes for date in warmup_dates]
    bars += [
        bar(date, close, symbol)
        for symbol in closes
        for date, close in closes[symbol].items()
    ]
    tables = {BARS: bars, SECURITIES: map(security, closes), CALENDAR: calendar_rows}
    assert_same_rows(
        answer(research.momentum_backtest, tables).drop("end_date").collect(),
        [
            (day("2024-02-02"), 1, 1, 1, -0.2, 0.8),
            (day("2024-02-02"), 3, 1, 1, 0.2, 1.2),
            (day("2024-02-09"), 1, 1, 0, 0.5, 1.2),
        ],
    )
