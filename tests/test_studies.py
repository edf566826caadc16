"""Tests for event studies and signal evaluation, using datasets small enough to verify by hand."""

import pytest

from barvault.research.events import event_study, detect_status_events
from barvault.research.signals import rank_correlations
from barvault.tables import BARS, CALENDAR, FACTORS
from tests.building import bar, calendar, make_factor, make_df, listed
from tests.comparing import assert_same_rows

THURSDAY = "2024-01-04"
FRIDAY = "2024-01-05"
SATURDAY = "2024-01-06"
MONDAY = "2024-01-08"


def test_event_offsets_count_trading_days_and_skip_missing_returns(spark):
    rows = [
        bar(event_date, symbol="600002.SH") for event_date in (THURSDAY, FRIDAY, MONDAY)
    ]
    rows += [
        bar(THURSDAY, is_trading=False),
        bar(FRIDAY, 11.0, is_st=True),
        bar(SATURDAY),
    ]
    bars_df = make_df(spark, BARS, [*rows, bar(MONDAY, 9.6)])
    events_df = detect_status_events(
        bars_df, make_df(spark, FACTORS, [make_factor("2024-01-07", 2.0)])
    )
    assert listed(events_df, "event_date", "event_kind") == [
        (FRIDAY, "resumption"),
        (FRIDAY, "st_start"),
        (SATURDAY, "st_end"),
        (MONDAY, "factor_change"),
    ]
    expected = [
        row
        for kind, offset in (("resumption", 0), ("st_start", 0), ("factor_change", -1))
        for row in (
            (kind, offset, 1, 0.05, None, 0.05),
            (kind, offset + 1, 1, -0.02, None, 0.03),
        )
    ]
    study_df = event_study(
        events_df, bars_df, make_df(spark, CALENDAR, calendar(THURSDAY, 5))
    )
    assert_same_rows(study_df.collect(), expected)


def test_rank_correlations_rank_ties_equally_and_include_halted_stocks(spark):
    rows = [
        (symbol, FRIDAY, 10.0, signal)
        for symbol, signal in zip("abcde", [1, 2, 2, 3, None])
    ]
    rows += [("a", MONDAY, 9.0, 1), ("c", SATURDAY, 11.0, 5), ("d", MONDAY, 12.0, None)]
    rows += [("e", MONDAY, 10.5, None)]
    signals_df = make_df(
        spark, "symbol string, event_date date, close_hfq double, size double", rows
    )
    calendar_df = make_df(spark, CALENDAR, calendar(FRIDAY, 5))
    assert listed(rank_correlations(signals_df, calendar_df, ["size"], [1, 3])) == [
        ("size", 1, FRIDAY, MONDAY, 4, pytest.approx(0.9**0.5)),
        ("size", 1, MONDAY, "2024-01-09", 1, None),
    ]
