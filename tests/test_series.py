"""Test adjusted prices, risk warnings, suspensions, index membership and views."""

import pytest

from barvault import register_views
from barvault.market import indexes, prices, status
from barvault.market.calendar import weekly_sample_dates, explode_weekly_samples
from barvault.tables import BARS, CALENDAR, CONSTITUENTS, FACTORS
from tests.building import (
    at,
    bar,
    calendar,
    day,
    make_date_range,
    make_factor,
    make_df,
    listed,
    members,
    write,
)


def make_adjusted_bars(spark, bars, factors):
    return prices.adjusted_bars(
        make_df(spark, BARS, bars), make_df(spark, FACTORS, factors)
    )


def test_factor_applies_from_ex_date_and_null_factor_resets_adjustment(spark):
    bars = [bar(event_date) for event_date in make_date_range("2024-01-01", 4)]
    factors = [
        make_factor("2024-01-02", 2.0),
        make_factor("2024-01-04", None),
        make_factor("2024-06-01", 4.0),
        make_factor("2024-07-01", None),
    ]
    adjusted_df = make_adjusted_bars(spark, bars, factors)
    assert listed(
        adjusted_df, "event_date", "back_adj_factor", "close_hfq", "close_qfq"
    ) == [
        ("2024-01-01", 1.0, 10.0, 2.5),
        ("2024-01-02", 2.0, 20.0, 5.0),
        ("2024-01-03", 2.0, 20.0, 5.0),
        ("2024-01-04", 1.0, 10.0, 2.5),
    ]


def test_zero_divisors_and_null_prices_return_null(spark):
    bars = [
        bar("2024-01-02", 11.0, "no factors"),
        bar("2024-01-02", None, "null close"),
        bar("2024-01-02", 11.0, "zeros", preclose=0.0),
    ]
    adjusted_df = make_adjusted_bars(
        spark, bars, [make_factor("2020-01-01", 0.0, "zeros")]
    )
    assert listed(adjusted_df, "symbol", "close_hfq", "close_qfq", "ret") == [
        ("no factors", 11.0, 11.0, pytest.approx(0.1)),
        ("null close", None, None, None),
        ("zeros", 0.0, None, None),
    ]


def test_weekly_bars_span_year_boundary_and_skip_nulls_and_suspensions(spark):
    bars = [
        bar("2024-12-30", 9.0, open_price=None),
        bar("2024-12-31", 12.0),
        bar("2025-01-02", 7.0, close_price=None, volume=None),
        bar("2025-01-03", 99.0, is_trading=False),
    ]
    weekly_df = prices.weekly_bars(
        make_adjusted_bars(spark, bars, [make_factor("2025-01-01", 2.0)])
    )
    assert listed(weekly_df.drop("symbol")) == [
        ("2024-12-30", "2025-01-02", 3, 12.0, 14.0, 9.0, 12.0, 200, None)
    ]


def test_st_period_ends_only_at_non_st_bar(spark):
    bars = [
        bar("2024-01-01", is_st=True),
        bar("2024-01-02", is_st=True, is_trading=False),
        bar("2024-03-01", is_st=True),
        bar("2024-03-04"),
        bar("2024-03-05", is_st=True),
    ]
    assert listed(status.st_periods(make_df(spark, BARS, bars)).drop("symbol")) == [
        ("2024-01-01", "2024-03-01", 3),
        ("2024-03-05", "2024-03-05", 1),
    ]


def test_suspension_periods_include_resumption_date_and_return(spark):
    bars = [
        bar("2024-01-02", is_trading=False),
        bar("2024-01-09", is_trading=False),
        bar("2024-01-10", 15.0),
        bar("2024-01-11", is_trading=False),
    ]
    assert listed(
        status.suspension_periods(make_df(spark, BARS, bars)).drop("symbol")
    ) == [
        ("2024-01-02", "2024-01-09", 2, "2024-01-10", 0.5),
        ("2024-01-11", "2024-01-11", 1, None, None),
    ]


@pytest.fixture
def constituents(spark):
    rows = [
        *members("big", "2023-12-25", ["stays", "returns", "leaves"]) * 2,
        *members("big", "2024-01-08", ["stays"]),
        *members("big", "2024-06-03", ["stays", "returns", "joins"]),
        *members("small", "2024-02-05", ["stays"]),
    ]
    return make_df(spark, CONSTITUENTS, rows)


def test_membership_intervals_are_half_open_with_null_end_for_current_members(
    constituents,
):
    assert listed(indexes.membership(constituents)) == [
        ("big", "joins", "2024-06-03", None),
        ("big", "leaves", "2023-12-25", "2024-01-08"),
        ("big", "returns", "2023-12-25", "2024-01-08"),
        ("big", "returns", "2024-06-03", None),
        ("big", "stays", "2023-12-25", None),
        ("small", "stays", "2024-02-05", None),
    ]


def test_index_changes_compare_consecutive_snapshots(constituents):
    assert listed(indexes.changes(constituents)) == [
        ("big", "2024-01-08", "leaves", "removed", "2023-12-25"),
        ("big", "2024-01-08", "returns", "removed", "2023-12-25"),
        ("big", "2024-06-03", "joins", "added", "2024-01-08"),
        ("big", "2024-06-03", "returns", "added", "2024-01-08"),
    ]


def test_membership_uses_latest_snapshot_as_of_event_date(spark, constituents):
    dates = ["2023-12-24", "2024-01-07", "2024-01-08", "2031-01-01"]
    daily_df = make_df(
        spark,
        "symbol string, event_date date",
        [("returns", event_date) for event_date in dates],
    )
    assert listed(indexes.with_index(daily_df, constituents), "event_date") == [
        dates[1],
        dates[3],
    ]


def test_weekly_samples_respect_holidays_year_boundary_and_date_range(spark):
    calendar_df = make_df(
        spark, CALENDAR, calendar("2024-12-16", 35, holidays=["2024-12-27"])
    )
    start, end = "2024-12-21", "2025-01-08"
    expected = [
        ("2024-12-23", "2024-12-26"),
        ("2024-12-30", "2025-01-03"),
        ("2025-01-06", end),
    ]
    assert listed(weekly_sample_dates(calendar_df, day(start), day(end))) == expected
    ranges_df = make_df(spark, "start_date date, end_date date", [(start, end)])
    assert (
        listed(
            explode_weekly_samples(ranges_df, calendar_df), "week_start", "sample_date"
        )
        == expected
    )


def test_views_work_without_factors_and_support_as_of_queries(spark, store):
    write(
        store.root,
        BARS,
        [bar("2024-01-02"), bar("2024-01-02", 11.0, ingested_at="2025-01-01")],
    )
    query = "SELECT close_hfq FROM daily_bars_adj WHERE symbol = :symbol"
    view_names = register_views(store)
    assert (
        "index_membership" not in view_names and "securities_latest" not in view_names
    )
    assert listed(spark.sql(query, {"symbol": "600001.SH"})) == [(11.0,)]
    register_views(store, at("2024-12-31"))
    assert listed(spark.sql(query, {"symbol": "600001.SH"})) == [(10.0,)]
