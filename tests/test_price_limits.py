from pyspark.sql import functions as F

from barvault.functions import price_limits
from barvault.market import limits
from barvault.tables import BARS, CALENDAR, SECURITIES
from tests.building import bar, calendar, make_df, listed, security

SCHEMA = (
    "n int, symbol string, board string, is_st boolean, event_date date, list_date date, "
    "delist_date date, listing_day int, prev_trading boolean, preclose double, close_price double"
)
ORDINARY_DAY = {
    "symbol": "600001.SH",
    "board": "main",
    "is_st": False,
    "event_date": "2022-03-01",
    "list_date": "2005-05-09",
    "listing_day": 500,
    "prev_trading": True,
    "preclose": 10.0,
}
NO_LIMITS = (None, None, None)
IPO_BAND = (0.44, 0.36, True)


def make_symmetric_band(limit_pct: float) -> tuple:
    return (limit_pct, limit_pct, False)


def make_ipo_case(board: str, list_date: str, listing_day: int, **overrides) -> dict:
    dates = {"list_date": list_date, "event_date": list_date}
    return {"board": board, "listing_day": listing_day} | dates | overrides


def apply_limits(spark, cases):
    rows = [ORDINARY_DAY | case | {"n": n} for n, case in enumerate(cases)]
    return limits.with_limits(make_df(spark, SCHEMA, rows))


def test_limits_before_and_after_each_rule_change(spark):
    cases = [
        ({}, make_symmetric_band(0.10)),
        ({"board": "b_share"}, make_symmetric_band(0.10)),
        ({"is_st": True, "event_date": "2026-07-05"}, make_symmetric_band(0.05)),
        ({"is_st": True, "event_date": "2026-07-06"}, make_symmetric_band(0.10)),
        (make_ipo_case("main", "2014-06-12", 1), NO_LIMITS),
        (make_ipo_case("main", "2014-06-13", 1), IPO_BAND),
        (make_ipo_case("main", "2014-06-13", 2), make_symmetric_band(0.10)),
        (make_ipo_case("main", "2014-06-13", -3), IPO_BAND),
        (make_ipo_case("main", "2023-04-09", 1), IPO_BAND),
        (make_ipo_case("main", "2023-04-10", 5), NO_LIMITS),
        (make_ipo_case("b_share", "2023-04-10", 5), NO_LIMITS),
        (make_ipo_case("main", "2023-04-10", 6), make_symmetric_band(0.10)),
        (make_ipo_case("main", "2023-04-10", 6, is_st=True), make_symmetric_band(0.05)),
        ({"list_date": None, "listing_day": 3}, make_symmetric_band(0.10)),
        ({"board": "chinext", "event_date": "2020-08-23"}, make_symmetric_band(0.10)),
        (
            {"board": "chinext", "event_date": "2020-08-23", "is_st": True},
            make_symmetric_band(0.05),
        ),
        (
            {"board": "chinext", "event_date": "2020-08-24", "is_st": True},
            make_symmetric_band(0.20),
        ),
        (make_ipo_case("chinext", "2014-06-12", 1), NO_LIMITS),
        (make_ipo_case("chinext", "2020-08-23", 1), IPO_BAND),
        (make_ipo_case("chinext", "2020-08-24", 5), NO_LIMITS),
        (make_ipo_case("chinext", "2020-08-24", 6), make_symmetric_band(0.20)),
        (
            make_ipo_case("chinext", "2020-08-20", 3, event_date="2020-08-24"),
            make_symmetric_band(0.20),
        ),
        (make_ipo_case("star", "2021-01-04", 5), NO_LIMITS),
        (make_ipo_case("star", "2021-01-04", 6, is_st=True), make_symmetric_band(0.20)),
        (make_ipo_case("bse", "2022-01-04", 1), NO_LIMITS),
        (make_ipo_case("bse", "2022-01-04", 2), make_symmetric_band(0.30)),
    ]
    df = apply_limits(spark, [case for case, _ in cases])
    actual = listed(df, "n", "limit_up_pct", "limit_down_pct", "is_band")
    assert actual == [(n, *expected) for n, (_, expected) in enumerate(cases)]
    n_rules_covered = df.select(price_limits.rule_number()).distinct().count()
    assert n_rules_covered == len(price_limits.RULES)


def test_unknown_board_has_no_limit_but_counts_as_checked(spark):
    df = apply_limits(spark, [{}, {"board": "otc"}])
    assert listed(df, "board", "limit_up") == [("main", 11.0), ("otc", None)]
    assert listed(df.filter(~price_limits.has_rules()), "board") == ["otc"]
    assert listed(limits.breach_summary(df), "checked_rows") == [1, 1]


def test_tick_rounding_matches_integer_arithmetic_for_every_price(spark):
    percent = F.explode(F.lit([64, 70, 80, 90, 95, 105, 110, 120, 130, 144])).alias(
        "percent"
    )
    cases = spark.range(1, 300_001).select(F.col("id").alias("cents"), percent)
    rounded = price_limits.round_to_tick(
        F.col("cents") / 100 * (1 + (F.col("percent") - 100) / 100)
    )
    assert cases.filter(
        rounded != F.expr("(cents * percent + 50) div 100") / 100
    ).isEmpty()


def test_close_at_rounded_limit_is_hit_and_one_tick_beyond_is_breach(spark):
    first_day = make_ipo_case("main", "2017-03-01", 1)
    cases = [
        {"preclose": 2.15, "close_price": 2.37},
        {"preclose": 2.15, "close_price": 1.94},
        {"preclose": 0.52, "close_price": 0.49, "is_st": True},
        first_day | {"preclose": 7.47, "close_price": 10.76},
        {"preclose": 2.15, "close_price": 2.38},
        {"preclose": 2.15, "close_price": 1.93},
        first_day | {"preclose": 7.47, "close_price": 10.77},
    ]
    df = apply_limits(spark, cases)
    assert listed(limits.breaches(df), "n") == [4, 5, 6]
    assert listed(df.agg(*limits.limit_hit_aggregates())) == [(2, 2)]


def test_no_limit_days_and_invalid_prices_are_checked_but_not_flagged(spark):
    cases = [
        make_ipo_case("star", "2022-03-01", 1, close_price=30.0),
        {"preclose": 0.0, "close_price": 5.0},
        {"preclose": None, "close_price": 5.0},
        {"close_price": None},
    ]
    df = apply_limits(spark, cases)
    assert limits.count_limit_hits(df).isEmpty()
    summary = limits.breach_summary(df)
    assert listed(summary, "board", "checked_rows", "breaches") == [
        ("main", 3, 0),
        ("star", 1, 0),
    ]


def test_breach_is_assigned_highest_priority_reason(spark):
    resumed_first_day = {"prev_trading": False, "listing_day": 1}
    cases = [
        (
            resumed_first_day | {"delist_date": "2022-03-02"},
            price_limits.NEAR_DELISTING,
        ),
        ({"delist_date": "2022-04-15"}, price_limits.NEAR_DELISTING),
        (resumed_first_day, price_limits.AFTER_SUSPENSION),
        ({"prev_trading": None, "listing_day": 1}, price_limits.FIRST_DAY),
        ({"delist_date": "2022-04-16"}, price_limits.UNEXPLAINED),
        ({"delist_date": "2022-03-01"}, price_limits.UNEXPLAINED),
        ({"prev_trading": None, "listing_day": 0}, price_limits.UNEXPLAINED),
    ]
    df = limits.breaches(
        apply_limits(spark, [case | {"close_price": 20.0} for case, _ in cases])
    )
    assert listed(df, "n", "reason") == [
        (n, reason) for n, (_, reason) in enumerate(cases)
    ]


def make_audit_input(spark, bars, securities):
    calendar_df = make_df(
        spark, CALENDAR, calendar("2022-03-01", 14, holidays=["2022-03-08"])
    )
    return limits.listed_bars(
        make_df(spark, BARS, bars), make_df(spark, SECURITIES, securities), calendar_df
    )


def test_listing_day_counts_trading_days_not_bars(spark):
    securities = [
        security("weekend", list_date="2022-03-05"),
        security("ancient", list_date="1999-01-04"),
        security("undated", list_date=None),
        security("future", list_date="2022-04-01"),
    ]
    bars = [
        bar("2022-03-04", symbol="weekend"),
        bar("2022-03-07", symbol="weekend"),
        bar("2022-03-08", symbol="weekend", is_trading=False),
        bar("2022-03-11", symbol="weekend"),
        bar("2022-03-12", symbol="weekend"),
        *[
            bar("2022-03-02", symbol=name)
            for name in ("ancient", "undated", "future", "unknown")
        ],
    ]
    df = make_audit_input(spark, bars, securities)
    assert listed(df, "symbol", "event_date", "listing_day", "prev_trading") == [
        ("ancient", "2022-03-02", 2, None),
        ("weekend", "2022-03-04", 0, None),
        ("weekend", "2022-03-07", 1, True),
        ("weekend", "2022-03-11", 4, False),
    ]


def test_streaks_span_suspensions_but_end_on_direction_change(spark):
    bars = [
        bar("2022-03-02", 11.0),
        bar("2022-03-03", 10.0, is_trading=False),
        bar("2022-03-07", 11.0),
        bar("2022-03-09", 9.0),
        bar("2022-03-10", 9.0),
        bar("2022-03-11", 8.0),
        bar("2022-03-14", 9.0),
    ]
    assert listed(
        limits.find_limit_streaks(
            limits.with_limits(make_audit_input(spark, bars, [security()]))
        )
    ) == [
        ("600001.SH", "2022-03-02", "2022-03-07", "up", 2, 2),
        ("600001.SH", "2022-03-09", "2022-03-10", "down", 2, 6),
    ]
