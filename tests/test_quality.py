import pytest

from barvault import Run, save_report
from barvault.plans import limits as limit_plans
from barvault.plans import quality as quality_plans
from barvault.quality import bars as checks
from barvault.quality import completeness, master_data, profile
from barvault.sources.feeds import RAW_BARS, RAW_LISTINGS
from barvault.tables import BARS, CALENDAR, CONSTITUENTS, FACTORS, LEDGER, SECURITIES
from tests.building import (
    at,
    attempt,
    bar,
    calendar,
    make_factor,
    make_df,
    listed,
    members,
    make_pull,
    raw_bar,
    make_raw_listing,
    security,
    write,
)


def test_null_price_does_not_mask_ohlc_inconsistencies(spark):
    rows = [
        bar("2024-01-01"),
        bar("2024-01-02", high_price=9.0, low_price=None),
        bar("2024-01-03", high_price=None, low_price=11.0),
        bar("2024-01-04", None, low_price=0.0),
        bar("2024-01-05", None),
        bar("2024-01-06", 0.0, is_trading=False),
    ]
    inconsistent_df = checks.ohlc_inconsistent(make_df(spark, BARS, rows))
    assert listed(
        inconsistent_df, "event_date", "bad_high", "bad_low", "non_positive"
    ) == [
        ("2024-01-02", True, False, False),
        ("2024-01-03", False, True, False),
        ("2024-01-04", False, False, True),
    ]


def test_pct_chg_check_tolerates_only_rounding_error(spark):
    rows = [
        bar("2024-01-01", 11.0, pct_chg=10.009),
        bar("2024-01-02", 11.0, pct_chg=10.011),
        bar("2024-01-03", 11.0, pct_chg=None),
        bar("2024-01-04", 11.0, pct_chg=3.0, preclose=0.0),
    ]
    assert listed(
        checks.pct_chg_mismatch(make_df(spark, BARS, rows)), "event_date"
    ) == ["2024-01-02"]


def test_preclose_check_flags_split_with_missing_factor(spark):
    rows = [
        bar("2024-01-01", 10.0),
        bar("2024-01-02", 5.0, preclose=5.01),
        bar("2024-01-09", 2.5, preclose=2.5),
    ]
    factors_df = make_df(spark, FACTORS, [make_factor("2024-01-02", 2.0)])
    assert listed(
        checks.find_preclose_mismatches(make_df(spark, BARS, rows), factors_df)
    ) == [("600001.SH", "2024-01-09", "2024-01-02", 2.5, 5.0, False)]


def test_listing_check_accepts_bars_on_listing_and_delisting_dates(spark):
    securities = [
        security(list_date="2024-01-02", delist_date="2024-01-03"),
        security("b", list_date=None),
    ]
    rows = [bar(f"2024-01-0{n}") for n in range(1, 6)] + [
        bar("2024-01-01", symbol=s) for s in "bc"
    ]
    problems_df = checks.summarize_listing_problems(
        make_df(spark, BARS, rows), make_df(spark, SECURITIES, securities)
    )
    assert listed(problems_df, "symbol", "problem", "n_bars") == [
        ("600001.SH", "after_delisting", 2),
        ("600001.SH", "before_listing", 1),
        ("b", "no_list_date", 1),
        ("c", "no_security", 1),
    ]


def test_gaps_span_non_trading_days_and_end_before_delisting(spark):
    calendar_df = make_df(
        spark, CALENDAR, calendar("2024-01-22", 21, holidays=["2024-01-31"])
    )
    rows = [
        bar("2024-01-25"),
        bar("2024-01-27"),
        *[bar("2024-02-02", is_trading=False)] * 2,
    ]
    loads = [
        attempt("2024-01-25", "2024-03-31"),
        attempt("2024-01-25", "2024-03-31", "unknown"),
    ]
    missing_df = completeness.missing_days(
        make_df(spark, BARS, rows),
        make_df(spark, LEDGER, loads),
        make_df(spark, SECURITIES, [security(delist_date="2024-02-06")]),
        calendar_df,
    )
    assert listed(completeness.rank_largest_gaps(completeness.gaps(missing_df))) == [
        (1, "600001.SH", 5, "2024-01-26", "2024-02-05", 1, 5)
    ]
    assert listed(
        completeness.build_refetch_ranges(missing_df, calendar_df).drop("symbol")
    ) == [
        ("2024-01-26", "2024-02-01", 4),
        ("2024-02-05", "2024-02-05", 1),
    ]


def test_row_counts_are_reconciled_as_of_load_time(spark):
    later = {"ingested_at": "2025-01-01"}
    rows = [
        bar("2024-01-31"),
        bar("2024-01-31", 11.0, **later),
        bar("2024-02-01", **later),
    ]
    loads = [
        attempt("2024-01-01", "2024-02-29", run_id="short", rows_fetched=2),
        attempt("2024-01-01", "2024-02-29", run_id="right", rows_fetched=2, **later),
        attempt("2024-02-29", "2024-01-01", run_id="reversed", rows_fetched=1),
        attempt(None, "2024-02-29", run_id="undated", rows_fetched=9),
    ]
    mismatches_df = completeness.find_row_count_mismatches(
        make_df(spark, BARS, rows), make_df(spark, LEDGER, loads * 2)
    )
    assert listed(mismatches_df, "run_id", "bars_stored") == [
        ("reversed", 0),
        ("short", 1),
    ]


def test_snapshot_size_check_applies_only_to_fixed_size_indexes(spark):
    full_snapshot = members("000300.SH", "2024-01-01", map(str, range(300)))
    rows = (
        full_snapshot * 2
        + members("000300.SH", "2024-01-08", "ab")
        + members("other", "2024-01-08", "a")
    )
    assert listed(master_data.index_snapshots(make_df(spark, CONSTITUENTS, rows))) == [
        ("000300.SH", "2024-01-01", 300, 300, False, 2),
        ("000300.SH", "2024-01-08", 2, 300, True, 2),
        ("other", "2024-01-08", 1, None, False, 1),
    ]


def test_stock_reclassified_as_fund_counts_as_dropped_listing(spark):
    old_pull = make_pull([make_raw_listing(), make_raw_listing("600002")], "2025-01-01")
    new_pull = make_pull(
        [make_raw_listing("600001.SS"), make_raw_listing("600002", sec_type="5")],
        "2025-01-02",
    )
    securities_df = make_df(
        spark, SECURITIES, [security(f"60000{n}.SH") for n in (1, 2, 3)]
    )
    dropped_df = master_data.find_dropped_listings(
        securities_df, make_df(spark, RAW_LISTINGS, old_pull + new_pull)
    )
    assert listed(dropped_df, "symbol", "last_pulled_at") == [
        ("600002.SH", "2025-01-01 00:00"),
        ("600003.SH", None),
    ]


def test_duplicates_within_a_pull_are_compared_by_parsed_value(spark):
    rows = [
        raw_bar("2024-01-02", "10.5", pct_chg="0"),
        raw_bar("2024-01-02", "1.05e1", "600001", pct_chg="-0.0"),
        raw_bar("2024-01-03", "10.5"),
        raw_bar("2024-01-03", ""),
    ]
    raw_df = make_df(
        spark, RAW_BARS, make_pull(rows) + make_pull(rows[:1], "2025-01-02")
    )
    assert listed(
        profile.duplicate_keys(raw_df, RAW_BARS), "event_date", "n_rows", "n_contents"
    ) == [
        ("2024-01-02", 2, 1),
        ("2024-01-03", 2, 2),
    ]


def test_reverted_value_counts_as_exact_duplicate(spark):
    versions = {"2025-01-01": 1.0, "2025-01-02": 2.0, "2025-01-03": 1.0}
    rows = [
        make_factor("2024-01-02", value, ingested_at=timestamp)
        for timestamp, value in versions.items()
    ]
    duplicates_df = profile.exact_duplicates(make_df(spark, FACTORS, rows), FACTORS)
    assert listed(duplicates_df) == [("adjust_factors", "600001.SH", 1)]


def test_report_path_uses_timestamp_and_run_id_and_retries_do_not_overwrite(store):
    run = Run(at("2025-02-01 03:04:05"), "abc")
    base_path = f"{store.root}/reports/quality_20250201_030405_abc"
    assert [save_report(store, run).path for _ in range(3)] == [
        base_path,
        f"{base_path}.2",
        f"{base_path}.3",
    ]


def test_report_handles_missing_and_empty_tables(store, caplog):
    write(store.root, BARS, [bar("2024-01-02", amount=1.0, turnover_pct=1.0)])
    write(store.root, FACTORS, [])
    report = save_report(store, Run())
    metrics = {tuple(row[:3]): tuple(row[3:]) for row in report.metrics().collect()}
    assert metrics["securities", "status", ""] == (None, "table missing")
    assert metrics["adjust_factors", "rows", ""] == (0, None)
    assert metrics["adjust_factors", "min_event_date", ""] == (None, None)
    assert metrics["daily_bars", "max_event_date", ""] == (None, "2024-01-02")
    assert metrics["daily_bars", "missing_days_total", ""] == (0, None)
    assert [key[2] for key in metrics if key[1] == "nulls"] == ["pct_chg"]
    assert ("adjust_factors", "symbols", "") not in metrics
    assert ("daily_bars", "price_limit_breaches", "") not in metrics

    assert quality_plans.table_profile(store.spark, store.root).count() == 5
    assert "securities: table missing" in caplog.text


@pytest.mark.parametrize("board, logged", [("main", False), ("otc", True)])
def test_bars_with_unknown_board_are_logged_as_errors(store, caplog, board, logged):
    write(store.root, BARS, [bar("2024-01-02")])
    write(store.root, SECURITIES, [security(board=board)])
    write(store.root, CALENDAR, calendar("2024-01-01", 5))
    assert limit_plans.limit_rules(store.spark, store.root).isEmpty() == logged
    assert ("1 bars have no limit rule" in caplog.text) == logged
