"""Tests for ledger queries and ledger-based load planning."""

from barvault.ingest import ledger, worklist
from barvault.tables import LEDGER, REQUESTS, SECURITIES
from tests.building import attempt, day, make_df, listed, security


def make_failed_attempt(
    start, end, log_key, ingested_at="2024-12-01", text="timed out"
):
    return attempt(
        start, end, log_key, status="error", ingested_at=ingested_at, error_text=text
    )


def test_coverage_spans_successful_attempts_and_gaps_are_reported(spark):
    rows = [
        attempt("2023-01-01", "2023-06-30"),
        attempt("2023-07-01", "2023-12-31"),
        attempt("2024-01-03", "2024-06-30"),
        make_failed_attempt("2020-01-01", "2025-01-01", "600001.SH"),
        make_failed_attempt("2020-01-01", "2025-01-01", "only failed"),
    ]
    ledger_df = make_df(spark, LEDGER, rows)
    key = ("daily_bars", "600001.SH")
    assert listed(ledger.coverage(ledger_df)) == [(*key, "2023-01-01", "2024-06-30")]
    assert listed(ledger.find_coverage_gaps(ledger_df)) == [
        (*key, "2024-01-01", "2024-01-02", 2)
    ]


def test_run_summary_deduplicates_entries_and_preserves_null_totals(spark):
    row_with_counts = attempt(
        None, None, run_id="known", rows_fetched=5, rows_inserted=2
    )
    mixed_run = {"run_id": "mixed"}
    rows = [
        row_with_counts,
        row_with_counts,
        row_with_counts | mixed_run,
        make_failed_attempt(None, None, "x") | mixed_run,
    ]
    assert listed(
        ledger.summarize_runs(make_df(spark, LEDGER, rows)).drop("dataset", "run_at")
    ) == [
        ("known", 1, 5, 2, 0, "ok"),
        ("mixed", 2, 5, None, 1, "partial"),
    ]


def test_failure_is_resolved_only_by_a_single_later_success_covering_its_range(spark):
    later_run = {"ingested_at": "2024-12-02"}
    rows = [
        make_failed_attempt("2024-01-10", "2024-01-20", "resolved"),
        attempt("2024-01-10", "2024-01-20", "resolved", **later_run),
        make_failed_attempt(None, "2024-01-20", "undated"),
        attempt(None, None, "undated", **later_run),
        make_failed_attempt("2024-01-10", "2024-01-20", "same time"),
        attempt("2024-01-01", "2024-01-31", "same time"),
        make_failed_attempt("2024-01-10", "2024-01-20", "in halves", text="busy"),
        make_failed_attempt("2024-01-09", "2024-01-20", "in halves", text=None),
        make_failed_attempt(
            "2024-01-10", "2024-01-21", "in halves", "2024-11-01", "reset"
        ),
        attempt("2024-01-01", "2024-01-15", "in halves", **later_run),
        attempt("2024-01-16", "2024-01-31", "in halves", **later_run),
    ]
    assert listed(
        ledger.find_unresolved_failures(make_df(spark, LEDGER, rows * 2)).drop(
            "dataset"
        )
    ) == [
        ("in halves", 3, "2024-01-09", "2024-01-21", "2024-12-01 00:00", "busy"),
        ("same time", 1, "2024-01-10", "2024-01-20", "2024-12-01 00:00", "timed out"),
    ]


def test_planned_ranges_are_clipped_to_listing_period(spark):
    securities = [
        security("listed midway", list_date="2024-03-01"),
        security("delisted midway", delist_date="2024-09-01"),
        security("long gone", delist_date="2020-01-01"),
        security("undated", list_date=None),
    ]
    ledger_df = make_df(spark, LEDGER, [attempt("2024-01-01", "2024-06-30", "undated")])
    coverage_df = ledger.get_dataset_coverage(ledger_df, ledger.DAILY_BARS, "symbol")
    date_range = day("2024-01-01"), day("2024-12-31")
    assert listed(
        worklist.plan_symbol_ranges(
            make_df(spark, SECURITIES, securities), coverage_df, *date_range
        )
    ) == [
        ("delisted midway", "2024-01-01", "2024-09-01"),
        ("listed midway", "2024-03-01", "2024-12-31"),
        ("undated", "2024-07-01", "2024-12-31"),
    ]


def test_row_in_overlapping_ranges_joins_to_earlier_range(spark):
    ranges = [("a", "2024-01-01", "2024-01-20"), ("a", "2024-01-10", "2024-01-31")]
    ranges_df = make_df(spark, "symbol string, start_date date, end_date date", ranges)
    rows = [
        ("a", "2024-01-20"),
        ("a", "2024-01-21"),
        ("a", "2024-02-01"),
        (None, "2024-01-05"),
    ]
    joined_df = worklist.join_to_ranges(
        make_df(spark, "symbol string, event_date date", rows), ranges_df
    )
    assert listed(joined_df, "event_date", "start_date") == [
        ("2024-01-20", "2024-01-01"),
        ("2024-01-21", "2024-01-10"),
    ]


def test_select_universe_warns_about_skipped_symbols(spark, caplog):
    raw_symbols = ["600001", "sh.600001", "600002", "what"]
    requests_df = make_df(
        spark, REQUESTS, [{"symbol_text": text} for text in raw_symbols]
    )
    universe_df = worklist.select_universe(
        requests_df, make_df(spark, SECURITIES, [security()])
    )
    assert listed(universe_df, "symbol", "is_known", "n_requests") == [
        ("600001.SH", True, 2),
        ("600002.SH", False, 1),
    ]
    assert "'600002.SH' (unknown_symbol), 'what' (bad_shape)" in caplog.text


def test_select_universe_returns_all_securities_when_requests_are_empty(spark):
    securities_df = make_df(spark, SECURITIES, [security()])
    universe_df = worklist.select_universe(make_df(spark, REQUESTS, []), securities_df)
    assert listed(universe_df, "symbol", "is_known", "n_requests") == [
        ("600001.SH", True, 0)
    ]
