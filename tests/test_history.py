import hashlib

import pytest

from barvault.market import history
from barvault.tables import BARS, REQUESTS, SECURITIES
from tests.building import at, bar, day, make_df, listed, security


@pytest.fixture
def versions(spark):
    """Return versions of a bar that is revised, reverted and re-ingested unchanged, plus a late-arriving bar."""
    rows = [
        bar("2024-01-02", 10.0, ingested_at="2024-01-03 01:00"),
        *[bar("2024-01-02", 10.0, ingested_at="2024-02-01", close_price=None, volume=5)]
        * 2,
        bar("2024-01-02", 10.0, ingested_at="2024-02-01 00:01"),
        bar("2024-01-02", 10.0, ingested_at="2024-04-15"),
        bar("2024-01-01", 9.0, ingested_at="2024-03-20"),
    ]
    return make_df(spark, BARS, rows)


@pytest.mark.parametrize("max_sorted", [100, 1])
def test_revision_log(versions, max_sorted):
    assert listed(
        history.revision_log(versions, max_sorted).drop("symbol", "event_date")
    ) == [
        ("2024-02-01 00:00", 2, "2024-01-03 01:00", "close_price,volume", False),
        ("2024-02-01 00:01", 3, "2024-02-01 00:00", "close_price,volume", True),
        ("2024-04-15 00:00", 4, "2024-02-01 00:01", "", False),
    ]


def test_revision_log_is_consistent_for_skewed_and_non_skewed_symbols(spark):
    closes = {
        "2024-01-03": 0.0,
        "2024-01-04": 1.0,
        "2024-01-05": -0.0,
        "2024-01-06": 0.0,
    }
    rows = [
        bar("2024-01-02", symbol=symbol, close_price=close, ingested_at=ingested_at)
        for symbol in ("600001.SH", "600002.SH", "600002.SH")
        for ingested_at, close in closes.items()
    ]
    duplicate_rows = [bar("2024-01-02", symbol="600003.SH")] * 2
    revisions_df = history.revision_log(
        make_df(spark, BARS, rows + duplicate_rows), max_sorted=4
    )
    assert listed(
        revisions_df, "symbol", "version_no", "changed_columns", "is_revert"
    ) == [
        (symbol, *revision)
        for symbol in ("600001.SH", "600002.SH")
        for revision in [
            (2, "close_price", False),
            (3, "close_price", True),
            (4, "", False),
        ]
    ]


def test_changed_between_ignores_reverted_changes(versions):
    def get_changes(start, end):
        changes_df = history.changed_between(versions, at(start), at(end))
        return listed(changes_df, "event_date", "change_kind")

    assert get_changes("2024-01-31", "2024-02-01") == [("2024-01-02", "revised")]
    assert get_changes("2024-01-31", "2024-12-31") == [("2024-01-01", "added")]


def test_monthly_panel_has_no_lookahead(versions):
    panel_df = history.monthly_known_panel(
        versions, day("2024-01-01"), day("2024-06-01")
    )
    assert listed(
        panel_df, "known_at", "bars_known", "first_event_date", "last_close"
    ) == [
        ("2024-02-01 00:00", 1, "2024-01-02", None),
        ("2024-03-01 00:00", 1, "2024-01-02", 10.0),
        ("2024-04-01 00:00", 2, "2024-01-01", 10.0),
        ("2024-05-01 00:00", 2, "2024-01-01", 10.0),
        ("2024-06-01 00:00", 2, "2024-01-01", 10.0),
    ]


def test_arrival_lag_uses_lower_median(versions):
    assert listed(history.arrival_lag(versions)) == [("2024-01-01", 2, 1, 79, 1)]


def test_point_in_time_lookup_uses_each_request_timestamp(spark, versions):
    requests = [
        ("sh600001", None, "2024-01-03 01:00"),
        ("sh600001", None, "2024-01-03 01:00"),
        ("600001", None, "2024-01-03 00:59"),
        ("600001", "2024-01-02", "2024-02-01 00:00:30"),
        ("600001", "2024-01-02", "2025-01-01"),
        ("600001", "2024-01-03", "2025-01-01"),
        ("nonsense", "2024-01-02", "2025-01-01"),
    ]
    rows = [
        {
            "request_id": n,
            "symbol_text": symbol_text,
            "end_date": end_date,
            "requested_at": requested_at,
        }
        for n, (symbol_text, end_date, requested_at) in enumerate(requests)
    ]
    result_df = history.look_up_point_in_time(make_df(spark, REQUESTS, rows), versions)
    assert listed(
        result_df, "request_id", "close_price", "ingested_at", "revised_later"
    ) == [
        (0, 10.0, "2024-01-03 01:00", True),
        (1, 10.0, "2024-01-03 01:00", True),
        (2, None, None, None),
        (3, None, "2024-02-01 00:00", True),
        (4, 10.0, "2024-04-15 00:00", False),
        (5, None, None, None),
        (6, None, None, None),
    ]


def test_name_periods_distinguish_null_from_empty_and_start_new_period_on_reuse(spark):
    names = ["甲", "甲", None, None, "", "甲"]
    rows = [
        security(sec_name=name, ingested_at=f"2024-01-0{n}")
        for n, name in enumerate(names, 1)
    ]
    periods_df = history.name_periods(make_df(spark, SECURITIES, rows + rows[:1]))
    assert listed(periods_df, "valid_from", "valid_to", "sec_name", "n_versions") == [
        ("2024-01-01 00:00", "2024-01-03 00:00", "甲", 2),
        ("2024-01-03 00:00", "2024-01-05 00:00", None, 2),
        ("2024-01-05 00:00", "2024-01-06 00:00", "", 1),
        ("2024-01-06 00:00", None, "甲", 1),
    ]


def test_fingerprint_hashes_content_and_excludes_ingestion_time(spark):
    rows = [
        security(sec_name="甲 "),
        security(sec_name="甲 ", ingested_at="2025-01-01"),
    ]
    values = [
        "600001.SH",
        "甲 ",
        "SH",
        "main",
        "2010-01-04",
        "<NULL>",
        "true",
        "<NULL>",
        "<NULL>",
    ]
    expected = hashlib.md5("\x1f".join(values).encode()).hexdigest()
    hashed_df = history.fingerprints(make_df(spark, SECURITIES, rows), SECURITIES)
    assert listed(hashed_df, "row_hash") == [expected, expected]
