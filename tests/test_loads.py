"""End-to-end load tests against real files."""

import json
from contextlib import contextmanager
from pathlib import Path

import pytest

from barvault import Extracts, Loader, Run, VendorApi, cli, run_ingest
from barvault.ingest import ledger
from barvault.ingest.commands import JobResult
from barvault.sources import feeds
from barvault.sources.store import MissingTable
from barvault.tables import BARS, CALENDAR, CONSTITUENTS, LEDGER, SECURITIES
from tests.building import (
    at,
    attempt,
    bar,
    calendar,
    day,
    listed,
    make_pull,
    raw_bar,
    make_raw_calendar,
    make_raw_listing,
    security,
    write,
)

START, END = day("2024-01-01"), day("2024-01-31")
COUNT_COLUMNS = (
    "log_key",
    "start_date",
    "end_date",
    "rows_fetched",
    "rows_inserted",
    "status",
)
BLANK_BAR = dict.fromkeys(feeds.RAW_BARS.columns, "")


@pytest.fixture
def extracts(spark, tmp_path) -> Extracts:
    return Extracts(spark, tmp_path / "extracts")


def make_run(day_of_month: int) -> Run:
    return Run(at(f"2025-02-{day_of_month:02d}"), f"run{day_of_month}")


def sample(query_date: str, update_date: str, code: str = "sh.600001") -> dict:
    request_fields = {"index_code": "000300.SH", "query_date": query_date}
    return request_fields | {"update_date": update_date, "code": code}


def test_bar_load_is_idempotent_and_refetch_appends_only_changes(store, extracts):
    write(
        store.root,
        SECURITIES,
        [security(), security("000002.SZ", delist_date="2024-01-10")],
    )
    rows = [
        raw_bar("2024-01-02", "9"),
        raw_bar("2024-01-02", "10.5", "600001.XSHG"),
        raw_bar("2024-01-03"),
        raw_bar("2024-02-01"),
        raw_bar("2024-01-11", code="sz.000002"),
        raw_bar("2024-01-02", code="sh.600009"),
        raw_bar("soon"),
        raw_bar("soon", code="sh."),
    ]
    write(extracts.folder, feeds.RAW_BARS, make_pull(rows))
    Loader(store, extracts, make_run(1)).daily_bars(START, END)
    assert listed(store.read(BARS), "event_date", "close_price", "ingested_at") == [
        ("2024-01-02", 10.5, "2025-02-01 00:00"),
        ("2024-01-03", 10.0, "2025-02-01 00:00"),
    ]
    assert listed(store.read(LEDGER), *COUNT_COLUMNS) == [
        ("000002.SZ", "2024-01-01", "2024-01-10", 0, 0, "ok"),
        ("600001.SH", "2024-01-01", "2024-01-31", 3, 2, "ok"),
    ]

    new_rows = [
        raw_bar("2024-01-02", "10.5000"),
        raw_bar("2024-01-03", "11"),
        raw_bar("2024-01-04"),
    ]
    write(extracts.folder, feeds.RAW_BARS, make_pull(new_rows, "2025-01-02"))
    assert (
        Loader(store, extracts, make_run(2)).daily_bars(START, END).appended.isEmpty()
    )
    assert store.read(LEDGER).count() == 2

    refetched = Loader(store, extracts, make_run(3)).daily_bars(
        START, END, ["600001"], refetch=True
    )
    assert listed(refetched.appended, "event_date", "change_kind") == [
        ("2024-01-03", "revised"),
        ("2024-01-04", "new"),
    ]
    assert listed(refetched.entries, "log_key", "rows_fetched") == [("600001.SH", 6)]
    assert store.read(BARS).count() == 4
    assert listed(store.landing.rejects(feeds.RAW_BARS), "code", "reject_reason") == [
        ("sh.", "bad_symbol"),
        ("sh.600001", "bad_date"),
    ]


def test_restart_handles_logged_unlogged_and_unprocessed_symbols(store, extracts):
    codes = ["600001", "600002", "600003"]
    write(store.root, SECURITIES, [security(f"{code}.SH") for code in codes])
    write(
        extracts.folder,
        feeds.RAW_BARS,
        make_pull(raw_bar("2024-01-02", code=c) for c in codes),
    )
    interrupted = Loader(store, extracts, make_run(1))
    interrupted.daily_bars(START, END, codes[:1])
    interrupted.store_ranges(
        ledger.DAILY_BARS, interrupted.plan(ledger.DAILY_BARS, START, END, codes[1])
    )

    Loader(store, run=make_run(2)).daily_bars(START, END)
    assert listed(store.read(BARS), "symbol") == [f"{code}.SH" for code in codes]
    assert listed(store.read(LEDGER), "log_key", "run_id", "rows_inserted") == [
        ("600001.SH", "run1", 1),
        ("600002.SH", "run2", 0),
        ("600003.SH", "run2", 1),
    ]


def test_nothing_is_logged_if_append_fails(store, extracts, monkeypatch):
    write(
        extracts.folder,
        feeds.RAW_CALENDAR,
        make_pull(make_raw_calendar("2024-01-01", 3)),
    )
    attempted_tables = []

    def failing_append(table, rows):
        attempted_tables.append(table)
        raise OSError("disk full")

    monkeypatch.setattr(store, "append", failing_append)
    with pytest.raises(OSError):
        Loader(store, extracts, make_run(1)).calendar()
    assert attempted_tables == [CALENDAR]


def test_snapshot_versioning_is_idempotent_without_ledger(
    spark, store, extracts, monkeypatch
):
    fund = make_raw_listing("sh.510300", sec_type="5")
    for n, name in enumerate(["First", "First", "Second", "First"], 1):
        rows = [make_raw_listing(name="overwritten"), make_raw_listing(name=name), fund]
        write(extracts.folder, feeds.RAW_LISTINGS, make_pull(rows, f"2025-01-0{n}"))
    unlogged_loader = Loader(store, extracts, make_run(1))
    monkeypatch.setattr(unlogged_loader, "log", lambda load: load)
    assert listed(
        unlogged_loader.securities().appended, "ingested_at", "sec_name", "board"
    ) == [
        ("2025-01-01 00:00", "First", "main"),
        ("2025-01-03 00:00", "Second", "main"),
        ("2025-01-04 00:00", "First", "main"),
    ]
    for run_day in (2, 3):
        assert (
            Loader(store, extracts, make_run(run_day)).securities().appended.isEmpty()
        )
    assert (
        listed(store.read(LEDGER), *COUNT_COLUMNS)
        == [("ALL", None, None, 2, 0, "ok")] * 4
    )


def test_weekly_samples_of_same_snapshot_are_deduplicated(store, extracts):
    write(store.root, CALENDAR, calendar("2024-01-01", 31, holidays=["2024-01-26"]))
    prior_entry = attempt(
        "2024-01-13", "2024-01-21", "000300.SH", dataset="index_constituents"
    )
    write(store.root, LEDGER, [prior_entry])
    rows = [
        *[
            sample(query_date, "2023-12-25")
            for query_date in ("2024-01-05", "2024-01-12", "2024-01-25")
        ],
        sample("2024-01-31", "2024-01-29"),
        sample("2024-01-19", "2024-01-15", "sh.600002"),
        sample("2024-01-04", "2023-12-25", "sh.600003"),
    ]
    write(extracts.folder, feeds.RAW_INDEX_MEMBERS, make_pull(rows))
    load = Loader(store, extracts, make_run(1)).index_constituents(START, END)
    assert listed(store.read(CONSTITUENTS), "event_date", "symbol") == [
        ("2023-12-25", "600001.SH"),
        ("2024-01-29", "600001.SH"),
    ]
    assert listed(load.entries, *COUNT_COLUMNS) == [
        ("000300.SH", "2024-01-01", "2024-01-12", 2, 0, "ok"),
        ("000300.SH", "2024-01-22", "2024-01-31", 2, 2, "ok"),
    ]


def test_loads_report_missing_upstream_table(store):
    with pytest.raises(MissingTable, match="load securities first"):
        Loader(store).daily_bars()
    with pytest.raises(MissingTable, match="load trading_calendar first"):
        Loader(store).index_constituents()


def test_missing_feed_raises_and_is_not_logged_as_empty(store):
    write(store.root, SECURITIES, [security()])
    with pytest.raises(FileNotFoundError, match="nothing has landed"):
        Loader(store).daily_bars()
    assert not store.has(LEDGER)


def test_repair_on_branch_only_backfills_gaps(store, extracts, tmp_path, capsys):
    write(store.root, SECURITIES, [security()])
    write(store.root, CALENDAR, calendar("2024-01-01", 7))
    write(store.root, LEDGER, [attempt("2024-01-01", "2024-01-07")])
    write(store.root, BARS, [bar("2024-01-03")])
    write(
        extracts.folder,
        feeds.RAW_BARS,
        make_pull(raw_bar(f"2024-01-0{n}", "11") for n in (2, 3)),
    )
    branch = str(tmp_path / "branch")
    command = [
        "--store",
        store.root,
        "--branch",
        branch,
        "repair",
        "--extracts",
        extracts.folder,
    ]
    assert cli.main(command, store.spark) == 0
    assert "1 bars found for 2 gaps" in capsys.readouterr().out
    repaired = listed(store.branch(branch).read(BARS), "event_date", "close_price")
    assert repaired == [("2024-01-02", 11.0), ("2024-01-03", 10.0)]
    assert store.read(BARS).count() == 1


def make_failing_vendor(
    failing_key: str | None, lacking: str | None = None
) -> VendorApi:
    """Build a fake vendor that returns one bar per request and raises a long error for `failing_key`."""
    template = BLANK_BAR | raw_bar("2024-01-02")
    template.pop(lacking, None)

    @contextmanager
    def connect():
        def fetch(feed, key, start, end):
            if key == failing_key:
                raise ConnectionError("busy " * 200)
            return [template | {"code": key}]

        yield fetch

    return VendorApi(connect, sessions=1)


def test_failed_key_is_logged_and_retried_without_blocking_others(store):
    write(store.root, SECURITIES, [security(), security("600002.SH")])
    request = {"jobs": ["daily_bars"], "start": START, "end": END, "report": False}
    first = run_ingest(
        store, make_failing_vendor("600002.SH"), run=make_run(1), **request
    )
    assert not first.failed
    assert first.jobs == [JobResult("daily_bars", "partial", 1, 1, failed_keys=1)]
    assert listed(
        store.read(LEDGER), "log_key", "status", "rows_fetched", "error_text"
    ) == [
        ("600001.SH", "ok", 1, None),
        ("600002.SH", "error", 0, "busy " * 100),
    ]

    # A scheduler retry reuses the run ID and timestamp of the first attempt.
    second = run_ingest(store, make_failing_vendor(None), run=make_run(1), **request)
    assert [(job.status, job.rows_fetched) for job in second.jobs] == [("ok", 1)]
    assert listed(store.read(BARS), "symbol") == ["600001.SH", "600002.SH"]


def test_each_job_requests_only_required_data_from_vendor(store):
    days = make_raw_calendar("2024-01-01", 10)
    listing = make_raw_listing(ipo_date="2024-01-03")

    @contextmanager
    def connect():
        # Fake vendor that echoes the requested dates in its responses.
        def fetch(feed, key, start, end):
            bars = [
                BLANK_BAR | {"code": key, "trade_date": str(date)}
                for date in (start, end)
            ]
            return {
                "raw_calendar": days,
                "raw_listings": [listing],
                "raw_bars": bars,
                "raw_factors": [],
                "raw_index_members": [
                    {"code": "600001", "code_name": "", "update_date": str(end)}
                ],
            }[feed]

        yield fetch

    vendor = VendorApi(connect, indexes=["000300.SH"], sessions=2)
    result = run_ingest(store, vendor, start=START, end=day("2024-01-10"), report=False)
    assert [job.status for job in result.jobs] == ["ok"] * 5
    assert [job.rows_inserted for job in result.jobs] == [10, 1, 2, 0, 2]
    assert listed(store.read(BARS), "event_date") == ["2024-01-03", "2024-01-10"]
    assert listed(store.read(CONSTITUENTS), "event_date") == [
        "2024-01-05",
        "2024-01-10",
    ]


def test_response_with_missing_column_fails_instead_of_loading_nulls(store):
    write(store.root, SECURITIES, [security()])
    Loader(store, make_failing_vendor(None, lacking="close_price")).daily_bars(
        START, END
    )
    assert listed(store.read(LEDGER), "error_text") == [
        "the reply lacks the columns: close_price"
    ]
    assert not store.has(BARS)


def test_failed_listing_snapshot_is_logged(store):
    Loader(store, make_failing_vendor("ALL"), make_run(1)).securities()
    assert listed(store.read(LEDGER), *COUNT_COLUMNS) == [
        ("ALL", None, None, 0, 0, "error")
    ]


def test_full_ingest_builds_new_store_and_continues_after_job_failure(
    spark, store, extracts, capsys
):
    write(
        extracts.folder,
        feeds.RAW_CALENDAR,
        make_pull(make_raw_calendar("2024-01-01", 7)),
    )
    write(extracts.folder, feeds.RAW_LISTINGS, make_pull([make_raw_listing()]))
    bars = [raw_bar("2024-01-02"), raw_bar("2024-01-03", "15")]
    write(extracts.folder, feeds.RAW_BARS, make_pull(bars))
    write(
        extracts.folder,
        feeds.RAW_INDEX_MEMBERS,
        make_pull([sample("2024-01-05", "2024-01-01")]),
    )
    date_args = ["--start", "2024-01-01", "--end", "2024-01-07"]
    command = [
        "--store",
        store.root,
        "ingest",
        "all",
        "--extracts",
        extracts.folder,
        *date_args,
    ]
    assert cli.main(command, spark) == 1

    stdout = capsys.readouterr().out
    assert "calendar: ok; 7 fetched, 7 inserted" in stdout
    assert "daily_bars: ok; 2 fetched, 2 inserted" in stdout
    assert "adjust_factors: failed" in stdout
    assert "index_constituents: ok; 1 fetched, 1 inserted" in stdout
    assert spark.table("index_membership").count() == 1

    (report_dir,) = Path(store.reports_folder).iterdir()

    def read_report_rows(name: str) -> list[dict]:
        contents = [path.read_text() for path in (report_dir / name).glob("*.json")]
        return [json.loads(line) for line in "".join(contents).splitlines()]

    assert [row["missing"] for row in read_report_rows("gap_examples")] == [3]
    (breach,) = read_report_rows("breach_examples")
    assert (breach["event_date"], breach["ret"]) == ("2024-01-03", 0.5)

    query = "SELECT max(close_hfq) AS top FROM daily_bars_adj"
    assert cli.main(["--store", store.root, "sql", query], spark) == 0
    assert "15.0" in capsys.readouterr().out
