"""Tests for streaming jobs, which are stopped and recreated between inputs to simulate restarts."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from barvault.sources import files
from barvault.sources.deltas import DeltaFolder
from barvault.sources.feeds import RAW_BARS
from barvault.streaming.bars import BarIngest
from barvault.streaming.base import KeyedTable
from barvault.streaming.monitors import CoverageMonitor, FeedHealthMonitor, LimitAlerts
from barvault.streaming.series import AdjustedCloses, StPeriods
from barvault.tables import BARS, CALENDAR, FACTORS, LEDGER, SECURITIES
from tests.building import (
    at,
    attempt,
    bar,
    calendar,
    make_factor,
    make_df,
    listed,
    make_pull,
    raw_bar,
    security,
    write,
)


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "job"


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to each input, run a job until it catches up, and return its result.

    Each call backdates its files by one more year to simulate files restored from a backup.
    """
    ages_in_seconds = iter(range(0, 10**9, 365 * 86400))

    def run_job(job, inputs: dict):
        mtime = time.time() - next(ages_in_seconds)
        for table, rows in inputs.items():
            os.utime(write(tmp_path, table, rows), (mtime, mtime))
        job.start(
            *[f"{tmp_path}/{table.name}.parquet" for table in job.inputs]
        ).awaitTermination()
        return job.result()

    return run_job


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after a batch's writes."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_keyed_table_compaction_removes_superseded_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(DeltaFolder, "MAX_PIECES", 3)
    table = KeyedTable(StPeriods(spark, folder), "table", "k int, v int", ["k"])
    updates = [(0, [(1, 1), (2, 1)]), (1, [(1, 2)]), (2, [(3, 1)]), (2, [(3, 1)])]
    for batch_id, rows in updates:
        table.update(make_df(spark, "k int, v int", rows), batch_id)
    assert listed(table.current()) == [(1, 2), (2, 1), (3, 1)]
    assert (1, 1) not in listed(table.updates(), "k", "v")
    assert sorted(os.listdir(folder / "table")) == ["fold-00000004", "merge-00000005"]


def test_file_with_missing_column_fails_stream_before_any_write(store, tmp_path):
    for n, missing_cols in enumerate([(), ("close_price",), ()]):
        write(
            tmp_path,
            RAW_BARS,
            make_pull([raw_bar("2024-01-02")], first_row_id=n),
            *missing_cols,
        )
    query = BarIngest(store, tmp_path / "job").start(tmp_path / "raw_bars.parquet")
    with pytest.raises(
        StreamingQueryException, match=r": close_price \(absent from .*parquet"
    ):
        query.awaitTermination()
    assert not store.has(BARS)


def test_job_config_is_isolated_from_parent_session(spark, folder):
    job_conf = CoverageMonitor(spark, folder, state_partitions=3).spark.conf
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    assert job_conf.get("spark.sql.shuffle.partitions") == "3"
    assert "RocksDB" in job_conf.get(provider_key)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert "RocksDB" not in spark.conf.get(provider_key)


@pytest.mark.parametrize(
    "make, daily", [(AdjustedCloses, "closes"), (StPeriods, "flags")]
)
def test_single_symbol_batch_reads_and_writes_only_its_partition(
    spark, folder, deliver, monkeypatch, make, daily
):
    def run_batch(bars, factors):
        job = make(spark, folder)
        monkeypatch.setattr(job, "result", lambda: None)
        deliver(job, dict(zip(job.inputs, [bars, factors], strict=False)))

    days = ["2022-06-01", "2023-06-01", "2024-06-03"]
    symbols = [f"60000{n}.SH" for n in range(9)]
    run_batch([bar(day, symbol=symbol) for day in days for symbol in symbols], [])
    existing_dirs = set(folder.glob(f"{daily}/*/part=*"))
    read_paths = []
    read_all = files.read_all
    monkeypatch.setattr(
        files, "read_all", lambda *args: read_paths.extend(args[1]) or read_all(*args)
    )
    run_batch([bar("2024-06-04", is_st=True)], [make_factor("2024-01-02", 2.0)])
    (written_dir,) = set(folder.glob(f"{daily}/*/part=*")) - existing_dirs
    assert len(existing_dirs) > 6
    assert {Path(path).name for path in read_paths if f"/{daily}/" in path} == {
        written_dir.name
    }


def test_stale_pull_does_not_overwrite_newer_unchanged_pull(store, folder, deliver):
    def ingest_pull(fetch_date, close, *extra_rows):
        rows = make_pull([raw_bar("2024-01-02", close), *extra_rows], fetch_date)
        job = BarIngest(store, folder, clock=lambda: at(f"{fetch_date} 09:30"))
        return listed(deliver(job, {RAW_BARS: rows}), "close_price")

    assert ingest_pull("2025-01-01", "1", raw_bar("no date")) == [1.0]
    delete_last_commit(folder)
    assert ingest_pull("2025-01-03", "1") == [1.0]
    assert ingest_pull("2025-01-02", "2") == [1.0]
    assert ingest_pull("2025-01-04", "2") == [2.0]
    assert ingest_pull("2025-01-04", "9", raw_bar("2024-01-02", "1")) == [1.0]
    assert listed(store.read(BARS), "ingested_at", "close_price") == [
        ("2025-01-01 09:30", 1.0),
        ("2025-01-04 09:30", 2.0),
        ("2025-01-04 09:30:00.000001", 1.0),
    ]
    assert listed(store.landing.rejects(RAW_BARS), "reject_reason") == ["bad_date"]


def test_late_or_revised_factor_restates_earlier_closes(spark, folder, deliver):
    def update_closes(bars=(), factors=()):
        result_df = deliver(
            AdjustedCloses(spark, folder), {BARS: bars, FACTORS: factors}
        )
        return [row[1] for row in listed(result_df, "event_date", "close_hfq")]

    old_version = {"ingested_at": "2024-06-01"}
    assert update_closes(bars=[bar("2024-01-02"), bar("2024-01-04")]) == [10.0, 10.0]
    assert update_closes(factors=[make_factor("2024-01-03", 2.0)]) == [10.0, 20.0]
    delete_last_commit(folder)
    stale = [bar("2024-01-02", 7.0, **old_version)], [
        make_factor("2024-01-03", 9.0, **old_version)
    ]
    assert update_closes(*stale) == [10.0, 20.0]
    revised_factor = make_factor("2024-01-03", 3.0, ingested_at="2025-01-01")
    assert update_closes([bar("2024-01-05", 11.0)], [revised_factor]) == [
        10.0,
        30.0,
        33.0,
    ]


def test_corrections_split_merge_and_remove_risk_warning_periods(
    spark, folder, deliver
):
    def update_periods(version: int, st_flags: dict):
        ingested_at = f"2025-01-0{version}"
        rows = [
            bar(f"2024-01-0{n}", is_st=is_st, ingested_at=ingested_at)
            for n, is_st in st_flags.items()
        ]
        return listed(
            deliver(StPeriods(spark, folder), {BARS: rows * 2}), "start_date", "n_days"
        )

    assert update_periods(2, {1: True, 3: True}) == [("2024-01-01", 2)]
    assert update_periods(2, {2: False}) == [("2024-01-01", 1), ("2024-01-03", 1)]
    delete_last_commit(folder)
    assert update_periods(1, {2: True}) == [("2024-01-01", 1), ("2024-01-03", 1)]
    assert update_periods(2, {4: True}) == [("2024-01-01", 1), ("2024-01-03", 2)]
    assert update_periods(3, {2: True}) == [("2024-01-01", 4)]
    assert update_periods(4, dict.fromkeys([1, 2, 3, 4], False)) == []


def test_resumed_job_keeps_original_bucket_count(spark, folder, deliver):
    symbols = [f"60000{n}.SH" for n in range(8)]
    bars = [bar("2024-01-02", symbol=symbol) for symbol in symbols]
    deliver(AdjustedCloses(spark, folder, buckets=1000), {BARS: bars, FACTORS: []})
    assert len(list(folder.glob("closes/*/part=*"))) == len(symbols)

    split_factor = make_factor("2024-01-01", 2.0, symbols[3])
    closes_df = deliver(AdjustedCloses(spark, folder), {FACTORS: [split_factor]})
    assert listed(closes_df, "symbol", "close_hfq") == [
        (symbol, 20.0 if symbol == symbols[3] else 10.0) for symbol in symbols
    ]
    with pytest.raises(ValueError, match="1000 buckets, not 8"):
        AdjustedCloses(spark, folder, buckets=8)


def test_coverage_monitor_deduplicates_ledger_rows(spark, folder, deliver):
    def update_coverage(*rows):
        result_df = deliver(CoverageMonitor(spark, folder), {LEDGER: rows})
        return listed(
            result_df, "covered_end", "ok_ranges", "failed_ranges", "is_failing"
        )

    failure = attempt(
        "2024-01-01", "2024-02-29", status="error", ingested_at="2024-12-02"
    )
    assert update_coverage(failure, failure) == [(None, 0, 1, True)]
    delete_last_commit(folder)
    assert update_coverage(attempt("2024-01-01", "2024-01-31")) == [
        ("2024-01-31", 1, 1, True)
    ]
    retry = attempt("2024-02-01", "2024-02-29", ingested_at="2024-12-03")
    assert update_coverage(failure, retry) == [("2024-02-29", 2, 1, False)]


def test_feed_health_updates_old_hourly_window_with_late_data(spark, folder, deliver):
    initial_rows = make_pull(
        [raw_bar("2025-03-02", ""), raw_bar("x", code="x")], "2025-03-09 02:59:59"
    )
    initial_rows += make_pull([raw_bar("x")], "2026-01-01")
    deliver(FeedHealthMonitor(spark, folder), {RAW_BARS: initial_rows})
    late_rows = make_pull([raw_bar("2025-03-01")], "2025-03-09 02:00")
    assert listed(deliver(FeedHealthMonitor(spark, folder), {RAW_BARS: late_rows})) == [
        ("2025-03-09 02:00", 3, 1, 0, 1, 1, "2025-03-02"),
        ("2026-01-01 00:00", 1, 0, 1, 0, 0, None),
    ]


def test_alerts_are_appended_once_and_never_retracted(spark, folder, deliver):
    securities_df = make_df(spark, SECURITIES, [security()])
    calendar_df = make_df(spark, CALENDAR, calendar("2024-01-01", 7))

    def run_alerts(rows):
        result_df = deliver(
            LimitAlerts(spark, folder, securities_df, calendar_df), {RAW_BARS: rows}
        )
        return listed(result_df, "row_id", "direction")

    non_trading_bars = [
        raw_bar("2024-01-06", "20"),
        raw_bar("2024-01-03", "20", tradestatus="0"),
    ]
    assert run_alerts(
        make_pull([raw_bar("2024-01-02", "11.01"), *non_trading_bars])
    ) == [(1, "up")]
    delete_last_commit(folder)
    next_pull = make_pull(
        [raw_bar("2024-01-02", "11"), raw_bar("2024-01-03", "8.99")], first_row_id=10
    )
    assert run_alerts(next_pull) == [(1, "up"), (11, "down")]
