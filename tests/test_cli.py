"""Tests for the CLI. See `test_loads` for end-to-end loads run through it."""

import re

from barvault import Store, cli
from barvault.sources.feeds import RAW_BARS, RAW_CALENDAR, RAW_FACTORS
from barvault.tables import BARS, CALENDAR, SECURITIES
from tests.building import (
    bar,
    make_df,
    listed,
    make_pull,
    raw_bar,
    make_raw_calendar,
    security,
    write,
)


def run(store: Store, *args) -> None:
    assert cli.main(["--store", store.root, *map(str, args)], store.spark) == 0


def test_query_on_compacted_store_writes_output(spark, store, tmp_path):
    write(store.root, BARS, [bar("2024-01-02", is_st=True), bar("2024-01-03")] * 2)
    compacted_store = Store(spark, tmp_path / "compacted")
    run(store, "compact", compacted_store.root)
    run(compacted_store, "query", "st_periods", "--output", tmp_path / "periods")
    output_df = spark.read.parquet(str(tmp_path / "periods"))
    assert listed(output_df) == [("600001.SH", "2024-01-02", "2024-01-02", 1)]


def test_follow_ingests_landing_zone_backlog(spark, store):
    store.landing.land(
        RAW_BARS, make_df(spark, RAW_BARS, make_pull([raw_bar("2024-01-02", "12")]))
    )
    run(store, "follow")
    assert listed(store.read(BARS), "close_price") == [12.0]


def test_calendar_ingest_respects_start_date(store, tmp_path):
    write(tmp_path, RAW_CALENDAR, make_pull(make_raw_calendar("2024-01-01", 4)))
    run(
        store,
        "ingest",
        "calendar",
        "--start",
        "2024-01-03",
        "--extracts",
        tmp_path,
        "--no-report",
    )
    assert listed(store.read(CALENDAR), "event_date") == ["2024-01-03", "2024-01-04"]


def test_partial_job_reports_failed_keys_and_duration(store, tmp_path, capsys):
    write(store.root, SECURITIES, [security()])
    write(store.root, BARS, [bar("2024-01-02", ingested_at="2999-01-01")])
    write(tmp_path, RAW_BARS, make_pull([raw_bar("2024-01-02", "11")]))
    write(tmp_path, RAW_FACTORS, [])
    run(store, "ingest", "prices", "--extracts", tmp_path, "--no-report")
    expected_pattern = r"daily_bars: partial; .* 1 keys failed \([\d.]+ s\)\n  600001.SH: .* is not after"
    assert re.search(expected_pattern, capsys.readouterr().out)


def test_model_query_reports_roc_auc(spark, data_root, capsys):
    run(Store(spark, data_root / "sf0.01"), "query", "st_risk_model")
    assert re.search(r"ROC curve for coming_warnings: 0\.\d", capsys.readouterr().err)
