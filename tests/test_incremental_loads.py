"""Tests that incremental loads skip unneeded files without data loss and reject input that would corrupt the store."""

from pathlib import Path

import pytest

from barvault import Extracts, Loader, Run, Store
from barvault.ingest import maintenance
from barvault.plans.feeds import conform_batch
from barvault.sources.feeds import FEEDS, RAW_BARS, RAW_LISTINGS
from barvault.sources.layout import build_sentinel_schema, require_columns_in_every_file
from barvault.sources.pull_index import PullIndex
from barvault.tables import BARS, CALENDAR, LEDGER, SECURITIES, MissingColumns
from tests.building import (
    at,
    attempt,
    bar,
    calendar,
    day,
    make_df,
    listed,
    make_pull,
    raw_bar,
    make_raw_listing,
    security,
    write,
    write_file,
)

RUN = Run(at("2025-02-01"), "run")
LOADS = ["calendar", "securities", "daily_bars", "adjust_factors", "index_constituents"]


def land(store: Store, feed, rows, *missing_columns: str) -> Path:
    """Write a file directly to the landing zone, simulating an external tool."""
    return write_file(
        f"{store.landing.path(feed)}/fetch_date=2025-01-01",
        feed,
        rows,
        *missing_columns,
    )


def corrupt_files(paths) -> None:
    """Deliberately corrupt files, so that the test fails if anything opens them."""
    assert [path.write_bytes(bytes(path.stat().st_size)) for path in paths]


@pytest.mark.parametrize("feed, load", list(zip(FEEDS, LOADS, strict=True)), ids=LOADS)
@pytest.mark.parametrize("is_landed", [False, True])
def test_load_rejects_middle_file_with_missing_column(
    spark, store, tmp_path, feed, load, is_landed
):
    write(store.root, SECURITIES, [security()])
    write(store.root, CALENDAR, calendar("2024-01-01", 7))
    column = list(feed.columns)[-3]
    rows = make_pull([{}])
    write_input = (
        (lambda *args: land(store, *args))
        if is_landed
        else (lambda *args: write(tmp_path, *args))
    )
    _, invalid_file, _ = [
        write_input(feed, rows, *missing_columns)
        for missing_columns in ([], [column], [])
    ]
    paths_before = set(Path(store.root).rglob("*"))
    with pytest.raises(
        MissingColumns, match=rf": {column} \(absent from .*{invalid_file.name}\)"
    ):
        getattr(
            Loader(store, None if is_landed else Extracts(spark, tmp_path), RUN), load
        )()
    assert set(Path(store.root).rglob("*")) == paths_before


def test_conform_batch_and_rebuild_validate_columns_in_every_file(
    spark, store, tmp_path
):
    for missing_columns in ([], ["close_price"], []):
        write(tmp_path, RAW_BARS, make_pull([raw_bar("2024-01-02")]), *missing_columns)
        land(store, RAW_BARS, make_pull([raw_bar("2024-01-02")]), *missing_columns)
    with pytest.raises(MissingColumns, match="close_price"):
        conform_batch(spark, str(tmp_path))
    with pytest.raises(MissingColumns, match="close_price"):
        maintenance.rebuild(store.landing, RAW_BARS, store)
    assert not store.has(BARS)


def test_distinguishes_missing_from_null_columns_for_all_types(spark, tmp_path):
    missing_columns = [
        "symbol",
        "event_date",
        "close_price",
        "volume",
        "is_st",
        "ingested_at",
    ]
    sparse_rows = [{"is_trading": True, "is_st": False}]
    reader = spark.read.schema(build_sentinel_schema(BARS))
    require_columns_in_every_file(
        reader.parquet(str(write(tmp_path, BARS, sparse_rows))), BARS
    )
    with pytest.raises(MissingColumns, match=", ".join(missing_columns)):
        require_columns_in_every_file(
            reader.parquet(str(write(tmp_path, BARS, sparse_rows, *missing_columns))),
            BARS,
        )


def test_sentinel_metadata_does_not_leak_into_output_schema(spark, tmp_path):
    write(tmp_path, RAW_BARS, make_pull([raw_bar("2024-01-02")]))
    assert not any(
        field.metadata for field in Extracts(spark, tmp_path).read(RAW_BARS).schema
    )


def test_old_pull_is_read_only_when_it_overlaps_a_new_range(spark, tmp_path):
    store = Store(spark, tmp_path / "a store")

    def load_range(start: str, end: str) -> list[str]:
        appended_df = Loader(store, run=RUN).daily_bars(day(start), day(end)).appended
        return listed(appended_df, "event_date")

    write(store.root, SECURITIES, [security()])
    recent_file = land(
        store, RAW_BARS, make_pull([raw_bar("2024-01-02"), raw_bar("no date")])
    )
    older_file = land(
        store, RAW_BARS, make_pull([raw_bar("2019-05-06")], first_row_id=9)
    )
    assert load_range("2024-01-01", "2024-01-31") == ["2024-01-02"]
    corrupt_files([recent_file])
    assert load_range("2019-01-01", "2024-02-01") == ["2019-05-06"]
    corrupt_files([older_file])
    assert load_range("2019-01-01", "2024-02-02") == []
    land(store, RAW_BARS, make_pull([raw_bar("2024-02-05")], "2020-01-01"))
    assert load_range("2019-01-01", "2024-02-05") == ["2024-02-05"]
    assert listed(store.landing.rejects(RAW_BARS), "reject_reason") == ["bad_date"]


def test_handles_special_characters_in_file_names(spark, store, tmp_path):
    names = ["a pull", "100%", "it's [1]", "行情", "a%20b+c#"]
    for n, name in enumerate(names):
        rows = make_pull([raw_bar("2024-01-02")], first_row_id=n)
        extract_file = write(tmp_path, RAW_BARS, make_pull(rows, "2025-01-02", n))
        for path in (extract_file, land(store, RAW_BARS, rows)):
            path.rename(path.with_stem(name))
    Extracts(spark, tmp_path).land(RAW_BARS, store.landing)
    index = PullIndex(store.landing, RAW_BARS)
    index.catch_up()
    result = index.answer(make_df(spark, LEDGER, [attempt("2024-01-01", "2024-01-02")]))
    assert (result.rows.count(), result.years) == (2 * len(names), [2024])


def test_skips_already_landed_extract(spark, store, tmp_path):
    write(tmp_path, RAW_BARS, make_pull([raw_bar("2024-01-02")]))
    Extracts(spark, tmp_path).land(RAW_BARS, store.landing)
    corrupt_files(Path(store.landing.path(RAW_BARS)).rglob("*.parquet"))
    paths_before = set(Path(store.root).rglob("*"))
    Extracts(spark, tmp_path).land(RAW_BARS, store.landing)
    assert set(Path(store.root).rglob("*")) == paths_before


def test_single_symbol_backfill_prunes_unrelated_year_partitions(spark, store):
    write(store.root, SECURITIES, [security(), security("600002.SH")])
    write(store.root, LEDGER, [attempt("2015-01-01", "2024-01-02")])
    store.append(
        BARS, make_df(spark, BARS, map(bar, ["2015-06-01", "2020-06-01", "2024-01-02"]))
    )
    corrupt_files(Path(store.path(BARS), "event_year=2020").glob("*.parquet"))
    backfill_rows = [
        raw_bar(date, code="600002") for date in ("2015-06-01", "2024-01-03")
    ]
    land(store, RAW_BARS, make_pull([raw_bar("2024-01-03"), *backfill_rows]))
    assert (
        Loader(store, run=RUN).daily_bars(end=day("2024-01-03")).appended.count() == 3
    )


def test_out_of_order_revision_fails_only_the_affected_key(store):
    write(store.root, SECURITIES, [security(), security("600002.SH")])
    write(store.root, BARS, [bar("2024-01-02", ingested_at="2025-02-01")])
    rows = [raw_bar("2024-01-02", "11"), raw_bar("2024-01-03")]
    land(store, RAW_BARS, make_pull([*rows, raw_bar("2024-01-03", code="600002")]))
    assert listed(Loader(store, run=RUN).daily_bars().appended, "symbol") == [
        "600002.SH"
    ]
    expected_error = "2025-02-01 00:00:00 is not after the version of daily_bars that it would revise"
    assert listed(
        store.read(LEDGER), "log_key", "status", "rows_inserted", "error_text"
    ) == [
        ("600001.SH", "error", 0, expected_error),
        ("600002.SH", "ok", 1, None),
    ]


def test_listing_snapshot_never_rewrites_history(store, caplog):
    snapshots = {
        "600001": ("2025-01-02", "B"),
        "600002": ("2025-01-02", "A"),
        "600003": ("2025-01-02", "C"),
        "600004": ("2025-01-05", "C"),
        "600005": ("2025-01-06", "A"),
    }
    for n, (code, (fetched_at, name)) in enumerate(snapshots.items()):
        stock = security(f"{code}.SH", event_date="2010-01-04")
        renamed_stock = stock | {"sec_name": "B", "ingested_at": "2025-01-05"}
        write(store.root, SECURITIES, [stock | {"sec_name": "A"}, renamed_stock])
        land(
            store,
            RAW_LISTINGS,
            make_pull([make_raw_listing(code, name)], fetched_at, n),
        )
    latest_snapshot = [make_raw_listing("600004", "C"), make_raw_listing("920001")]
    land(store, RAW_LISTINGS, make_pull(latest_snapshot, "2025-01-07"))
    assert listed(
        Loader(store, run=RUN).securities().appended, "symbol", "ingested_at"
    ) == [
        ("600004.SH", "2025-01-07 00:00"),
        ("600005.SH", "2025-01-06 00:00"),
        ("920001.BJ", "2025-01-07 00:00"),
    ]
    errors_df = store.read(LEDGER).filter("status = 'error'")
    assert listed(errors_df, "log_key") == ["600003.SH", "600004.SH"]
    assert "3 listing snapshots have no Beijing stocks" in caplog.text
