"""Tests for the store, the landing zone, and table maintenance jobs."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barvault import Store, append_changes, scratch
from barvault.ingest import maintenance
from barvault.sources import files
from barvault.sources.current import CurrentBars
from barvault.sources.deltas import DeltaFolder
from barvault.sources.feeds import RAW_BARS
from barvault.sources.store import MissingTable
from barvault.tables import BARS, LEDGER, MissingColumns, VersionedTable
from tests.building import (
    at,
    attempt,
    bar,
    day,
    make_df,
    listed,
    make_pull,
    raw_bar,
    to_arrow,
    write,
)

RATES = VersionedTable(
    name="rates",
    columns={
        "event_date": "date",
        "rate": "double",
        "publish_date": "date",
        "ingested_at": "timestamp_ntz",
    },
    key=("event_date",),
)


def folders(path) -> list[str]:
    return sorted(entry.name for entry in Path(path).iterdir() if entry.is_dir())


def load_rates(store, run_day: int, *rows: tuple) -> list:
    """Append `(event_date, rate)` rows, given as strings, and return the rates that were stored."""
    schema = "n int, event_date string, rate string, publish_date date"
    batch_df = make_df(
        store.spark, schema, [(n, *row, None) for n, row in enumerate(rows)]
    )
    return listed(
        append_changes(store, RATES, batch_df, at(f"2025-01-0{run_day}"), ["n"]), "rate"
    )


def test_appends_only_changed_rows_including_reverts(store):
    assert load_rates(store, 1, ("2024-01-02", "0.0"), ("2024-01-03", None)) == [
        None,
        0.0,
    ]
    assert load_rates(store, 2, ("2024-01-03", None), ("2024-01-02", "-0.000")) == []
    assert load_rates(store, 3, ("2024-01-02", "2")) == [2.0]
    assert load_rates(store, 4, ("2024-01-02", "0")) == [0.0]
    assert store.read(RATES).count() == 4
    assert listed(store.latest(RATES, at("2025-01-03")), "rate") == [None, 2.0]
    assert listed(store.latest(RATES), "rate") == [None, 0.0]


def test_append_keeps_last_row_per_key_and_drops_null_keys(store, caplog):
    assert load_rates(
        store, 1, ("2024-01-02", "5"), ("2024-01-02", "1"), (None, "9")
    ) == [1.0]
    assert (
        "1 rows have a null key" in caplog.text and "1 rows repeat a key" in caplog.text
    )


def test_unordered_append_deduplicates_identical_rows_and_rejects_conflicts(
    spark, store
):
    def append(*rates):
        batch_df = make_df(
            spark, RATES, [{"event_date": "2024-01-02", "rate": rate} for rate in rates]
        )
        return listed(append_changes(store, RATES, batch_df, at("2025-01-01")), "rate")

    with pytest.raises(ValueError, match="give an order"):
        append(2.0, 1.0)
    assert not store.has(RATES) and append(2.0, 2.0) == [2.0]


def test_append_rejects_backdated_changes(store):
    load_rates(store, 2, ("2024-01-02", "1"))
    with pytest.raises(Exception, match="is not after the version of rates"):
        load_rates(store, 2, ("2024-01-02", "2"), ("2024-01-03", "3"))
    assert listed(store.read(RATES), "rate") == [1.0]


def test_append_rejects_batch_with_missing_columns(spark, store):
    batch_df = make_df(spark, "event_date date, rate double", [])
    with pytest.raises(MissingColumns, match="publish_date"):
        append_changes(store, RATES, batch_df, at("2025-01-01"))


def test_reading_missing_table_raises_unless_missing_ok(store):
    with pytest.raises(MissingTable, match="daily_bars"):
        store.read(BARS)
    empty_df = store.read(BARS, missing_ok=True)
    assert empty_df.dtypes == list(BARS.columns.items()) and empty_df.isEmpty()


def test_branch_reads_base_store_without_modifying_it(spark, store):
    write(store.root, BARS, [bar("2023-06-01")])
    branch = store.branch()
    branch.append(BARS, make_df(spark, BARS, [bar("2024-06-03")]))
    assert listed(branch.read(BARS), "event_date") == ["2023-06-01", "2024-06-03"]
    assert listed(store.read(BARS), "event_date") == ["2023-06-01"]


def test_append_does_not_commit_files_from_aborted_write(spark, store):
    stale_task_dir = Path(
        store.path(LEDGER), "_temporary", "0", "task_202501010000_0001_m_000000"
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(
        to_arrow(LEDGER.columns, [attempt(None, None, "lost")]),
        stale_task_dir / "a.parquet",
    )
    store.append(LEDGER, make_df(spark, LEDGER, [attempt(None, None, "kept")]))
    assert listed(store.read(LEDGER), "log_key") == ["kept"]


def test_bars_are_partitioned_by_year_unless_table_is_unpartitioned(
    spark, store, tmp_path
):
    bars_df = make_df(
        spark, BARS, [bar("2023-06-01"), bar("2024-01-02"), bar("2024-06-03")]
    )
    store.append(BARS, bars_df)
    assert folders(store.path(BARS)) == ["event_year=2023", "event_year=2024"]
    assert listed(store.read(BARS, since=day("2024-06-03")), "event_date") == [
        "2024-06-03"
    ]
    assert store.read(BARS, since=day("0001-01-01")).count() == 3

    unpartitioned = Store(spark, tmp_path / "flat")
    write(unpartitioned.root, BARS, [bar("2022-06-01")])
    unpartitioned.append(BARS, bars_df)
    assert (
        folders(unpartitioned.path(BARS)) == []
        and unpartitioned.read(BARS).count() == 4
    )


@pytest.mark.parametrize(
    ("limits", "years"),
    [
        ({"years": [2021, 2024, 2030]}, [2021, 2024]),
        ({"since": day("2023-01-01")}, [2023, 2024]),
        ({"until": day("2023-12-31"), "years": [2023, 2024]}, [2023]),
        ({"years": [2022]}, []),
    ],
)
def test_read_prunes_year_partitions(spark, store, limits, years):
    store.append(
        BARS,
        make_df(spark, BARS, [bar(f"{year}-06-01") for year in (2021, 2023, 2024)]),
    )
    bars_df = store.branch().read(BARS, **limits)
    assert bars_df.dtypes == list(BARS.columns.items())
    assert listed(bars_df, "event_date") == [f"{year}-06-01" for year in years]
    assert files.count_input_files(bars_df) == len(years)


def test_append_to_unpartitioned_table_does_not_fetch_file_names(
    spark, store, monkeypatch
):
    write(store.root, BARS, [bar("2024-01-02")])
    monkeypatch.delattr(files, "matching")
    store.append(BARS, make_df(spark, BARS, [bar("2024-01-03")]))
    assert folders(store.path(BARS)) == [] and store.read(BARS).count() == 2


def test_append_evaluates_batch_once_and_reads_only_affected_partitions(spark, store):
    store.append(BARS, make_df(spark, BARS, [bar("2023-06-01"), bar("2024-12-31")]))
    (other_year_file,) = Path(store.path(BARS)).glob("event_year=2023/*.parquet")
    # Corrupt the file so that the test fails if it is opened.
    other_year_file.write_bytes(bytes(other_year_file.stat().st_size))
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    batch_df = make_df(spark, BARS, [bar("2024-12-31", 11.0), bar("2022-01-04")])
    changes_df = append_changes(
        store, BARS, batch_df.mapInArrow(count_rows, BARS.schema), at("2030-01-01")
    )
    change_kinds = listed(
        changes_df.withColumn("year", F.year("event_date")), "year", "change_kind"
    )
    assert (change_kinds, n_computed.value) == ([(2022, "new"), (2024, "revised")], 2)


def test_landing_is_idempotent_and_preserves_raw_values_and_earlier_pulls(spark, store):
    # The padded, blank and null values are synthetic.
    first = make_pull(
        [raw_bar(" 2024-01-02", "", None), raw_bar("x", None)], "2025-01-01 23:59"
    )
    second = make_pull([raw_bar("2024-01-03")], "2025-01-02 00:00")
    for pull in (first[:1], first, first + second):
        store.landing.land(RAW_BARS, make_df(spark, RAW_BARS, pull))
    landed_df = store.landing.read(RAW_BARS).drop("fetch_date")
    assert listed(landed_df) == listed(make_df(spark, RAW_BARS, first + second))
    expected_partitions = ["fetch_date=2025-01-01", "fetch_date=2025-01-02"]
    assert (
        folders(f"{store.root}/landing/source=vendor/feed=raw_bars")
        == expected_partitions
    )
    assert store.landing.read(RAW_BARS, until=at("2025-01-01 23:59")).count() == 2
    assert store.landing.read(RAW_BARS, since=day("2025-01-02")).count() == 1


def test_empty_or_malformed_pull_writes_nothing(spark, store):
    pull_df = make_df(spark, RAW_BARS, make_pull([raw_bar("2024-01-02")]))
    store.landing.land(RAW_BARS, pull_df.limit(0))
    with pytest.raises(MissingColumns, match="turn"):
        store.landing.land(RAW_BARS, pull_df.drop("turn"))
    with pytest.raises(TypeError, match="volume string"):
        store.landing.land(RAW_BARS, pull_df.withColumn("volume", pull_df.row_id))
    assert not Path(store.root).exists()


def test_landing_read_rejects_files_with_missing_columns(spark, store):
    pull_df = make_df(spark, RAW_BARS, make_pull([raw_bar("2024-01-02")]))
    pull_df.drop("preclose").write.parquet(
        f"{store.landing.path(RAW_BARS)}/fetch_date=2025-01-01"
    )
    with pytest.raises(MissingColumns, match="preclose"):
        store.landing.read(RAW_BARS)


def test_rebuild_replays_pulls_in_fetch_order(spark, store):
    closes = {
        "2025-01-04": "1.0",
        "2025-01-03": "2",
        "2025-01-02": "1.00",
        "2025-01-01": "1",
    }
    pulls = []
    for fetched_at, close in closes.items():
        rows = [raw_bar("2024-01-02", "9"), raw_bar("2024-01-02", close), raw_bar("")]
        pulls += make_pull(rows, fetched_at)
    store.landing.land(RAW_BARS, make_df(spark, RAW_BARS, pulls))
    maintenance.rebuild(store.landing, RAW_BARS, store)
    assert listed(store.read(BARS), "ingested_at", "close_price") == [
        ("2025-01-01 00:00", 1.0),
        ("2025-01-03 00:00", 2.0),
        ("2025-01-04 00:00", 1.0),
    ]
    assert listed(store.landing.rejects(RAW_BARS), "reject_reason") == ["bad_date"] * 4
    with pytest.raises(FileExistsError):
        maintenance.rebuild(store.landing, RAW_BARS, store)


def test_compaction_removes_duplicates_and_preserves_versions_and_source(
    spark, store, tmp_path
):
    rows = [
        bar("2023-06-01"),
        bar("2023-06-01", ingested_at="2025-01-01"),
        bar("2024-06-03", None),
    ]
    for row in rows * 2:
        write(store.root, BARS, [row])
        write(store.root, LEDGER, [attempt("2023-01-01", "2024-12-31")])
    target = Store(spark, tmp_path / "compacted")
    maintenance.compact_store(store, target)
    assert listed(target.read(BARS)) == listed(make_df(spark, BARS, rows))
    assert len(target.read(BARS).inputFiles()) == 2
    assert target.read(LEDGER).count() == 1
    assert store.read(BARS).count() == 6


def test_merge_is_order_independent_and_writes_only_batch_keys(spark, tmp_path):
    old_df = make_df(spark, BARS, [bar("2023-06-01"), bar("2024-06-03")])
    revisions = [
        bar("2024-06-03", None, ingested_at="2025-01-02"),
        bar("2024-06-03", 5.0, ingested_at="2025-01-01"),
    ]
    new_df = make_df(spark, BARS, revisions)
    forward = CurrentBars(spark, tmp_path / "a")
    backward = CurrentBars(spark, tmp_path / "b")
    for current, batches in (
        (forward, [old_df, new_df, new_df]),
        (backward, [new_df, old_df]),
    ):
        for batch_df in batches:
            current.merge(batch_df)
        assert listed(
            current.read(), "event_date", "close_price", "first_ingested_at"
        ) == [
            ("2023-06-01", 10.0, "2024-12-01 00:00"),
            ("2024-06-03", None, "2024-12-01 00:00"),
        ]
    assert folders(tmp_path / "a" / "merge-00000002") == ["part=2024"]


def test_merge_compacts_fragmented_partition_and_deletes_only_current_run_deltas(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(DeltaFolder, "MAX_PIECES", 3)
    CurrentBars(spark, tmp_path).merge(make_df(spark, BARS, [bar("2024-06-03")]))
    current = CurrentBars(spark, tmp_path)
    for dates in (["2023-06-01", "2024-06-04"], ["2024-06-04"], ["2024-06-05"]):
        current.merge(make_df(spark, BARS, map(bar, dates)))
    assert current.read().count() == current.deltas.read().count() == 4
    assert sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/part=*")
    ) == [
        "fold-00000004/part=2024",
        "merge-00000001/part=2024",
        "merge-00000002/part=2023",
        "merge-00000005/part=2024",
    ]
    assert current.deltas.superseded() == [f"file:{tmp_path}/merge-00000001/part=2024"]


def test_read_ignores_uncommitted_merge(spark, tmp_path):
    current = CurrentBars(spark, tmp_path)
    current.merge(make_df(spark, BARS, [bar("2024-06-03")]))
    (tmp_path / "merge-00000002" / "part=2024").mkdir(parents=True)
    assert current.read().count() == 1
    current.merge(make_df(spark, BARS, [bar("2024-06-04")]))
    assert current.read().count() == 2


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    sc = spark.sparkContext
    df = scratch.materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in path for path in df.inputFiles())


def test_scratch_table_is_deleted_on_context_exit(spark):
    with scratch.materialized(spark.range(3)) as df:
        table_dir = Path(urlparse(df.inputFiles()[0]).path).parent
        assert df.count() == 3
    assert table_dir.parent.exists() and not table_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=sc), "table"
        )
