"""Loads find and read their files by joins, so nothing that they handle grows with the files."""

import shutil
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barvault import Extracts, Loader, Run
from barvault.ingest import delivery
from barvault.operators.bloom import BloomFilter
from barvault.sources import feeds, file_sets, files, landing, pull_index
from barvault.sources.feeds import RAW_BARS
from barvault.sources.file_sets import FileSet, list_files, iter_path_batches
from barvault.sources.pull_index import PullIndex
from barvault.tables import CALENDAR, LEDGER, SECURITIES, MissingColumns
from tests.building import (
    at,
    attempt,
    calendar,
    day,
    make_df,
    listed,
    make_pull,
    raw_bar,
    make_raw_calendar,
    make_raw_listing,
    security,
    write,
    write_file,
)
from tests.test_incremental_loads import land, corrupt_files

FIRST, SECOND = "2024-01-05", "2024-01-12"
FILE_PATH_COLUMN = "_metadata.file_path"


def raw_factor(text: str) -> dict:
    return {"code": "sh.600001", "divid_operate_date": text, "back_adjust_factor": "2"}


def raw_member(text: str) -> dict:
    return {
        "index_code": "000300.SH",
        "query_date": text,
        "update_date": text,
        "code": "600001",
    }


# Each load's feed, a row of it for a day, and how many files with such a row it finds at first.
LOADS = {
    "calendar": (feeds.RAW_CALENDAR, lambda text: make_raw_calendar(text, 1)[0], 2000),
    "securities": (
        feeds.RAW_LISTINGS,
        lambda text: make_raw_listing("600002", ipo_date=text),
        2000,
    ),
    "daily_bars": (RAW_BARS, raw_bar, 40),
    "adjust_factors": (feeds.RAW_FACTORS, raw_factor, 40),
    "index_constituents": (feeds.RAW_INDEX_MEMBERS, raw_member, 40),
}


@contextmanager
def fetched_by_python(spark, monkeypatch):
    """A list that gets, as text, all that Spark hands to Python within the block."""
    seen, table = [], type(spark.range(0))

    def watched(fetch):
        def fetch_and_note(*args):
            result = fetch(*args)
            result = list(result) if fetch.__name__ == "toLocalIterator" else result
            seen.append(
                repr(result.to_pylist() if fetch.__name__ == "toArrow" else result)
            )
            return result

        return fetch_and_note

    with monkeypatch.context() as patch:
        for name in ("collect", "toArrow", "toPandas", "toLocalIterator", "inputFiles"):
            patch.setattr(table, name, watched(getattr(table, name)))
        yield seen


@pytest.mark.parametrize("name", LOADS)
def test_a_late_old_pull_is_loaded_and_no_file_name_is_collected(
    spark, store, monkeypatch, name
):
    feed, row_for, n_files = LOADS[name]

    def load(end: str, run_day: str) -> list[str]:
        with Loader(store, run=Run(at(run_day), run_day)) as loader:
            arguments = {} if name == "securities" else {"end": day(end)}
            return listed(getattr(loader, name)(**arguments).appended, "event_date")

    write(store.root, SECURITIES, [security()])
    if name != "calendar":
        write(store.root, CALENDAR, calendar("2024-01-01", 14))
    original = land(store, feed, make_pull([row_for(FIRST)]))
    copies = [
        Path(shutil.copy(original, original.with_stem(f"{n}")))
        for n in range(1, n_files)
    ]
    with fetched_by_python(spark, monkeypatch) as seen:
        assert load(FIRST, "2025-02-01") == [FIRST]
        old_folder = f"{store.landing.path(feed)}/fetch_date=2020-01-01"
        if name == "securities":
            write_file(old_folder, feed, make_pull([row_for(SECOND)], "2025-01-02"))
        else:
            corrupt_files([original, *copies])
            write_file(old_folder, feed, make_pull([row_for(SECOND)], "2020-01-01"))
        assert load(SECOND, "2025-02-02") == [SECOND]
    assert seen and not any(".parquet" in each for each in seen)
    assert listed(store.read(LEDGER), "rows_fetched", "rows_inserted") == [
        (1, 1),
        (n_files, 1),
    ]


def test_a_load_with_no_new_file_opens_and_collects_none(
    spark, store, tmp_path, monkeypatch
):
    def load(end: str) -> int:
        loader = Loader(store, Extracts(spark, tmp_path), Run(at("2025-02-01"), "run"))
        return loader.daily_bars(end=day(end)).appended.count()

    write(store.root, SECURITIES, [security()])
    write(tmp_path, RAW_BARS, make_pull([raw_bar(FIRST)]))
    land(store, RAW_BARS, [])
    assert load(FIRST) == 1
    corrupt_files(Path(store.landing.path(RAW_BARS)).rglob("*.parquet"))
    before = set(Path(store.landing.root).rglob("*"))
    with fetched_by_python(spark, monkeypatch) as seen:
        assert load(SECOND) == 0
    assert not any(".parquet" in each for each in seen)
    assert set(Path(store.landing.root).rglob("*")) == before


def test_a_covered_request_does_not_turn_to_its_source(spark, store, tmp_path):
    write(store.root, SECURITIES, [security()])
    write(store.root, LEDGER, [attempt("2015-01-01", SECOND)])
    before = set(Path(store.root).rglob("*"))
    load = Loader(store, Extracts(spark, tmp_path / "absent")).daily_bars(
        end=day(FIRST)
    )
    assert load.work.isEmpty() and load.appended.isEmpty()
    assert set(Path(store.root).rglob("*")) == before


def test_the_plan_has_the_same_size_for_any_number_of_files(spark, tmp_path):
    scan = spark.read.parquet(str(write(tmp_path, RAW_BARS, [])))

    def plan_size(n_files: int) -> int:
        names = spark.range(n_files).selectExpr("concat('pull-', id) AS file")
        rows = FileSet(names, F.col(FILE_PATH_COLUMN)).rows_of(scan)
        return len(rows._jdf.queryExecution().optimizedPlan().toString())

    assert plan_size(100_000) == pytest.approx(plan_size(1), abs=100)


def test_files_that_slip_through_the_filter_change_nothing(spark, store, monkeypatch):
    monkeypatch.setattr(file_sets, "FILTER_BYTES", 4)
    monkeypatch.setattr(file_sets, "MAX_BROADCAST_FILES", 1)
    index = PullIndex(store.landing, RAW_BARS)
    for text in (FIRST, SECOND):
        for number in range(60):
            land(store, RAW_BARS, make_pull([raw_bar(text)], text, number))
        index.catch_up()
    land(store, RAW_BARS, make_pull([raw_bar(SECOND)]), "close_price")
    assert index.keys().count() == 120
    rows = index.answer(make_df(spark, LEDGER, [attempt(SECOND, SECOND)])).rows
    assert listed(rows, "trade_date") == [SECOND] * 60


@pytest.mark.parametrize(
    ("folders", "max_folders", "n_listed"),
    [
        (["fetch_date=2024-01-12", "by hand [100%]/again"], 2, 2),
        (["{this,that}", "copy (2)+^$|"], 2, 2),
        (["fetch_date=2024-01-12", "fetch_date=2024-01-13"], 1, 3),
        (["fetch_date=2024-01-12", "."], 2, 3),
    ],
)
def test_reading_lists_just_the_folders_of_its_files_if_they_are_few(
    spark, store, monkeypatch, folders, max_folders, n_listed
):
    monkeypatch.setattr(file_sets, "MAX_FOLDERS", max_folders)
    root = store.landing.path(RAW_BARS)
    index = PullIndex(store.landing, RAW_BARS)
    write_file(f"{root}/fetch_date={FIRST}", RAW_BARS, make_pull([raw_bar(FIRST)]))
    for folder in folders:
        write_file(f"{root}/{folder}", RAW_BARS, make_pull([raw_bar(SECOND)]))
    index.catch_up()
    rows = index.answer(make_df(spark, LEDGER, [attempt(SECOND, SECOND)])).rows
    assert listed(rows, "trade_date") == [SECOND] * 2
    assert sum("/feed=raw_bars/" in path for path in rows.inputFiles()) == n_listed
    is_filtered = "xxhash64" in rows._jdf.queryExecution().optimizedPlan().toString()
    assert is_filtered == (n_listed > len(folders))


@pytest.mark.parametrize("max_folders", [1, 2])
def test_landing_a_late_pull_opens_only_its_own_days(
    spark, store, monkeypatch, max_folders
):
    monkeypatch.setattr(landing, "MAX_FOLDERS", max_folders)
    root = Path(store.landing.path(RAW_BARS))
    known = make_pull([raw_bar(FIRST)], FIRST)
    late = make_pull([raw_bar(SECOND)], SECOND)
    write_file(root / f"fetch_date={FIRST}", RAW_BARS, known)
    for other_day in ("2024-01-08", "2024-06-01"):
        corrupt_files([write_file(root / f"fetch_date={other_day}", RAW_BARS, [])])
    store.landing.land(RAW_BARS, make_df(spark, RAW_BARS, [*known, *late]))
    landed = spark.read.parquet(
        *[f"{root}/fetch_date={text}" for text in (FIRST, SECOND)]
    )
    assert listed(landed, "trade_date") == [FIRST, SECOND]


def test_portions_cover_every_visible_file_once(spark, tmp_path):
    dated = [f"day={n}" for n in range(4)] + ["day={odd,one}"]
    others = [".", "d", "day", "days", "dx", "by hand/again"]
    paths = [write_file(tmp_path / folder, RAW_BARS, []) for folder in dated + others]
    for hidden in ("_temporary/0", ".staging"):
        write_file(tmp_path / hidden, RAW_BARS, [])
    portions = files.build_batched_globs(spark, str(tmp_path), "day=", 2)
    found = [listed(list_files(spark, portion), "path") for portion in portions]
    assert [len(some) for some in found] == [2, 2, 1, len(others)]
    assert sorted(sum(found, [])) == sorted(f"file:{path}" for path in paths)
    assert files.build_batched_globs(spark, str(tmp_path), "day=", 5) == [str(tmp_path)]
    assert files.build_batched_globs(spark, str(tmp_path / "absent"), "day=", 5) == []


def test_a_backlog_is_indexed_in_portions_and_goes_on_where_it_stopped(
    spark, store, monkeypatch
):
    monkeypatch.setattr(pull_index, "DAYS_AT_ONCE", 2)
    root = store.landing.path(RAW_BARS)
    index = PullIndex(store.landing, RAW_BARS)
    days = [f"2024-01-0{n}" for n in range(1, 6)]
    folders = [*[f"{root}/fetch_date={text}" for text in days[:-1]], f"{root}/by hand"]
    paths = [
        write_file(folder, RAW_BARS, make_pull([raw_bar(text), raw_bar("junk")], text))
        for folder, text in zip(folders, days, strict=True)
    ]
    whole = pq.read_table(paths[3], partitioning=None)
    pq.write_table(whole.drop_columns("close_price"), paths[3])
    with pytest.raises(MissingColumns, match="close_price"):
        index.catch_up()
    assert index.keys().count() == 2 * 2

    corrupt_files(paths[:2])
    pq.write_table(whole, paths[3])
    with fetched_by_python(spark, monkeypatch) as seen:
        index.catch_up()
    assert not any(".parquet" in each for each in seen)
    assert (index.keys().count(), store.landing.rejects(RAW_BARS).count()) == (2 * 5, 5)
    rows = index.answer(make_df(spark, LEDGER, [attempt(days[2], days[-1])])).rows
    assert listed(rows, "trade_date") == [*days[2:], *["junk"] * 3]


def test_a_scattered_pull_lands_as_one_file_a_day(spark, store):
    rows = [
        row for text in (FIRST, SECOND) for row in make_pull([raw_bar(text)] * 40, text)
    ]
    store.landing.land(RAW_BARS, make_df(spark, RAW_BARS, rows).repartition(8))
    assert len(list(Path(store.landing.path(RAW_BARS)).rglob("*.parquet"))) == 2
    assert store.landing.read(RAW_BARS).count() == len(rows)


def test_extra_columns_are_landed_from_every_batch_of_extracts(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(delivery, "FOOTERS_AT_ONCE", 2)
    extras = ["file", "note", "note", "remark", "path"]
    for extra in extras:
        path = write(tmp_path, RAW_BARS, make_pull([raw_bar(FIRST)]))
        pq.write_table(pq.read_table(path).append_column(extra, [[extra]]), path)
    Extracts(spark, tmp_path).land(RAW_BARS, store.landing)
    landed = spark.read.parquet(store.landing.path(RAW_BARS))
    assert listed(landed.select(F.coalesce(*extras).alias("extra")), "extra") == sorted(
        extras
    )


def test_batches_cover_every_path_once(spark, tmp_path):
    paths = [write_file(tmp_path / f"depth={n % 2}", RAW_BARS, []) for n in range(7)]
    batches = list(iter_path_batches(list_files(spark, str(tmp_path)), 3))
    assert [len(batch) for batch in batches] == [3, 3, 1]
    assert sorted(sum(batches, ())) == sorted(f"file:{path}" for path in paths)


@pytest.mark.parametrize(
    ("n_values", "most_strangers"), [(0, 0), (200, 70), (4096, 3500)]
)
def test_a_bloom_filter_holds_its_values_and_few_others(
    spark, n_values, most_strangers
):
    bloom = BloomFilter(spark.range(n_values), F.col("id"), 4096)
    passed = spark.range(-50_000, n_values).where(bloom.may_hold(F.col("id")))
    assert passed.where("id >= 0").count() == n_values
    assert passed.where("id < 0").count() <= most_strangers
    assert bloom.n_values == n_values
