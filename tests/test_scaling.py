"""Test the physical plan properties that let jobs scale to large or skewed data."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from barvault import Extracts, Run, Store, register_views, save_report
from barvault.ingest import maintenance
from barvault.market import prices, status
from barvault.operators.joins import broadcast_if_small, splittable_join
from barvault.operators.sieve import BroadcastBloomFilter
from barvault.plans import feeds, history, indexes, limits, quality, series
from barvault.research import anomalies
from barvault.scratch import materialize
from barvault.sources import files
from barvault.sources.bucketed import save_bucketed_by_symbol
from barvault.sources.feeds import RAW_BARS
from barvault.streaming.bars import BarIngest
from barvault.tables import BARS, CALENDAR, FACTORS, SECURITIES
from tests.building import (
    bar,
    calendar,
    day,
    make_factor,
    make_df,
    listed,
    make_pull,
    raw_bar,
    security,
)
from tests.comparing import assert_same_rows

# The JVM does not JIT-compile methods with more than this many bytes of bytecode.
JIT_LIMIT = 8000


@pytest.fixture
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def session(spark):
    """Return an isolated Spark session whose configuration the test can change."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return isolated_session


@pytest.fixture
def explained(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_latest_bars_applies_partial_window_limit_before_shuffle(
    session, sample_dir, explained
):
    _, pre_shuffle_plan = explained(history.latest_bars(session, sample_dir)).split(
        "Exchange"
    )
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_revision_log_shuffles_once_without_skewed_symbols(
    session, sample_dir, explained
):
    assert (
        explained(history.bar_revision_log(session, sample_dir)).count("Exchange") == 1
    )


def test_as_of_and_key_filters_are_pushed_down(session, sample_dir, explained):
    df = history.bars_as_known_at(session, sample_dir).filter(
        "symbol = 'x' AND volume > 0"
    )
    (pushed_filters,) = re.findall(r"PushedFilters: (.*), ReadSchema", explained(df))
    assert (
        "LessThanOrEqual(ingested_at" in pushed_filters
        and "EqualTo(symbol,x)" in pushed_filters
    )
    assert "volume" not in pushed_filters


def test_calendar_gaps_prunes_bar_scan_to_key_columns(session, sample_dir, explained):
    plan = explained(quality.calendar_gaps(session, sample_dir))
    (scan,) = [line for line in plan.splitlines() if "daily_bars.parquet" in line]
    assert scan.endswith("ReadSchema: struct<symbol:string,event_date:date>")


def test_read_since_prunes_earlier_year_partitions(spark, store, explained):
    store.append(BARS, make_df(spark, BARS, [bar("2023-06-01"), bar("2024-06-03")]))
    plan = explained(store.read(BARS, since=day("2024-06-01")))
    assert re.search(r"PartitionFilters: \[.*event_year#\d+ >= 2024", plan)


def test_single_day_read_prunes_partitions_and_applies_earlier_factors(
    spark, store, explained
):
    dates = ["2023-06-01", "2024-06-03", "2024-06-04", "2025-06-03"]
    store.append(BARS, make_df(spark, BARS, map(bar, dates)))
    store.append(FACTORS, make_df(spark, FACTORS, [make_factor("2020-01-02", 2.0)]))
    target_date = day("2024-06-03")
    register_views(store, start=target_date, end=target_date)
    adjusted_df = series.daily_bars_adj(spark, store.root, target_date, target_date)
    for df in (
        spark.table("daily_bars_latest"),
        spark.table("daily_bars_adj"),
        adjusted_df,
    ):
        pruning_pattern = (
            r"PartitionFilters: \[.*event_year#\d+ >= 2024.*event_year#\d+ <= 2024"
        )
        assert re.search(pruning_pattern, explained(df, "formatted"))
    assert listed(adjusted_df, "event_date", "close_hfq") == [("2024-06-03", 20.0)]


@pytest.fixture
def written_plans(monkeypatch) -> list[tuple[str, str]]:
    """Record the output path and physical plan of each Parquet or JSON write in the test."""
    writes = []

    def wrap_write(write):
        def record_and_write(writer, path, **options):
            writes.append(
                (path, writer._df._jdf.queryExecution().sparkPlan().toString())
            )
            write(writer, path, **options)

        return record_and_write

    for name in ("parquet", "json"):
        monkeypatch.setattr(
            DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
        )
    return writes


def test_report_scans_bars_three_times_and_cleans_up_scratch_tables(
    session, sample_dir, written_plans, tmp_path
):
    save_report(Store(session, sample_dir), Run(), str(tmp_path))
    assert sum(plan.count("daily_bars.parquet") for _, plan in written_plans) == 3
    remaining_paths = [path for path, _ in written_plans if files.exists(session, path)]
    assert len(remaining_paths) == 3 and all(
        path.startswith(str(tmp_path)) for path in remaining_paths
    )


def test_conform_batch_casts_types_and_counts_rejects_in_one_scan(
    session, sample_dir, written_plans, explained, caplog
):
    typed_df = feeds.conform_batch(session, sample_dir)
    plans = [plan for _, plan in written_plans] + [explained(typed_df)]
    assert sum(plan.count("raw_bars.parquet") for plan in plans) == 1
    assert (
        f"{typed_df.dropna(subset='reject_reason').count()} rows of raw_bars"
        in caplog.text
    )


def test_series_from_bucketed_tables_need_no_shuffle(
    session, sample_dir, explained, tmp_path
):
    store = Store(session, sample_dir)
    bars_df, factors_df = (
        save_bucketed_by_symbol(
            store.latest(table), f"bucketed_{table.name}", 4, tmp_path / table.name
        )
        for table in (BARS, FACTORS)
    )
    weekly_df = prices.weekly_bars(prices.back_adjusted(bars_df, factors_df))
    for df in (status.st_periods(bars_df), weekly_df):
        assert "Exchange" not in explained(df)
    assert_same_rows(
        weekly_df.collect(), series.weekly_adjusted_bars(session, sample_dir).collect()
    )


@pytest.mark.parametrize(
    "plan",
    [
        lambda session, data_dir: RAW_BARS.typed(
            Extracts(session, data_dir).read(RAW_BARS)
        ),
        feeds.dedup_keep_last,
        feeds.duplicate_keys,
        limits.limit_breaches,
        limits.unexplained_breach_examples,
    ],
)
def test_generated_code_stays_within_jit_limit(session, sample_dir, explained, plan):
    session.conf.set("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explained(plan(session, sample_dir), "codegen")
    )
    assert 0 < max(map(int, method_sizes)) <= JIT_LIMIT


@pytest.mark.parametrize(
    "join, is_split", [(splittable_join, True), (DataFrame.join, False)]
)
def test_skewed_join_key_is_split_between_two_aggregations(
    session, explained, join, is_split
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    join_key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("k")
    skewed_df = session.range(100_000, numPartitions=8).select("id", join_key)
    totals_df = (
        join(skewed_df, skewed_df.groupBy("k").count(), ["k"])
        .groupBy("k")
        .sum("id", "count")
    )
    assert len(totals_df.collect()) == 10_000
    assert ("skew=true" in explained(totals_df)) == is_split


@pytest.mark.parametrize("plan", [indexes.index_membership, indexes.index_changes])
def test_index_plans_do_not_broadcast_members_or_snapshots(
    session, sample_dir, explained, plan
):
    result_df = plan(session, sample_dir)
    assert result_df.collect()
    assert "Broadcast" not in explained(result_df)


@pytest.fixture
def largest_shuffle(explained):
    """Return a function giving the largest shuffle row count of an already collected query."""

    def get_max_shuffle_rows(df: DataFrame) -> float:
        row_counts = re.findall(
            r"ShuffleQueryStage .*rowCount=([^)]+)", explained(df, "formatted")
        )
        return max(map(float, row_counts))

    return get_max_shuffle_rows


def test_micro_batch_does_not_shuffle_stored_bars_with_unmatched_keys(
    session, tmp_path, monkeypatch, largest_shuffle
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = Store(session, tmp_path / "store")
    appended = []
    stored_bars = [bar("2024-01-02", symbol=f"{600000 + n}.SH") for n in range(2000)]
    store.append(BARS, make_df(session, BARS, stored_bars))
    monkeypatch.setattr(
        store, "append", lambda _, df: appended.append((df, df.collect()))
    )
    pull = make_pull([raw_bar("2024-01-02", "11"), raw_bar("2024-01-03")])
    BarIngest(store, tmp_path / "job").load(make_df(session, RAW_BARS, pull), 0)
    ((changed_df, changed_rows),) = appended
    assert sorted(row.change_kind for row in changed_rows) == ["new", "revised"]
    assert largest_shuffle(changed_df) < 20


@pytest.mark.parametrize("max_blocks, most_strangers", [(1000, 190), (1, 19_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_blocks, most_strangers
):
    monkeypatch.setattr("barvault.operators.sieve.MAX_BLOCKS", max_blocks)
    bloom_filter = BroadcastBloomFilter(spark.range(1000), ["id"])
    df = spark.range(20_000)
    matched_ids = listed(bloom_filter.passed(df), "id")
    unmatched_ids = listed(bloom_filter.stopped(df), "id")
    assert (
        matched_ids[:1000] == list(range(1000))
        and len(matched_ids) <= 1000 + most_strangers
    )
    assert sorted(matched_ids + unmatched_ids) == list(range(20_000))


def test_compaction_shuffles_once_and_avoids_per_bar_hash_aggregation(
    session, sample_dir, written_plans, explained
):
    count_plan = explained(history.compact_bar_history(session, sample_dir))
    ((_, rewrite_plan),) = written_plans
    assert rewrite_plan.count("Exchange") == 1 and "Aggregate" not in rewrite_plan
    assert not re.search(r"keys=\[[^]]*event_date", count_plan)


def test_compaction_scales_range_partitions_with_row_count(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr("barvault.sources.store.ROWS_PER_RANGE", 200)
    rows = [bar("2024-01-02", symbol=f"{600000 + n}.SH") for n in range(1000)]
    source = Store(session, tmp_path / "old")
    target = Store(session, tmp_path / "new")
    source.append(BARS, make_df(session, BARS, rows * 2))
    maintenance.compact(source, BARS, target)
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("new/*/*/part-*.parquet")
    ]
    assert len(rows_per_file) == 10 and max(rows_per_file) <= 200
    assert listed(target.read(BARS)) == listed(make_df(session, BARS, rows))


def test_valid_single_version_bars_are_checked_and_scored_without_shuffle(
    session, explained, largest_shuffle
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    calendar_rows = calendar("2024-01-01", 5)
    symbols = [f"{600000 + n}.SH" for n in range(100)]
    bars = [
        bar(row["event_date"], symbol=symbol)
        for symbol in symbols
        for row in calendar_rows
    ]
    bars[-1]["preclose"] = 10.5
    bars += [bars[0], bars[1] | {"ingested_at": "2025-01-01", "volume": 7}]
    rows_by_table = {
        BARS: bars,
        FACTORS: [],
        SECURITIES: map(security, symbols),
        CALENDAR: calendar_rows,
    }
    valid_df = anomalies.filter_valid_bars(
        *[make_df(session, *item) for item in rows_by_table.items()]
    )
    flags = sorted((row.is_latest, row.was_corrected) for row in valid_df.collect())
    assert flags == [(False, True)] + [(True, False)] * 499
    assert largest_shuffle(valid_df) < 20

    session.conf.set("spark.sql.adaptive.enabled", "false")
    scaled_df = anomalies.scale(materialize(anomalies.compute_features(valid_df)))
    scored_df = anomalies.score(scaled_df, anomalies.fit(scaled_df))
    assert "Exchange hashpartitioning" not in explained(scored_df)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explained(scored_df, "codegen")
    )
    assert 0 < max(map(int, method_sizes)) <= JIT_LIMIT


@pytest.mark.parametrize("n_rows, is_broadcast", [(10, True), (11, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, monkeypatch, explained, n_rows, is_broadcast
):
    monkeypatch.setattr("barvault.operators.joins.MAX_BROADCAST_ROWS", 10)
    joined_df = spark.range(100).join(broadcast_if_small(spark.range(n_rows)), "id")
    assert len(joined_df.collect()) == n_rows
    assert ("Broadcast" in explained(joined_df)) == is_broadcast
