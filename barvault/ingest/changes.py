"""Detect changes in incoming rows and append them to a table as new versions."""

import logging
from collections.abc import Sequence
from datetime import MAXYEAR, MINYEAR, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.functions.times import timestamp_ntz_literal
from barvault.operators import versions
from barvault.operators.asof import asof_time
from barvault.operators.joins import splittable_join
from barvault.scratch import materialize, materialized
from barvault.sources.feeds import Feed
from barvault.sources.store import Store
from barvault.tables import VersionedTable

log = logging.getLogger(__name__)


def append_changes(
    store: Store,
    table: VersionedTable,
    batch_df: DataFrame,
    ingested_at: datetime,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Append rows that are new or differ from their latest version, timestamped `ingested_at`.

    Works for any versioned table, including custom ones. The batch must have the table's content
    columns, which are cast to the table schema. Rows with a null key are dropped, and duplicate
    keys keep the row with the greatest `order_by` values; both counts are logged as warnings.
    Returns the appended versions. The batch is evaluated once, and reads of a table keyed by date
    are pruned to the years in the batch.

    Raises `ValueError` without writing anything if a key has conflicting rows and no `order_by`
    is given, or if `ingested_at` is not later than a version it would revise.
    """
    typed_df = table.conform(
        batch_df.withColumn("ingested_at", timestamp_ntz_literal(ingested_at)),
        *order_by,
    )
    with materialized(typed_df.drop("ingested_at")) as input_df:
        input_count = input_df.count()
        staged_df = _stage_batch(
            store, table, input_df.dropna(subset=list(table.key)), ingested_at, order_by
        )
    key_count, valid_row_count, backdated_count = staged_df.agg(
        F.count("*"), F.coalesce(F.sum("n_rows"), F.lit(0)), F.count_if("is_backdated")
    ).first()
    if backdated_count:
        raise ValueError(format_backdating_error(table, ingested_at))
    warn_skipped_rows(
        table.name, input_count - valid_row_count, valid_row_count - key_count
    )
    return append_staged(store, table, staged_df)


def warn_skipped_rows(name: str, null_key_count: int, duplicate_count: int) -> None:
    """Log the number of null-key and duplicate rows dropped for a table or feed, if any."""
    if null_key_count:
        log.warning("%s: %d rows have a null key and are dropped", name, null_key_count)
    if duplicate_count:
        log.warning("%s: %d rows repeat a key and are collapsed", name, duplicate_count)


def format_backdating_error(table: VersionedTable, ingested_at: datetime | str) -> str:
    """Return the error message for a backdated change."""
    return (
        f"{ingested_at} is not after the version of {table.name} that it would revise"
    )


def stage_changes(
    table: VersionedTable,
    df: DataFrame,
    history_df: DataFrame,
    ingested_at: datetime,
    order_by: Sequence[str],
) -> DataFrame:
    """Keep the last row per key and compare it with the latest version in `history_df`.

    The result includes `n_rows`, `change_kind` and `is_backdated`. A change is backdated if it is
    not newer than the version it revises, so storing it would rewrite history.
    """
    deduplicated_df = versions.keep_last(df, table.key, order_by)
    classified_df = versions.classify_changes(
        deduplicated_df, versions.latest(history_df, table.key), table.key, table.values
    )
    is_backdated = F.col("change_kind").eqNullSafe("revised") & (
        F.col("stored_at") >= timestamp_ntz_literal(ingested_at)
    )
    staged_df = classified_df.withColumns(
        {
            "ingested_at": timestamp_ntz_literal(ingested_at),
            "is_backdated": is_backdated,
        }
    )
    return staged_df.drop("stored_at", *order_by)


def append_staged(
    store: Store, table: VersionedTable, staged_df: DataFrame
) -> DataFrame:
    """Append the new and revised rows in `staged_df`, and return them with their `change_kind`."""
    changes_df = staged_df.dropna(subset="change_kind").select(
        *table.columns, "change_kind"
    )
    if not changes_df.isEmpty():
        store.append(table, changes_df)
    return changes_df


def get_observed_versions(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return the last row per key in each pull, using the fetch time as `ingested_at`."""
    accepted_df = (
        feed.accepted(raw_df)
        .drop("run_id")
        .withColumnRenamed("fetched_at", "ingested_at")
    )
    return versions.latest(
        accepted_df, [*feed.target.key, "ingested_at"], ["row_id"]
    ).drop("row_id")


def replay(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Rebuild the version history as if each pull in `raw_df` were loaded at its fetch time."""
    return versions.detect_sequential_changes(
        get_observed_versions(feed, raw_df), feed.target.key, feed.target.values
    )


def get_new_versions(
    table: VersionedTable, classified_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Return the changes among observed versions that are newer than their key's current version.

    `classified_df` is the output of `get_observed_versions`, compared with `current_df` using
    `versions.classify_changes`.
    """
    newer_df = classified_df.filter("stored_at IS NULL OR ingested_at > stored_at")
    return versions.detect_sequential_changes(
        newer_df, table.key, table.values, current_df
    )


def find_version_conflicts(
    table: VersionedTable, classified_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return late-arriving versions that `get_new_versions` skips and the store does not reflect.

    They match neither the latest version nor the version in effect as of their own timestamp.
    """
    late_df = classified_df.filter(
        "ingested_at <= stored_at AND change_kind IS NOT NULL"
    )
    if late_df.isEmpty():
        return late_df
    stored_df = history_df.dropDuplicates([*table.key, "ingested_at"])
    joined_df = asof_time(late_df, stored_df, table.key, "ingested_at", into="then")
    asof_values = F.struct(*[F.col("then")[name].alias(name) for name in table.values])
    return joined_df.filter(
        F.col("then").isNull() | (F.struct(*table.values) != asof_values)
    ).drop("then")


def _stage_batch(
    store: Store,
    table: VersionedTable,
    df: DataFrame,
    ingested_at: datetime,
    order_by: Sequence[str],
) -> DataFrame:
    """Stage a materialized batch against its keys' stored versions and materialize the result."""
    if (
        not order_by
        and not df.distinct().groupBy(*table.key).count().filter("count > 1").isEmpty()
    ):
        raise ValueError(
            f"a key of {table.name} comes with different contents; give an order"
        )
    stored_df = store.read(
        table, missing_ok=True, years=_get_partition_years(table, df)
    )
    history_df = splittable_join(
        stored_df, df.select(*table.key).distinct(), table.key, "semi"
    )
    return materialize(stage_changes(table, df, history_df, ingested_at, order_by))


def _get_partition_years(table: VersionedTable, df: DataFrame) -> list[int] | None:
    """Return the year partitions to read for `df`, or None if its keys do not determine them."""
    if "event_date" not in table.key or table.columns["event_date"] != "date":
        return None
    (years,) = df.agg(F.collect_set(F.year("event_date"))).first()
    return years if all(MINYEAR <= year <= MAXYEAR for year in years) else None
