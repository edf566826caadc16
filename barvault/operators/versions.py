"""Version selection and change detection for append-only history tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barvault.functions.times import timestamp_ntz_literal
from barvault.operators.timeline import with_previous


def latest(
    history: DataFrame, key: Sequence[str], order_cols: Sequence[str] = ("ingested_at",)
) -> DataFrame:
    """Return exactly one complete row per key, the latest by `order_cols`.

    Spark applies a top-one window on both sides of the shuffle, so a heavily skewed key shuffles
    at most one row from each input partition. Filter on value columns after this call, never
    before: filtering out the latest version would return a superseded one.
    """
    latest_first_window = Window.partitionBy(*key).orderBy(
        *[F.desc(name) for name in order_cols]
    )
    ranked = history.withColumn("_age", F.row_number().over(latest_first_window))
    return ranked.filter(F.col("_age") == 1).drop("_age")


def as_known_at(
    history: DataFrame, key: Sequence[str], known_at: datetime
) -> DataFrame:
    """Return the latest version of each key ingested at or before `known_at`."""
    return latest(
        history.filter(F.col("ingested_at") <= timestamp_ntz_literal(known_at)), key
    )


def keep_last(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row by `order_cols`. `n_rows` counts the key's rows."""
    value_cols = [
        name for name in df.columns if name not in key and name not in order_cols
    ]
    last_row = F.max(F.struct(*order_cols, *value_cols)).alias("_last")
    deduplicated = df.groupBy(*key).agg(last_row, F.count("*").alias("n_rows"))
    return deduplicated.select(*key, "_last.*", "n_rows")


def classify_changes(
    batch: DataFrame, current: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compare a batch with the current versions. Both inputs must have one row per key.

    Adds `change_kind` ('new', 'revised', or null if unchanged) and `stored_at`, the ingestion time
    of the current version. The comparison is null-safe and numbers compare by value.
    """
    stored = current.select(
        *key,
        F.struct(*value_cols).alias("_stored"),
        F.col("ingested_at").alias("stored_at")
    )
    change_kind = F.when(F.col("stored_at").isNull(), "new").when(
        F.struct(*value_cols) != F.col("_stored"), "revised"
    )
    joined = batch.join(stored, list(key), "left")
    return joined.withColumn("change_kind", change_kind).drop("_stored")


def detect_sequential_changes(
    observed_versions: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    history: DataFrame | None = None,
) -> DataFrame:
    """Return the versions that loading each run in sequence would store, in a single pass.

    `observed_versions` has one row per key and `ingested_at`. A version is kept if it differs from
    the preceding one in `observed_versions` or `history`: A, A gives one version and A, B, A gives
    three. Versions already in `history` are excluded.
    """
    columns = [*key, "ingested_at", F.struct(*value_cols).alias("_content")]
    timeline = observed_versions.select(*columns, F.lit(True).alias("_is_sighting"))
    if history is not None:
        stored = history.dropDuplicates([*key, "ingested_at"])
        timeline = timeline.union(stored.select(*columns, F.lit(False)))
    lagged = with_previous(
        timeline, key, "ingested_at", "_content", ties=["_is_sighting"]
    )
    is_changed = F.col("_is_sighting") & ~F.col("_content").eqNullSafe(
        F.col("previous")
    )
    change_kind = F.when(F.col("previous").isNull(), "new").otherwise("revised")
    return lagged.filter(is_changed).select(
        *key, "_content.*", "ingested_at", change_kind.alias("change_kind")
    )
