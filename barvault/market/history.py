"""Point-in-time and revision queries. These read full version histories, not latest views."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barvault.functions import symbols
from barvault.functions.content import changed_fields, row_hash
from barvault.functions.times import last_final_bar_date, timestamp_ntz_literal
from barvault.operators.asof import asof_time
from barvault.operators.columns import with_columns_once
from barvault.operators.joins import splittable_join
from barvault.operators.timeline import with_previous
from barvault.scratch import materialize
from barvault.tables import BARS, VersionedTable

_BAR_KEY = list(BARS.key)
_BAR_VERSION = [*BARS.key, "ingested_at"]


def fingerprints(history: DataFrame, table: VersionedTable) -> DataFrame:
    """Return the content hash of every version."""
    hashed = history.select(
        *table.key, "ingested_at", row_hash(table.content).alias("row_hash")
    )
    return hashed.distinct()


def changed_between(
    history: DataFrame, old_time: datetime, new_time: datetime
) -> DataFrame:
    """Return the bars added or revised between two as-of times.

    Bars that changed and then reverted within the interval are excluded.
    """
    ingested_at = F.col("ingested_at")
    version = F.struct(F.struct(*BARS.values).alias("values"), ingested_at)
    visible_versions = history.filter(
        ingested_at <= timestamp_ntz_literal(max(old_time, new_time))
    )
    snapshots = visible_versions.groupBy(*_BAR_KEY).agg(
        F.max_by(
            version, F.when(ingested_at <= timestamp_ntz_literal(old_time), ingested_at)
        ).alias("old"),
        F.max_by(
            version, F.when(ingested_at <= timestamp_ntz_literal(new_time), ingested_at)
        ).alias("new"),
    )
    is_changed = F.col("new").isNotNull() & ~F.col("new.values").eqNullSafe(
        F.col("old.values")
    )
    return snapshots.filter(is_changed).select(
        *_BAR_KEY,
        F.when(F.col("old").isNull(), "added")
        .otherwise("revised")
        .alias("change_kind"),
        F.col("old.values.close_price").alias("old_close"),
        F.col("new.values.close_price").alias("new_close"),
        F.col("old.ingested_at").alias("old_ingested_at"),
        F.col("new.ingested_at").alias("new_ingested_at"),
    )


def revision_log(history: DataFrame, max_sorted: int = 200_000) -> DataFrame:
    """Return each bar revision, its changed columns and whether it reverts to an older version.

    Rows are shuffled once, and each bar's versions are sorted together. Symbols with more than
    `max_sorted` rows are treated as skewed: extra shuffles spread each bar across many tasks and
    produce the same result.
    """
    versions = history.select(*_BAR_VERSION, F.struct(*BARS.values).alias("values"))
    skewed_symbols = materialize(
        history.groupBy("symbol").count().filter(F.col("count") > max_sorted)
    )
    if skewed_symbols.isEmpty():
        revisions = _revisions_by_window(versions)
    else:
        regular, skewed = (
            splittable_join(versions, skewed_symbols, ["symbol"], how)
            for how in ("anti", "semi")
        )
        revisions = _revisions_by_window(regular).unionByName(
            _revisions_for_skewed_keys(skewed)
        )
    changed_columns = changed_fields(
        F.col("previous.values"), F.col("version.values"), BARS.values
    )
    return revisions.withColumn("changed_columns", changed_columns).select(
        *_BAR_VERSION,
        F.col("position").alias("version_no"),
        F.col("previous.ingested_at").alias("prev_ingested_at"),
        "changed_columns",
        ((F.col("changed_columns") != "") & ~F.col("is_debut")).alias("is_revert"),
    )


def _revisions_by_window(versions: DataFrame) -> DataFrame:
    """Return each `version` after a bar's first, with `previous`, `position` and `is_debut`.

    `is_debut` marks the first occurrence of those values for the bar.
    """
    ingested_at = F.col("ingested_at")
    version = F.struct("values", "ingested_at")
    bar_window = Window.partitionBy(*_BAR_KEY).orderBy(ingested_at)
    values_window = Window.partitionBy(*_BAR_KEY, "values").orderBy(ingested_at)
    prev_time = F.lag(ingested_at).over(bar_window)
    next_time = F.lead(ingested_at).over(bar_window)
    # Drop duplicates and single-row bars. Most bars have only one row.
    is_needed = F.when(prev_time.isNull(), next_time.isNotNull()).otherwise(
        prev_time < ingested_at
    )
    deduplicated = versions.withColumn("is_needed", is_needed).filter("is_needed")
    return deduplicated.select(
        *_BAR_VERSION,
        version.alias("version"),
        F.lag(version).over(bar_window).alias("previous"),
        F.row_number().over(bar_window).cast("bigint").alias("position"),
        (F.row_number().over(values_window) == 1).alias("is_debut"),
    ).filter("position > 1")


def _revisions_for_skewed_keys(versions: DataFrame) -> DataFrame:
    """Compute the same result as `_revisions_by_window` for bars with any number of versions."""
    deduplicated = versions.dropDuplicates(_BAR_VERSION)
    first_seen = deduplicated.groupBy(*_BAR_KEY, "values").agg(
        F.min("ingested_at").alias("ingested_at")
    )
    first_seen = first_seen.select(*_BAR_VERSION, F.lit(True).alias("is_debut"))
    packed = deduplicated.select(
        *_BAR_VERSION, F.struct("values", "ingested_at").alias("version")
    )
    revisions = with_previous(packed, _BAR_KEY, "ingested_at", "version").filter(
        "position > 1"
    )
    return revisions.join(first_seen, _BAR_VERSION, "left").fillna(False, ["is_debut"])


def name_periods(history: DataFrame) -> DataFrame:
    """Return the `[valid_from, valid_to)` intervals of each security's names, by ingestion time."""
    versions = history.select("symbol", "ingested_at", "sec_name").distinct()
    # Wrap the name in a struct so that null is treated as a regular value.
    names = versions.select("symbol", "ingested_at", F.struct("sec_name").alias("name"))
    name_changes = with_previous(names, ["symbol"], "ingested_at", "name").filter(
        ~F.col("name").eqNullSafe(F.col("previous"))
    )

    # Each name change closes the previous interval; a max-timestamp sentinel closes the last one.
    max_timestamp = timestamp_ntz_literal(datetime.max)
    sentinels = versions.groupBy("symbol").agg((F.count("*") + 1).alias("position"))
    boundaries = name_changes.select(
        "symbol", "ingested_at", "name.sec_name", "position"
    ).unionByName(
        sentinels.withColumn("ingested_at", max_timestamp), allowMissingColumns=True
    )
    packed = boundaries.select(
        "symbol",
        "ingested_at",
        F.struct("sec_name", "ingested_at", "position").alias("boundary"),
    )
    periods = with_previous(packed, ["symbol"], "ingested_at", "boundary").filter(
        "position > 1"
    )
    return periods.select(
        "symbol",
        "previous.sec_name",
        F.col("previous.ingested_at").alias("valid_from"),
        F.nullif(F.col("ingested_at"), max_timestamp).alias("valid_to"),
        (F.col("boundary.position") - F.col("previous.position")).alias("n_versions"),
    )


def arrival_lag(history: DataFrame) -> DataFrame:
    """Summarize ingestion lag in days and the number of revised bars per trading month.

    The exact median is computed from a lag histogram, so no task holds a full month of bars.
    """
    first_ingested_at = F.min("ingested_at")
    bars = history.groupBy(*_BAR_KEY).agg(
        F.datediff(
            first_ingested_at.cast("date"), F.min_by("publish_date", "ingested_at")
        ).alias("lag"),
        (F.max("ingested_at") > first_ingested_at).alias("is_revised"),
    )
    histogram = bars.groupBy(
        F.trunc("event_date", "month").alias("month_start"), "lag"
    ).agg(F.count("*").alias("n_bars"), F.count_if("is_revised").alias("revised_bars"))
    month_window = Window.partitionBy("month_start")
    reaches_median = 2 * F.sum("n_bars").over(month_window.orderBy("lag")) >= F.sum(
        "n_bars"
    ).over(month_window)
    by_month = histogram.withColumn("past_half", reaches_median).groupBy("month_start")
    return by_month.agg(
        F.sum("n_bars").alias("n_bars"),
        F.min(F.when(F.col("past_half"), F.col("lag"))).alias("median_lag_days"),
        F.max("lag").alias("max_lag_days"),
        F.sum("revised_bars").alias("revised_bars"),
    )


def monthly_known_panel(
    history: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Build a point-in-time summary of each symbol's bars at the start of every month in a range.

    Each version is aggregated once, at the first cutoff where it is visible, and the running totals
    are forward-filled. This avoids replicating the history for every cutoff.
    """
    first_cutoff, last_cutoff = (
        F.lit(month.replace(day=1)) for month in (first_month, last_month)
    )
    adjusted_ingest_date = (
        F.col("ingested_at") - F.expr("INTERVAL 1 MICROSECOND")
    ).cast("date")
    visible_versions = history.filter(
        F.col("ingested_at") <= last_cutoff.cast("timestamp_ntz")
    ).withColumn(
        "cut_off",
        F.greatest(F.date_add(F.last_day(adjusted_ingest_date), 1), first_cutoff),
    )

    latest_bars = visible_versions.groupBy("symbol", "cut_off").agg(
        F.max(F.struct("event_date", "ingested_at", "close_price", "is_st")).alias(
            "last_bar"
        ),
        F.min("event_date").alias("first_event_date"),
    )
    first_seen = visible_versions.groupBy(*_BAR_KEY).agg(
        F.min("cut_off").alias("cut_off")
    )
    increments = latest_bars.join(
        first_seen.groupBy("symbol", "cut_off").count(), ["symbol", "cut_off"], "left"
    )

    running_window = Window.partitionBy("symbol").orderBy("cut_off")
    running_totals = increments.withColumns(
        {
            "bars_known": F.sum("count").over(running_window),
            "first_event_date": F.min("first_event_date").over(running_window),
            "last_bar": F.max("last_bar").over(running_window),
            "holds_until": F.coalesce(
                F.add_months(F.lead("cut_off").over(running_window), -1), last_cutoff
            ),
        }
    )
    months = F.sequence("cut_off", "holds_until", F.expr("INTERVAL 1 MONTH"))
    return running_totals.withColumn("month", F.explode(months)).select(
        F.col("month").cast("timestamp_ntz").alias("known_at"),
        "symbol",
        "bars_known",
        "first_event_date",
        F.col("last_bar.event_date").alias("last_event_date"),
        F.col("last_bar.close_price").alias("last_close"),
        "last_bar.is_st",
    )


def look_up_point_in_time(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Look up the bar for each request's end date, as of the request time.

    `revised_later` indicates whether the bar has been revised since. If the bar had not been
    ingested yet, the result is null; there is no fallback to an earlier date.
    """
    lookup_date = F.coalesce("end_date", last_final_bar_date(F.col("requested_at")))
    normalized = with_columns_once(
        requests, {"symbol": symbols.normalize_symbol(F.col("symbol_text"))}
    )
    lookups = normalized.select(
        "request_id",
        "symbol",
        lookup_date.alias("event_date"),
        F.col("requested_at").alias("ingested_at"),
    )
    # Materialize both DataFrames: they are reused, and the history should be scanned only once.
    lookups = materialize(lookups)
    lookup_keys = lookups.select(*_BAR_VERSION).distinct()
    versions = materialize(
        splittable_join(history, lookups.select(*_BAR_KEY).distinct(), _BAR_KEY, "semi")
        .select(*_BAR_VERSION, "close_price", "turnover_pct")
        .dropDuplicates(_BAR_VERSION)
    )
    last_ingested = versions.groupBy(*_BAR_KEY).agg(
        F.max("ingested_at").alias("last_stored_at")
    )
    matches = asof_time(lookup_keys, versions, _BAR_KEY, "ingested_at", into="bar")
    matches = splittable_join(matches, last_ingested, _BAR_KEY)
    return splittable_join(lookups, matches, _BAR_VERSION, "left").select(
        "request_id",
        *_BAR_KEY,
        "bar.close_price",
        "bar.turnover_pct",
        "bar.ingested_at",
        (F.col("last_stored_at") > F.col("bar.ingested_at")).alias("revised_later"),
    )
