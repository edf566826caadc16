"""Build and query the ledger of load attempts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.ingest.run import Run
from barvault.operators import ranges
from barvault.operators.joins import splittable_join
from barvault.operators.timeline import with_previous
from barvault.tables import LEDGER

# Dataset names in the ledger.
CALENDAR = "calendar"
UNIVERSE = "universe"
DAILY_BARS = "daily_bars"
ADJUST_FACTORS = "adjust_factors"
INDEX_CONSTITUENTS = "index_constituents"

# Ledger key for datasets that are loaded as a whole.
ALL = "ALL"

MAX_ERROR_LENGTH = 500

KEY_COLUMNS = ["dataset", "log_key"]
_RANGE_COLUMNS = ["log_key", "start_date", "end_date"]


def succeeded() -> Column:
    return F.col("status") == "ok"


def failed() -> Column:
    return F.col("status") == "error"


def counts_by_range(work: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum `rows_fetched` and `rows_inserted` per range, from counts by `log_key` and `day`."""
    in_range = F.col("day").between(F.col("start_date"), F.col("end_date"))
    matched = splittable_join(counts, work, ["log_key"], where=in_range)
    with_empty_ranges = matched.unionByName(work, allowMissingColumns=True)
    return with_empty_ranges.groupBy(*_RANGE_COLUMNS).agg(*count_totals())


def count_totals() -> list[Column]:
    """Return sum aggregates for `rows_fetched` and `rows_inserted`, defaulting to 0."""
    return [
        F.coalesce(F.sum(c), F.lit(0)).alias(c)
        for c in ("rows_fetched", "rows_inserted")
    ]


def entries(run: Run, dataset: str, attempts: DataFrame) -> DataFrame:
    """Convert `attempts` to ledger rows. A null `error_text` indicates success."""
    rows = attempts.withColumns(
        {
            "run_id": F.lit(run.run_id),
            "dataset": F.lit(dataset),
            "status": F.when(F.col("error_text").isNull(), "ok").otherwise("error"),
            "error_text": F.substring("error_text", 1, MAX_ERROR_LENGTH),
        }
    )
    return LEDGER.conform(rows)


def coverage(ledger: DataFrame) -> DataFrame:
    """Return the first and last successfully loaded date for each dataset and key."""
    loaded = ledger.filter(succeeded()).groupBy(*KEY_COLUMNS)
    return loaded.agg(
        F.min("start_date").alias("covered_start"),
        F.max("end_date").alias("covered_end"),
    )


def get_dataset_coverage(
    ledger: DataFrame, dataset: str, key_col: str = "log_key"
) -> DataFrame:
    """Return the `coverage` of one dataset, with its key column renamed to `key_col`."""
    covered = coverage(ledger.filter(F.col("dataset") == dataset))
    return covered.select(
        F.col("log_key").alias(key_col), "covered_start", "covered_end"
    )


def find_coverage_gaps(ledger: DataFrame) -> DataFrame:
    """Find unloaded date ranges within each key's coverage, e.g. after a non-adjacent refetch."""
    return ranges.find_gaps(ledger.filter(succeeded()), KEY_COLUMNS)


def summarize_runs(ledger: DataFrame) -> DataFrame:
    """Return totals and status per run and dataset.

    The `rows_inserted` total is null if any of its input counts is null.
    """
    all_non_null = F.count("rows_inserted") == F.count("*")
    grouped = ledger.distinct().groupBy("run_id", "dataset")
    totals = grouped.agg(
        F.min("ingested_at").alias("run_at"),
        F.count("*").alias("n_ranges"),
        F.sum("rows_fetched").alias("rows_fetched"),
        F.when(all_non_null, F.sum("rows_inserted")).alias("rows_inserted"),
        F.count_if(failed()).alias("failures"),
    )
    return totals.withColumn(
        "status", F.when(F.col("failures") > 0, "partial").otherwise("ok")
    )


def run_failures(ledger: DataFrame) -> DataFrame:
    """Return each run's failed keys with first error, consecutive failures and recovery time.

    An attempt consists of all ledger rows for one run and key. A streak consists of the attempts
    after one success, up to and including the next. Aggregating by streak avoids holding all
    attempts for a hot key in a single task.
    """
    error_cols = ("start_date", "end_date", "error_text")
    nulls_last = [
        x for c in error_cols for x in (F.isnull(c).alias(f"no_{c}"), F.col(c))
    ]
    attempts = (
        ledger.distinct()
        .groupBy("run_id", *KEY_COLUMNS)
        .agg(
            F.min("ingested_at").alias("run_at"),
            F.count("*").alias("n_ranges"),
            F.count_if(failed()).alias("failed_ranges"),
            F.min(F.when(failed(), F.struct(*nulls_last))).alias("first_error"),
        )
    )
    is_ok = F.col("failed_ranges") == 0
    flagged = attempts.withColumn("success", F.when(is_ok, F.array("run_id")))
    ordered = with_previous(
        flagged, KEY_COLUMNS, "run_at", "success", ties=["run_id"]
    ).withColumn("streak", F.coalesce("previous", F.array()))
    streaks = ordered.groupBy(*KEY_COLUMNS, "streak").agg(
        F.min("position").alias("first"),
        F.max(F.when(is_ok, F.col("run_at"))).alias("recovered_at"),
    )
    return splittable_join(
        ordered.filter(~is_ok), streaks, [*KEY_COLUMNS, "streak"]
    ).select(
        *attempts.columns[:-1],
        *[f"first_error.{c}" for c in error_cols],
        (F.col("position") - F.col("first") + 1).alias("failures_in_a_row"),
        "recovered_at",
    )


def find_unresolved_failures(ledger: DataFrame) -> DataFrame:
    """Build the per-key retry list from failed fetches not covered by any single later success.

    A failure with a null start or end date is resolved by any later success for the same key.
    """
    failures = ledger.filter(failed()).distinct()
    successes = ledger.filter(succeeded()).withColumnRenamed(
        "ingested_at", "covered_at"
    )
    successes = splittable_join(
        successes, failures.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "semi"
    )
    by_range = ranges.max_over_enclosing_ranges(
        failures, successes, KEY_COLUMNS, "covered_at"
    )
    by_key = successes.groupBy(*KEY_COLUMNS).agg(
        F.max("covered_at").alias("succeeded_at")
    )

    has_range = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    last_success_at = F.when(has_range, F.col("covered_at")).otherwise(
        F.col("succeeded_at")
    )
    joined = splittable_join(
        failures, by_range, [*KEY_COLUMNS, "start_date", "end_date"], "left"
    )
    joined = splittable_join(joined, by_key, KEY_COLUMNS, "left")
    unresolved = joined.filter(
        F.coalesce(last_success_at <= F.col("ingested_at"), F.lit(True))
    )
    return unresolved.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("failed_attempts"),
        F.min("start_date").alias("retry_start"),
        F.max("end_date").alias("retry_end"),
        F.max("ingested_at").alias("last_failed_at"),
        F.max(F.struct("ingested_at", "error_text"))["error_text"].alias("last_error"),
    )
