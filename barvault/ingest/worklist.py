"""Plan the symbols and date ranges that a load needs to fetch."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.functions import symbols
from barvault.functions.times import last_final_bar_date
from barvault.ingest.run import DEFAULT_START
from barvault.operators import ranges
from barvault.operators.columns import with_columns_once
from barvault.operators.joins import splittable_join

log = logging.getLogger(__name__)

# Limits on the number of skipped symbols in a warning and the displayed length of each.
_MAX_WARNING_EXAMPLES = 20
_MAX_WARNING_TEXT_LENGTH = 40


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Normalize `symbol_text` into `symbol`, adding a `reject_reason` for invalid values."""
    text = F.col("symbol_text")
    normalized = with_columns_once(requests, {"symbol": symbols.normalize_symbol(text)})
    return normalized.withColumn(
        "reject_reason", symbols.reject_reason(text, F.col("symbol"))
    )


def select_universe(requests: DataFrame, securities: DataFrame) -> DataFrame:
    """Return the distinct valid symbols in `requests`, flagging those that are known securities.

    An empty `requests` selects all securities. Unknown and malformed symbols are logged in a
    warning.
    """
    known = securities.select(
        "symbol", F.lit(True).alias("is_known"), "list_date", "delist_date"
    )
    if requests.isEmpty():
        universe = known.withColumn("n_requests", F.lit(0).cast("bigint"))
    else:
        normalized = normalize_requests(requests.groupBy("symbol_text").count())
        _warn_skipped_symbols(splittable_join(normalized, known, ["symbol"], "anti"))
        request_counts = normalized.groupBy("symbol").agg(
            F.sum("count").alias("n_requests")
        )
        universe = request_counts.dropna(subset="symbol").join(known, "symbol", "left")
    result = universe.select(
        "symbol", "is_known", "n_requests", "list_date", "delist_date"
    )
    return result.fillna({"is_known": False})


def clip_to_listing(securities: DataFrame, start: Column, end: Column) -> DataFrame:
    """Clip the request to each stock's listing period, adding `clipped_start` and `clipped_end`.

    The delist date is inclusive because the vendor sometimes sets it to the last trading day.
    """
    return securities.withColumns(
        {
            "clipped_start": F.greatest(start, F.col("list_date")),
            "clipped_end": F.least(end, F.col("delist_date")),
        }
    )


def ranges_to_fetch(requested: DataFrame, refetch: Column) -> DataFrame:
    """Explode each clipped request into one row per range needed beyond its existing coverage.

    Adds `side`, `start_date` and `end_date`. Coverage is ignored where `refetch` is true.
    """
    uncovered = ranges.uncovered(
        F.col("clipped_start"),
        F.col("clipped_end"),
        F.when(~refetch, F.col("covered_start")),
        F.col("covered_end"),
    )
    return requested.select("*", F.inline(uncovered))


def plan_symbol_ranges(
    securities: DataFrame,
    coverage: DataFrame,
    start: date,
    end: date,
    refetch: bool = False,
) -> DataFrame:
    """Plan one request's `(symbol, start_date, end_date)` ranges across all `securities`."""
    requested = clip_to_listing(securities, F.lit(start), F.lit(end))
    plan = ranges_to_fetch(requested.join(coverage, "symbol", "left"), F.lit(refetch))
    return plan.select("symbol", "start_date", "end_date").distinct()


def plan_key_ranges(
    keys: DataFrame, coverage: DataFrame, start: date, end: date, refetch: bool = False
) -> DataFrame:
    """Plan the `(log_key, start_date, end_date)` ranges for keys that have no listing period."""
    requested = keys.withColumns(
        {"clipped_start": F.lit(start), "clipped_end": F.lit(end)}
    )
    plan = ranges_to_fetch(requested.join(coverage, "log_key", "left"), F.lit(refetch))
    return plan.select("log_key", "start_date", "end_date")


def plan_request_ranges(
    requests: DataFrame, securities: DataFrame, coverage: DataFrame
) -> DataFrame:
    """Plan each user request independently, using its own dates and refetch flag."""
    start = F.coalesce("start_date", F.lit(DEFAULT_START))
    end = F.coalesce("end_date", last_final_bar_date(F.col("requested_at")))
    listings = securities.select("symbol", "list_date", "delist_date").join(
        coverage, "symbol", "left"
    )
    matched = splittable_join(normalize_requests(requests), listings, ["symbol"])
    requested = clip_to_listing(matched, start, end).drop("start_date", "end_date")
    return ranges_to_fetch(requested, F.col("refetch").eqNullSafe(True)).select(
        "request_id",
        "side",
        "symbol",
        "clipped_start",
        "clipped_end",
        "start_date",
        "end_date",
    )


def join_to_ranges(df: DataFrame, work: DataFrame) -> DataFrame:
    """Inner join daily rows to ranges from `plan_symbol_ranges`, adding their start and end dates.

    If ranges overlap, a row is assigned to the one that starts first.
    """
    effective_start = F.greatest(
        "start_date", F.date_add(ranges.max_preceding_end(["symbol"]), 1)
    )
    disjoint = work.withColumn("_from", effective_start)
    in_range = F.col("event_date").between(F.col("_from"), F.col("end_date"))
    return splittable_join(df, disjoint, ["symbol"], where=in_range).drop("_from")


def _warn_skipped_symbols(skipped: DataFrame) -> None:
    display_text = F.coalesce(
        "symbol", F.substring("symbol_text", 1, _MAX_WARNING_TEXT_LENGTH)
    )
    reason = F.coalesce("reject_reason", F.lit("unknown_symbol"))
    distinct = skipped.select(
        display_text.alias("text"), reason.alias("problem")
    ).distinct()
    examples = distinct.orderBy(F.desc("problem"), "text").take(
        _MAX_WARNING_EXAMPLES + 1
    )
    if examples:
        summary = ", ".join(
            f"{row.text!r} ({row.problem})" for row in examples[:_MAX_WARNING_EXAMPLES]
        )
        suffix = " and more" if len(examples) > _MAX_WARNING_EXAMPLES else ""
        log.warning("skipping requested symbols: %s%s", summary, suffix)
