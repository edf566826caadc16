"""Single-pass aggregation of all value checks on the latest bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barvault.functions import bars as bar
from barvault.functions import price_limits
from barvault.market import limits
from barvault.market.calendar import closed_days, number_trading_days, with_day_no
from barvault.quality.bars import status_conditions
from barvault.tables import BARS


def aggregate_bar_counts(
    bars: DataFrame, securities: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate bar counts by price-limit breach `reason`, which is null for most bars.

    Unexplained breaches keep their row-level detail in `unexplained`, so collecting examples needs
    no second pass. The other functions in this module roll up these counts.
    """
    reason = F.when(price_limits.is_breach(), price_limits.breach_reason())
    example = F.when(
        F.col("reason") == price_limits.UNEXPLAINED, F.struct(*limits.EXAMPLE_COLUMNS)
    )
    classified_bars = _enrich_bars(bars, securities, calendar).withColumn(
        "reason", reason
    )
    return classified_bars.groupBy("reason", example.alias("unexplained")).agg(
        F.count("*").alias("n_bars"),
        F.min("event_date").alias("min_event_date"),
        F.max("event_date").alias("max_event_date"),
        F.count_if(F.col("prev_date") == F.col("event_date")).alias("duplicate_keys"),
        *[F.count_if(F.isnull(name)).alias(f"null_{name}") for name in BARS.content],
        *[
            F.count_if(condition).alias(name)
            for name, condition in _conditions().items()
        ],
        F.count("listing_day").alias("price_limit_checked_rows"),
        *limits.limit_hit_aggregates(),
    )


def profile_bars(counts: DataFrame) -> DataFrame:
    """Return one row with the bar count, date range, duplicate key count and map of null counts."""
    null_counts = F.array(*[F.sum(f"null_{name}") for name in BARS.content])
    return counts.agg(
        F.sum("n_bars").alias("rows"),
        F.min("min_event_date").alias("min_event_date"),
        F.max("max_event_date").alias("max_event_date"),
        *_sum_columns("duplicate_keys"),
        F.map_from_arrays(F.lit(BARS.content), null_counts).alias("nulls"),
    ).withColumn("nulls", F.map_filter("nulls", lambda _, count: count > 0))


def summarize_checks(counts: DataFrame) -> DataFrame:
    """Return one row with the stock count and the bar count for each status and violation."""
    return counts.agg(*_sum_columns(*_conditions()))


def summarize_limit_audit(counts: DataFrame) -> DataFrame:
    """Return a one-row summary of the price-limit audit, or no rows if no bars were checked."""
    totals = counts.agg(
        F.sum(F.when(F.col("reason").isNotNull(), F.col("n_bars"))).alias(
            "price_limit_breaches"
        ),
        F.count("unexplained").alias("price_limit_unexplained"),
        *_sum_columns(
            "price_limit_checked_rows", "limit_up_closes", "limit_down_closes"
        ),
    )
    return totals.filter("price_limit_checked_rows > 0")


def count_breaches_by_reason(counts: DataFrame) -> DataFrame:
    """Sum `n_bars` for each non-null breach `reason`."""
    return counts.dropna(subset="reason").groupBy("reason").agg(*_sum_columns("n_bars"))


def _enrich_bars(
    bars: DataFrame, securities: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add previous-bar and calendar columns, plus price limits for bars that can be audited."""
    trading_days = number_trading_days(calendar)
    non_trading_days = closed_days(calendar).withColumn("is_closed", F.lit(True))
    prev_date = F.lag("event_date").over(
        Window.partitionBy("symbol").orderBy("event_date")
    )
    listing_day = F.when(
        F.col("is_trading"), F.col("day_no") - F.col("first_day_no") + 1
    )
    enriched = (
        with_day_no(
            limits.with_prev_trading(bars).withColumn("prev_date", prev_date),
            trading_days,
            "left",
        )
        .join(F.broadcast(non_trading_days), "event_date", "left")
        .join(limits.listings(securities, trading_days), "symbol", "left")
        .withColumn("listing_day", listing_day)
    )
    # Bars with a null board get no price limits.
    board = F.when(F.col("listing_day").isNotNull(), F.col("board"))
    return limits.with_limits(enriched.withColumn("board", board))


def _conditions() -> dict[str, Column]:
    return status_conditions() | {
        "symbols": F.col("prev_date").isNull(),
        "bars_on_non_trading_days": F.col("is_closed"),
        "ohlc_inconsistent": bar.is_ohlc_inconsistent(),
        "pct_chg_mismatch": bar.is_pct_chg_mismatch(),
    }


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
