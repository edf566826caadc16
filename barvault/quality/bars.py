"""Checks on the values of daily bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barvault.functions import bars as bar
from barvault.market.calendar import closed_days
from barvault.market.prices import with_factor

# 1.5 ticks, to allow for rounding error in the close and the adjustment factors.
PRECLOSE_TOLERANCE = 0.015


def status_conditions() -> dict[str, Column]:
    """Return the bar status conditions to count, keyed by metric name."""
    return {
        "suspended_days": ~F.col("is_trading"),
        "st_days": F.col("is_st"),
        "trading_with_zero_volume": bar.traded_without_volume(),
    }


def count_bars_by_status(bars: DataFrame) -> DataFrame:
    """Count each stock's bars, in total and for each of the `status_conditions`."""
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in status_conditions().items()
    ]
    return bars.groupBy("symbol").agg(F.count("*").alias("n_bars"), *counts)


def find_bars_on_closed_days(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return bars dated on days that the calendar marks as non-trading."""
    return bars.join(F.broadcast(closed_days(calendar)), "event_date", "semi")


def ohlc_inconsistent(bars: DataFrame) -> DataFrame:
    """Return traded bars with inconsistent OHLC prices, with a flag for each violation."""
    violation_flags = [
        condition.alias(name) for name, condition in bar.ohlc_violations().items()
    ]
    inconsistent = bars.filter(bar.is_ohlc_inconsistent())
    return inconsistent.select(
        "symbol", "event_date", *bar.PRICE_COLUMNS, *violation_flags
    )


def pct_chg_mismatch(bars: DataFrame) -> DataFrame:
    """Return traded bars whose `pct_chg` does not match the value computed from their prices."""
    output_cols = ["symbol", "event_date", "preclose", "close_price", "pct_chg"]
    mismatched = bars.filter(bar.is_pct_chg_mismatch())
    return mismatched.select(*output_cols, bar.computed_pct().alias("computed_pct"))


def with_expected_preclose(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Add `expected_preclose`, derived from the previous close and the adjustment factors.

    It is null unless the previous close and both factors are positive.
    """
    window = Window.partitionBy("symbol").orderBy("event_date")
    factor = F.col("back_adj_factor")
    prev_close = F.lag("close_price").over(window)
    prev_factor = F.lag(factor).over(window)
    has_valid_inputs = (prev_close > 0) & (prev_factor > 0) & (factor > 0)
    return with_factor(bars, factors).withColumns(
        {
            "prev_date": F.lag("event_date").over(window),
            "expected_preclose": F.when(
                has_valid_inputs, prev_close * prev_factor / factor
            ),
            "factor_changed": prev_factor != factor,
        }
    )


def is_preclose_mismatch() -> Column:
    """Check whether a positive `preclose` differs from `expected_preclose` beyond the tolerance."""
    abs_diff = F.abs(F.col("preclose") - F.col("expected_preclose"))
    return (F.col("preclose") > 0) & (abs_diff > PRECLOSE_TOLERANCE)


def find_preclose_mismatches(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Return bars where a missing or incorrect factor would cause a jump in adjusted prices."""
    mismatched = with_expected_preclose(bars, factors).filter(is_preclose_mismatch())
    return mismatched.select(
        "symbol",
        "event_date",
        "prev_date",
        "preclose",
        "expected_preclose",
        "factor_changed",
    )


def with_listing_problem(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Add the security's `board`, and a `problem` code for bars outside a known listing period."""
    listings = securities.select("symbol", "board", "list_date", "delist_date")
    problem = (
        F.when(F.col("_is_known").isNull(), "no_security")
        .when(F.col("list_date").isNull(), "no_list_date")
        .when(F.col("event_date") < F.col("list_date"), "before_listing")
        .when(F.col("event_date") > F.col("delist_date"), "after_delisting")
    )
    joined = bars.join(listings.withColumn("_is_known", F.lit(True)), "symbol", "left")
    return joined.select(*bars.columns, "board", problem.alias("problem"))


def summarize_listing_problems(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Summarize bars outside a known listing period, by stock and problem."""
    invalid_bars = with_listing_problem(bars, securities).dropna(subset="problem")
    return invalid_bars.groupBy("symbol", "problem").agg(
        F.count("*").alias("n_bars"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
