"""Dividend- and split-adjusted prices, and daily returns.

Historical back-adjusted prices (`_hfq`) never change, so they are safe for backtests.
The forward-adjusted close (`close_qfq`) is restated by every new corporate action.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.functions.bars import PRICE_COLUMNS, daily_return, has_return
from barvault.functions.times import week_start
from barvault.operators.asof import asof_day

BACK_ADJUSTED = {
    price_col: price_col.replace("_price", "_hfq") for price_col in PRICE_COLUMNS
}


def with_factor(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Add the cumulative adjustment factor as of each bar's date, and its ex-date `factor_date`.

    The factor defaults to 1 before a stock's first ex-date and when the matched factor is null.
    """
    factor_history = factors.select("symbol", "event_date", "back_adj_factor")
    matched = asof_day(bars, factor_history, ["symbol"], "event_date", into="_factor")
    return matched.select(
        *bars.columns,
        F.col("_factor.event_date").alias("factor_date"),
        F.coalesce("_factor.back_adj_factor", F.lit(1.0)).alias("back_adj_factor"),
    )


def back_adjusted(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Apply `with_factor` and add a back-adjusted column for each price column in `bars`."""
    price_cols = [name for name in PRICE_COLUMNS if name in bars.columns]
    adjusted = {
        BACK_ADJUSTED[name]: F.col(name) * F.col("back_adj_factor")
        for name in price_cols
    }
    return with_factor(bars, factors).withColumns(adjusted)


def adjusted_bars(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Return every bar with its factor, back- and forward-adjusted prices and daily return."""
    latest_factors = (
        factors.dropna(subset="back_adj_factor")
        .groupBy("symbol")
        .agg(F.max_by("back_adj_factor", "event_date").alias("newest_factor"))
    )
    close_qfq = F.try_divide("close_hfq", F.coalesce("newest_factor", F.lit(1.0)))
    adjusted = back_adjusted(bars, factors).join(latest_factors, "symbol", "left")
    return adjusted.select(
        "symbol",
        "event_date",
        "is_trading",
        "is_st",
        "volume",
        "amount",
        *PRICE_COLUMNS,
        "preclose",
        "back_adj_factor",
        *BACK_ADJUSTED.values(),
        close_qfq.alias("close_qfq"),
        daily_return().alias("ret"),
    )


def weekly_bars(adjusted: DataFrame) -> DataFrame:
    """Resample the traded rows of `adjusted_bars` to Monday-to-Sunday weeks, skipping nulls."""

    def date_if_not_null(price_col: str) -> Column:
        return F.when(F.col(price_col).isNotNull(), F.col("event_date"))

    week = week_start(F.col("event_date")).alias("week_start")
    by_week = adjusted.filter("is_trading").groupBy("symbol", week)
    return by_week.agg(
        F.max("event_date").alias("last_date"),
        F.count("*").alias("n_days"),
        F.min_by("open_hfq", date_if_not_null("open_hfq")).alias("open_hfq"),
        F.max("high_hfq").alias("high_hfq"),
        F.min("low_hfq").alias("low_hfq"),
        F.max_by("close_hfq", date_if_not_null("close_hfq")).alias("close_hfq"),
        F.sum("volume").alias("volume"),
        F.sum("amount").alias("amount"),
    )


def returns(bars: DataFrame) -> DataFrame:
    """Filter to traded bars with valid prices and add the daily return as `ret`."""
    return bars.filter(has_return()).withColumn("ret", daily_return())
