"""Descriptive statistics of returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barvault.functions.bars import has_return
from barvault.market.prices import returns

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def clamp(value: Column, bound: float) -> Column:
    """Clamp `value` to the range [-bound, bound]. The value must not be null."""
    return F.greatest(F.lit(-bound), F.least(F.lit(bound), value))


def return_quantiles(
    bars_df: DataFrame, securities_df: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute the approximate 1st, 50th and 99th return percentiles per board and year.

    The relative rank error is at most `1 / accuracy`.
    """
    percentiles = F.percentile_approx("ret", list(QUANTILES.values()), accuracy)
    quantile_cols = [
        percentiles[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    board_returns_df = returns(bars_df).join(
        securities_df.select("symbol", "board"), "symbol"
    )
    grouped = board_returns_df.groupBy(
        "board", F.year("event_date").alias("event_year")
    )
    return grouped.agg(F.count("*").alias("n_returns"), *quantile_cols)


def trailing_stats(
    adjusted_df: DataFrame, window_size: int = 20, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute momentum and volatility over the last `window_size` traded bars, with no look-ahead."""
    symbol_window = Window.partitionBy("symbol").orderBy("event_date")
    trailing_window = symbol_window.rowsBetween(1 - window_size, Window.currentRow)
    momentum = (
        F.try_divide("close_hfq", F.lag("close_hfq", window_size).over(symbol_window))
        - 1
    )
    has_full_window = F.row_number().over(symbol_window) >= window_size
    return adjusted_df.filter(has_return() & (F.col("back_adj_factor") > 0)).select(
        "symbol",
        "event_date",
        momentum.alias(f"momentum_{window_size}"),
        F.when(has_full_window, F.stddev_samp("ret").over(trailing_window)).alias(
            f"volatility_{window_size}"
        ),
        *keep,
    )


def market_betas(bars_df: DataFrame, min_days: int = 60) -> DataFrame:
    """Fit an OLS regression of each stock's returns on the equal-weighted market return."""

    def has_variance(column_name: str) -> Column:
        return F.min(column_name) < F.max(column_name)

    stock_returns_df = returns(bars_df).select("symbol", "event_date", "ret")
    # Safe to broadcast: one row per day, regardless of the number of stocks.
    market_df = F.broadcast(
        stock_returns_df.groupBy("event_date").agg(F.avg("ret").alias("market"))
    )
    by_symbol = stock_returns_df.join(market_df, "event_date").groupBy("symbol")
    regressions_df = by_symbol.agg(
        F.count("*").alias("n_days"),
        F.when(has_variance("market"), F.regr_slope("ret", "market")).alias("beta"),
        F.when(has_variance("market"), F.regr_intercept("ret", "market")).alias(
            "intercept"
        ),
        F.when(
            has_variance("market") & has_variance("ret"), F.regr_r2("ret", "market")
        ).alias("r_squared"),
    )
    return regressions_df.filter(F.col("n_days") >= min_days)
