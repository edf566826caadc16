"""Weekly momentum quintile backtest, free of look-ahead and survivorship bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barvault.functions.times import week_start
from barvault.market import limits
from barvault.market.calendar import number_trading_days, with_next_day_no
from barvault.market.prices import adjusted_bars
from barvault.research.statistics import trailing_stats

N_GROUPS = 5
_LIMIT_TOLERANCE = 1e-6


def quintile_backtest(
    bars: DataFrame, factors: DataFrame, securities: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute stock count, turnover, return and compounded value per week and momentum quintile.

    Portfolios rebalance on each week's last trading day, excluding stocks with a risk warning and
    those that closed limit-up and could not be bought. Stocks that stop trading keep their last price.
    """
    rebalance_days = number_trading_days(_get_rebalance_days(calendar))
    symbol_window = Window.partitionBy("symbol").orderBy("week_no")
    prev_holding = F.lag(F.array(F.col("week_no") + 1, "quintile")).over(symbol_window)
    holdings = _with_quintile(
        _get_tradable_stocks(bars, factors, securities, calendar, rebalance_days)
    ).withColumn(
        "has_entered", ~prev_holding.eqNullSafe(F.array("week_no", "quintile"))
    )
    stats = holdings.groupBy("start_date", "quintile", "end_date").agg(
        F.count("*").alias("n_stocks"),
        F.count_if("has_entered").alias("n_entered"),
        F.avg("ret").alias("mean_ret"),
    )
    cumulative_window = Window.partitionBy("quintile").orderBy("start_date")
    return stats.withColumn(
        "net_value", F.product(1 + F.col("mean_ret")).over(cumulative_window)
    )


def _get_rebalance_days(calendar: DataFrame) -> DataFrame:
    """Return a calendar containing only the last trading day of each week."""
    week = week_start(F.col("event_date"))
    by_week = calendar.filter("is_trading_day").groupBy(week, "is_trading_day")
    return by_week.agg(F.max("event_date").alias("event_date"))


def _get_tradable_stocks(
    bars: DataFrame,
    factors: DataFrame,
    securities: DataFrame,
    calendar: DataFrame,
    rebalance_days: DataFrame,
) -> DataFrame:
    """Return stocks tradable at the start of each complete holding period, with their returns."""
    passthrough_cols = ["close_hfq", "close_price", "preclose", "is_st", "is_trading"]
    rolling_stats = trailing_stats(adjusted_bars(bars, factors), keep=passthrough_cols)
    holding_window = Window.partitionBy("symbol").orderBy("week_no").rangeBetween(0, 1)
    exit_price = F.max_by("close_hfq", "event_date").over(holding_window)
    forward_returns = with_next_day_no(
        rolling_stats, rebalance_days, on="event_date", into="week_no"
    ).withColumn("ret", F.try_divide(exit_price, "close_hfq") - 1)
    last_bar_date = bars.agg(F.max("event_date")).scalar()
    periods = rebalance_days.selectExpr(
        "prev_day AS start_date", "event_date AS end_date"
    )
    periods = F.broadcast(periods.filter(F.col("end_date") <= last_bar_date))
    entry_bars = forward_returns.join(
        periods, F.col("event_date") == F.col("start_date")
    )

    trading_days = number_trading_days(calendar)
    candidates = limits.with_listing_day(
        entry_bars, limits.listings(securities, trading_days), trading_days, how="left"
    )
    limit_up_gap = F.when(
        F.col("listing_day").isNotNull(), F.col("limit_up") - F.col("close_price")
    )
    can_buy = ~F.col("is_st") & F.coalesce(limit_up_gap > _LIMIT_TOLERANCE, F.lit(True))
    return limits.with_limits(candidates).filter(can_buy).dropna(subset="momentum_20")


def _with_quintile(tradable_stocks: DataFrame) -> DataFrame:
    """Assign momentum quintiles. Each date has one row per stock, so its sort fits in one task."""
    date_window = Window.partitionBy("start_date")
    rank = F.row_number().over(date_window.orderBy("momentum_20", "symbol")) - 1
    quintile = F.floor(N_GROUPS * rank / F.count("*").over(date_window)) + 1
    return tradable_stocks.withColumn("quintile", quintile.cast("int"))
