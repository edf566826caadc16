"""Event studies: market-adjusted stock returns around each type of event."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barvault.market.calendar import number_trading_days, with_day_no
from barvault.market.prices import returns, with_factor


def detect_status_events(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Return `symbol`, `event_date` and `event_kind` for each status change from the previous bar.

    Event kinds are `st_start` and `st_end` for risk warnings, `resumption` for resumed trading, and
    `factor_change` for dividends or splits. A single bar can produce multiple events.
    """

    def lag_column(name: str) -> Column:
        return F.lag(name).over(Window.partitionBy("symbol").orderBy("event_date"))

    conditions = {
        "st_start": F.col("is_st") & ~lag_column("is_st"),
        "st_end": ~F.col("is_st") & lag_column("is_st"),
        "resumption": F.col("is_trading") & ~lag_column("is_trading"),
        "factor_change": F.col("back_adj_factor") != lag_column("back_adj_factor"),
    }
    kinds = F.array_compact(
        F.array(*[F.when(cond, kind) for kind, cond in conditions.items()])
    )
    statuses = with_factor(
        bars.select("symbol", "event_date", "is_st", "is_trading"), factors
    )
    flagged = statuses.withColumn("kinds", kinds)
    return flagged.select(
        "symbol", "event_date", F.explode("kinds").alias("event_kind")
    )


def event_study(
    events: DataFrame,
    bars: DataFrame,
    calendar: DataFrame,
    days_before: int = 10,
    days_after: int = 20,
) -> DataFrame:
    """Aggregate abnormal returns by `event_kind` and `day_offset` (trading days since the event).

    The abnormal return is the stock's return minus the equal-weighted market return. Each row has
    `n_events` (events with a return at that offset), the mean and standard deviation, and
    `cum_abnormal`, the cumulative sum of the means. Events on non-trading days are excluded.
    Missing returns are skipped without shifting offsets. Events with overlapping windows all count.
    """
    trading_days = number_trading_days(calendar)
    daily_returns = with_day_no(
        returns(bars).select("symbol", "event_date", "ret"), trading_days
    )
    # Safe to broadcast: one row per day, regardless of the number of stocks.
    market_returns = F.broadcast(
        daily_returns.groupBy("day_no").agg(F.avg("ret").alias("market"))
    )
    offsets = F.explode(F.sequence(F.lit(-days_before), F.lit(days_after))).alias(
        "day_offset"
    )
    event_days = with_day_no(events, trading_days).select(
        "symbol", "event_kind", "day_no", offsets
    )
    event_days = event_days.withColumn("day_no", F.col("day_no") + F.col("day_offset"))

    abnormal_return = F.col("ret") - F.col("market")
    joined = event_days.join(daily_returns, ["symbol", "day_no"]).join(
        market_returns, "day_no"
    )
    stats = joined.groupBy("event_kind", "day_offset").agg(
        F.count("*").alias("n_events"),
        F.avg(abnormal_return).alias("mean_abnormal"),
        F.stddev_samp(abnormal_return).alias("std_abnormal"),
    )
    cumulative_window = Window.partitionBy("event_kind").orderBy("day_offset")
    return stats.withColumn(
        "cum_abnormal", F.sum("mean_abnormal").over(cumulative_window)
    )
