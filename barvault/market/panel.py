"""Stock panel aligned to the trading calendar, so other daily data can be joined without gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barvault.market.calendar import number_trading_days, with_day_no


def build_filled_panel(adjusted: DataFrame, calendar: DataFrame) -> DataFrame:
    """Expand back-adjusted bars to one row per stock and trading day, from first bar to last.

    `day_status` is 'traded', 'suspended' or 'missing'. The last valid close is forward-filled,
    with its `price_date` and its age in trading days as `stale_days`. Values are never
    back-filled, and bars on non-trading days are ignored.
    """
    trading_days = number_trading_days(calendar)
    window = Window.partitionBy("symbol").orderBy("event_date")
    has_valid_price = (
        F.col("is_trading")
        & (F.col("close_price") > 0)
        & (F.col("back_adj_factor") > 0)
    )
    price = F.when(has_valid_price, F.struct("event_date", "day_no", "close_hfq"))
    bars = with_day_no(adjusted, trading_days).select(
        "symbol",
        "is_st",
        F.col("day_no").alias("bar_no"),
        F.when(F.col("is_trading"), "traded")
        .otherwise("suspended")
        .alias("bar_status"),
        F.last(price, ignorenulls=True).over(window).alias("price"),
        F.coalesce(F.lead("day_no").over(window) - 1, "day_no").alias("holds_until"),
    )
    filled = bars.withColumn("day_no", F.explode(F.sequence("bar_no", "holds_until")))
    return filled.join(F.broadcast(trading_days), "day_no").selectExpr(
        "symbol",
        "event_date",
        "if(day_no = bar_no, bar_status, 'missing') AS day_status",
        "is_st",
        "price.event_date AS price_date",
        "price.close_hfq",
        "day_no - price.day_no AS stale_days",
    )
