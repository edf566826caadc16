"""Price-limit audit.

The audit is a pipeline in which each step adds columns: `listed_bars`, then `with_limits`, then
any of the reports below. Spark prunes the steps whose columns a report does not use.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barvault.functions import price_limits as rules
from barvault.functions.bars import daily_return
from barvault.market.calendar import number_trading_days, with_day_no, with_next_day_no
from barvault.operators.columns import with_columns_once
from barvault.operators.runs import runs_by_label

# Columns needed to review a breach manually.
EXAMPLE_COLUMNS = (
    "symbol",
    "sec_name",
    "board",
    "event_date",
    "is_st",
    "listing_day",
    "preclose",
    "close_price",
    "limit_up_pct",
    "limit_down_pct",
)


def with_prev_trading(bars: DataFrame) -> DataFrame:
    """Add `prev_trading`: whether the stock's previous bar traded, or null for its first bar."""
    window = Window.partitionBy("symbol").orderBy("event_date")
    return bars.withColumn("prev_trading", F.lag("is_trading").over(window))


def listings(securities: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Return the securities that have a first trading day, with its number as `first_day_no`.

    The calendar should cover the earliest listing: a stock listed before the calendar starts is
    assigned the calendar's first trading day.
    """
    security_info = securities.select(
        "symbol", "sec_name", "board", "list_date", "delist_date"
    )
    return with_next_day_no(
        security_info, trading_days, on="list_date", into="first_day_no"
    )


def with_listing_day(
    bars: DataFrame, listings_df: DataFrame, trading_days: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join traded bars to the trading days and `listings`, adding a 1-based `listing_day`."""
    traded = with_day_no(bars.filter("is_trading"), trading_days, how).join(
        listings_df, "symbol", how
    )
    return traded.withColumn("listing_day", F.col("day_no") - F.col("first_day_no") + 1)


def listed_bars(
    bars: DataFrame, securities: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the auditable bars, with security attributes, `listing_day` and `prev_trading`."""
    trading_days = number_trading_days(calendar)
    return with_listing_day(
        with_prev_trading(bars), listings(securities, trading_days), trading_days
    )


def with_limits(listed_bars_df: DataFrame) -> DataFrame:
    """Add the applicable limits, as fractions and as the prices `limit_up` and `limit_down`.

    All are null on days without price limits and for unknown boards. The prices are also null
    unless `preclose` is positive.
    """
    base_price = F.when(F.col("preclose") > 0, F.col("preclose"))
    limit_prices = {
        "limit_up": rules.round_to_tick(base_price * (1 + F.col("limit_up_pct"))),
        "limit_down": rules.round_to_tick(base_price * (1 - F.col("limit_down_pct"))),
    }
    bars_with_rule = with_columns_once(listed_bars_df, {"_rule": rules.rule_number()})
    return (
        bars_with_rule.withColumns(rules.rule_limits(F.col("_rule")))
        .withColumns(limit_prices)
        .drop("_rule")
    )


def breaches(bars_with_limits: DataFrame) -> DataFrame:
    """Return bars that closed outside their limits, with `ret`, `days_to_delist` and `reason`."""
    return bars_with_limits.filter(rules.is_breach()).withColumns(
        {
            "ret": daily_return(),
            "days_to_delist": rules.days_to_delist(),
            "reason": rules.breach_reason(),
        }
    )


def limit_hit_aggregates() -> list[Column]:
    """Return aggregate expressions that count limit-up and limit-down closes."""
    return [
        F.count_if(rules.closes_at_limit("limit_up")).alias("limit_up_closes"),
        F.count_if(rules.closes_at_limit("limit_down")).alias("limit_down_closes"),
    ]


def count_limit_hits(bars_with_limits: DataFrame) -> DataFrame:
    """Count the bars subject to limits and those that closed at a limit, per day and board."""
    eligible_bars = bars_with_limits.dropna(subset=["limit_up", "close_price"])
    grouped = eligible_bars.groupBy("event_date", "board")
    return grouped.agg(F.count("*").alias("limited_bars"), *limit_hit_aggregates())


def breach_summary(bars_with_limits: DataFrame) -> DataFrame:
    """Count checked rows (including no-limit days) and breaches by reason, per board and year."""
    reasons = {
        "near_delisting": rules.NEAR_DELISTING,
        "after_suspension": rules.AFTER_SUSPENSION,
        "first_day": rules.FIRST_DAY,
        "unexplained": rules.UNEXPLAINED,
    }
    classified = bars_with_limits.withColumn(
        "reason", F.when(rules.is_breach(), rules.breach_reason())
    )
    return classified.groupBy("board", F.year("event_date").alias("event_year")).agg(
        F.count("*").alias("checked_rows"),
        F.count("reason").alias("breaches"),
        *[
            F.count_if(F.col("reason") == reason).alias(name)
            for name, reason in reasons.items()
        ],
    )


def unexplained_examples(breaches_df: DataFrame, count: int = 15) -> DataFrame:
    """Return the first `count` unexplained `breaches`, ordered by symbol and date.

    `ret` is rounded to four decimal places.
    """
    ret = (F.rint(daily_return() * 10000) / 10000).alias("ret")
    unexplained = breaches_df.filter(F.col("reason") == rules.UNEXPLAINED)
    examples = unexplained.select(*EXAMPLE_COLUMNS, ret, "reason")
    return examples.orderBy("symbol", "event_date").limit(count)


def find_limit_streaks(bars_with_limits: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of at least `min_days` traded days that closed at the same limit.

    During a streak, orders on one side of the market are unlikely to fill.
    """
    direction = F.when(rules.closes_at_limit("limit_up"), "up").when(
        rules.closes_at_limit("limit_down"), "down"
    )
    first_listing_day = F.min("listing_day").alias("start_listing_day")
    streaks = runs_by_label(
        bars_with_limits, ["symbol"], direction, "event_date", first_listing_day
    )
    return streaks.filter(F.col("n_days") >= min_days).select(
        "symbol",
        "start_date",
        "end_date",
        F.col("label").alias("direction"),
        "n_days",
        "start_listing_day",
    )
