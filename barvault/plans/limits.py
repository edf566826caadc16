"""Price-limit audit steps, each exposed as a DataFrame."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.functions.price_limits import has_rules
from barvault.market import limits
from barvault.sources.store import Store
from barvault.tables import BARS, CALENDAR, SECURITIES

log = logging.getLogger(__name__)

_FRACTIONS = ("limit_up_pct", "limit_down_pct")
_LIMITS = ("limit_up", "limit_down")


def prev_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading flag of each bar and of the previous bar for the same symbol."""
    flagged_bars = limits.with_prev_trading(Store(spark, data_dir).latest(BARS))
    return flagged_bars.select(*BARS.key, "is_trading", "prev_trading")


def listing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traded bar's trading-day number since listing."""
    listed_bars = _listed_bars(spark, data_dir)
    return listed_bars.select(
        *BARS.key, "board", "list_date", "listing_day", "prev_trading"
    )


def limit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traded bar's limit rule. Bars on unknown boards are dropped with an error log."""
    listed_bars = _listed_bars(spark, data_dir)
    # Check the much smaller securities table first; this almost always avoids an extra bar scan.
    if not Store(spark, data_dir).read(SECURITIES).filter(~has_rules()).isEmpty():
        _log_bars_without_rule(listed_bars.filter(~has_rules()))
    bars_with_limits = limits.with_limits(listed_bars.filter(has_rules()))
    return bars_with_limits.select(
        *BARS.key, "board", "is_st", "listing_day", *_FRACTIONS, "is_band"
    )


def limit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the limit-up and limit-down prices for each bar subject to a price limit."""
    bars_with_limits = _limited_bars(spark, data_dir).dropna(subset="limit_up")
    return bars_with_limits.select(*BARS.key, "preclose", *_LIMITS)


def limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that closed outside their price limits."""
    breaches = limits.breaches(_limited_bars(spark, data_dir))
    price_columns = ("preclose", "close_price")
    return breaches.select(
        *BARS.key, "board", *price_columns, *_FRACTIONS, *_LIMITS, "ret"
    )


def limit_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count limit-up and limit-down closes per day and board."""
    return limits.count_limit_hits(_limited_bars(spark, data_dir))


def classify_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely cause of each breach and the columns used to classify it."""
    breaches = limits.breaches(_limited_bars(spark, data_dir))
    return breaches.select(
        *BARS.key, "listing_day", "prev_trading", "days_to_delist", "reason"
    )


def breach_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checked rows, total breaches and breaches by cause for each board and year."""
    return limits.breach_summary(_limited_bars(spark, data_dir))


def unexplained_breach_examples(
    spark: SparkSession, data_dir: str, count: int = 15
) -> DataFrame:
    """Return up to `count` unexplained breaches, as shown in the quality report."""
    return limits.unexplained_examples(
        limits.breaches(_limited_bars(spark, data_dir)), count
    )


def limit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive limit-up or limit-down closes."""
    return limits.find_limit_streaks(_limited_bars(spark, data_dir))


def _listed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store(spark, data_dir)
    return limits.listed_bars(
        store.latest(BARS), store.latest(SECURITIES), store.latest(CALENDAR)
    )


def _limited_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.with_limits(_listed_bars(spark, data_dir))


def _log_bars_without_rule(bars: DataFrame) -> None:
    count, example = bars.agg(F.count("*"), F.min(F.struct("symbol", "board"))).first()
    if count:
        log.error(
            "%d bars have no limit rule, such as those of %s on board %r",
            count,
            *example
        )
