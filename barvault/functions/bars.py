"""Row-level column expressions for daily bars.

`preclose` is the exchange's reference price for the day. It is already adjusted for dividends and
splits, so returns need neither the previous bar nor an adjustment factor.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")

# Maximum difference, in percentage points, between the vendor's `pct_chg` and the computed value.
PCT_CHG_TOLERANCE = 0.01


def daily_return() -> Column:
    """Compute the daily return, or null if either price is null or `preclose` is zero."""
    return F.try_divide("close_price", "preclose") - 1


def has_return() -> Column:
    """Check whether the stock traded and both `close_price` and `preclose` are positive."""
    return F.col("is_trading") & (F.col("close_price") > 0) & (F.col("preclose") > 0)


def ohlc_violations() -> dict[str, Column]:
    """Return a boolean column for each OHLC consistency violation. Null prices are ignored."""
    max_price = F.greatest(*PRICE_COLUMNS)
    min_price = F.least(*PRICE_COLUMNS)
    violations = {
        "bad_high": F.col("high_price") < max_price,
        "bad_low": F.col("low_price") > min_price,
        "non_positive": min_price <= 0,
    }
    return {
        name: F.coalesce(condition, F.lit(False))
        for name, condition in violations.items()
    }


def is_ohlc_inconsistent() -> Column:
    """Check whether a traded bar has any of the `ohlc_violations`."""
    return F.col("is_trading") & F.greatest(*ohlc_violations().values())


def computed_pct() -> Column:
    """Compute the daily percentage change from the bar's prices."""
    return 100 * daily_return()


def is_pct_chg_mismatch() -> Column:
    """Check whether a traded bar's `pct_chg` disagrees with its prices; null if any is missing."""
    exceeds_tolerance = F.abs(F.col("pct_chg") - computed_pct()) > PCT_CHG_TOLERANCE
    return F.col("is_trading") & (F.col("preclose") > 0) & exceeds_tolerance


def traded_without_volume() -> Column:
    """Check whether a bar is flagged as trading but has zero or null volume."""
    return F.col("is_trading") & (F.coalesce("volume", F.lit(0)) == 0)
