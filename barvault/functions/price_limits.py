"""Daily price limit rules for the Shanghai, Shenzhen and Beijing exchanges.

Relisting days and the delisting period are not modeled. Their price moves show up as breaches,
which `breach_reason` then distinguishes from likely data errors.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from barvault.session import built_once

# Tolerance for comparing a close price with a limit price.
PRICE_TOLERANCE = 1e-6

# A breach up to this many calendar days before delisting may be the delisting period's first day.
DELISTING_PERIOD_DAYS = 45

# Likely causes of a breach, as they appear in reports.
NEAR_DELISTING = "delisting_period_first_day?"
AFTER_SUSPENSION = "first_trade_after_suspension (relisting?)"
FIRST_DAY = "non_ipo_listing_day1?"
UNEXPLAINED = "unexplained"


@dataclass(frozen=True)
class PriceLimitRule:
    """Price limits, as fractions of `preclose`, for bars that meet all specified conditions.

    `up` and `down` are None when no limit applies. `first_days` counts trading days since listing.
    """

    boards: tuple[str, ...]
    up: float | None = None
    down: float | None = None
    first_days: int | None = None
    listed_from: date | None = None
    traded_from: date | None = None
    traded_before: date | None = None
    st_only: bool = False

    def applies(self) -> Column:
        condition = F.col("board").isin(*self.boards)
        if self.first_days:
            condition &= F.col("listing_day") <= self.first_days
        if self.listed_from:
            condition &= F.col("list_date") >= self.listed_from
        if self.traded_from:
            condition &= F.col("event_date") >= self.traded_from
        if self.traded_before:
            condition &= F.col("event_date") < self.traded_before
        if self.st_only:
            condition &= F.col("is_st")
        return condition


# Effective dates of exchange rule changes.
IPO_BAND_INTRODUCED = date(2014, 6, 13)
CHINEXT_REFORM = date(2020, 8, 24)
MAIN_BOARD_REFORM = date(2023, 4, 10)
ST_LIMIT_WIDENED = date(2026, 7, 6)

_OLDER_BOARDS = ("main", "b_share", "chinext")

# Price limit rules in priority order. The first matching rule applies.
RULES = (
    PriceLimitRule(("bse",), first_days=1),
    PriceLimitRule(("bse",), up=0.30, down=0.30),
    PriceLimitRule(("star",), first_days=5),
    PriceLimitRule(("star",), up=0.20, down=0.20),
    PriceLimitRule(
        ("chinext",),
        first_days=5,
        listed_from=CHINEXT_REFORM,
        traded_from=CHINEXT_REFORM,
    ),
    PriceLimitRule(("chinext",), up=0.20, down=0.20, traded_from=CHINEXT_REFORM),
    PriceLimitRule(("main", "b_share"), first_days=5, listed_from=MAIN_BOARD_REFORM),
    PriceLimitRule(_OLDER_BOARDS, first_days=1, traded_before=IPO_BAND_INTRODUCED),
    PriceLimitRule(_OLDER_BOARDS, up=0.44, down=0.36, first_days=1),
    PriceLimitRule(
        _OLDER_BOARDS, up=0.05, down=0.05, st_only=True, traded_before=ST_LIMIT_WIDENED
    ),
    PriceLimitRule(_OLDER_BOARDS, up=0.10, down=0.10),
)


def has_rules() -> Column:
    """Check whether any rule covers the row's `board`."""
    return F.col("board").isin(
        sorted({board for rule in RULES for board in rule.boards})
    )


@built_once
def rule_number() -> Column:
    """Return the index of the first matching rule in `RULES`, or null for an unknown board.

    Reads `board`, `is_st`, `event_date`, `list_date` and `listing_day`.
    """
    return F.coalesce(
        *[F.when(rule.applies(), index) for index, rule in enumerate(RULES)]
    )


def rule_limits(rule_index: Column) -> dict[str, Column]:
    """Return a rule's limit fractions and asymmetric IPO band flag; all null if it has no limit."""
    up = F.get(F.lit([rule.up for rule in RULES]), rule_index)
    down = F.get(F.lit([rule.down for rule in RULES]), rule_index)
    return {"limit_up_pct": up, "limit_down_pct": down, "is_band": up != down}


def round_to_tick(price: Column) -> Column:
    """Round half-up to 0.01.

    Floating-point error can leave a product just below an exact half cent. `round` would round
    it down, so a small epsilon is added first.
    """
    return F.floor(price * 100 + 0.5 + 1e-9) / 100


def closes_at_limit(limit: str) -> Column:
    """Check whether the close price is within tolerance of the price in the column `limit`."""
    return F.abs(F.col("close_price") - F.col(limit)) <= PRICE_TOLERANCE


def is_breach() -> Column:
    """Check whether the close price is above `limit_up` or below `limit_down`."""
    close = F.col("close_price")
    above_limit = close > F.col("limit_up") + PRICE_TOLERANCE
    below_limit = close < F.col("limit_down") - PRICE_TOLERANCE
    return above_limit | below_limit


def days_to_delist() -> Column:
    """Return calendar days from the bar date to delisting, or null if there is no delist date."""
    return F.datediff("delist_date", "event_date")


def breach_reason() -> Column:
    """Return the most likely cause of a breach, checking the strongest evidence first."""
    return (
        F.when(days_to_delist().between(1, DELISTING_PERIOD_DAYS), NEAR_DELISTING)
        .when(~F.col("prev_trading"), AFTER_SUSPENSION)
        .when(F.col("listing_day") == 1, FIRST_DAY)
        .otherwise(UNEXPLAINED)
    )
