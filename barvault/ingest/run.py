"""Run metadata and default request dates."""

import secrets
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from barvault.functions.times import to_naive_utc, utc_now

# First trading day of the Shanghai exchange. The calendar and factors require the full history.
MARKET_OPEN_DATE = date(1990, 12, 19)

# Default start date for loading bars and index constituents.
DEFAULT_START = date(2015, 1, 1)


@dataclass(frozen=True)
class Run:
    """One execution of one or more loads. `time` is used as `ingested_at` for the stored rows."""

    time: datetime = field(default_factory=utc_now)
    run_id: str = field(default_factory=lambda: secrets.token_hex(6))

    @property
    def last_final_day(self) -> date:
        """The default end date: the previous UTC day, since the run date's bar may still change."""
        return to_naive_utc(self.time).date() - timedelta(days=1)
