"""History of the data-quality defects opened and cleared by each run.

Auditing the store as of every run would require one scan per run. Instead, the intervals
`[opened_at, cleared_at)` during which each defect was open are derived from the version histories
of all relevant tables, and only the interval endpoints are counted.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barvault.functions import bars as bar
from barvault.ingest.ledger import DAILY_BARS, succeeded
from barvault.operators.joins import splittable_join
from barvault.operators.timeline import with_previous
from barvault.scratch import materialize

MISSING_DAYS = "missing_days"
NON_TRADING_DAY_BARS = "non_trading_day_bars"
_VALUE_CHECKS = {
    "ohlc_inconsistent": bar.is_ohlc_inconsistent,
    "pct_chg_mismatch": bar.is_pct_chg_mismatch,
    "trading_with_zero_volume": bar.traded_without_volume,
}
_BAR_KEY = ["symbol", "event_date"]


def defect_history(
    bars: DataFrame, ledger: DataFrame, securities: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count the defects left open, opened and cleared for each `run_at` and `check_name`.

    The inputs are full version histories, and a run is any distinct `ingested_at` among them. A
    change to any table can open or clear a defect, and a recurring defect is reopened.
    """
    run_times = [
        table.select("ingested_at") for table in (bars, ledger, securities, calendar)
    ]
    checks = F.explode(F.lit([MISSING_DAYS, NON_TRADING_DAY_BARS, *_VALUE_CHECKS]))
    zero_changes = (
        reduce(DataFrame.union, run_times)
        .distinct()
        .select("ingested_at", checks, F.lit(0))
    )
    changes = (
        defect_changes(bars, ledger, securities, calendar)
        .drop(*_BAR_KEY)
        .union(zero_changes)
    )
    run_counts = changes.groupBy("run_at", "check_name").agg(
        F.count_if(F.col("change") > 0).alias("n_opened"),
        F.count_if(F.col("change") < 0).alias("n_cleared"),
    )
    totals = _with_open_count(materialize(run_counts))
    return totals.select("run_at", "check_name", "n_open", "n_opened", "n_cleared")


def defect_changes(
    bars: DataFrame, ledger: DataFrame, securities: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return `change` (1 if opened, -1 if cleared) per bar key, `run_at` and `check_name`."""
    first_ingested = bars.groupBy(_BAR_KEY).agg(F.min("ingested_at").alias("stored_at"))
    days = materialize(
        _build_validity_intervals(calendar, "event_date", "is_trading_day")
    )
    trading_days = days.filter("is_trading_day")
    non_trading_days = days.filter("NOT is_trading_day")

    expected = _get_covered_days(ledger, trading_days).join(
        first_ingested, _BAR_KEY, "left"
    )
    not_stored = _intersect_intervals(
        expected.withColumnRenamed("stored_at", "cleared_at"),
        trading_days,
        "event_date",
    )
    missing = _intersect_intervals(
        not_stored,
        _build_validity_intervals(securities, "symbol", "delist_date"),
        "symbol",
    )
    missing = missing.filter("delist_date IS NULL OR event_date < delist_date")

    stored = first_ingested.selectExpr(
        *_BAR_KEY, "stored_at AS opened_at", "NULL::timestamp_ntz cleared_at"
    )
    return (
        _intervals_to_changes(missing, MISSING_DAYS)
        .unionByName(
            _intervals_to_changes(
                _intersect_intervals(stored, non_trading_days, "event_date"),
                NON_TRADING_DAY_BARS,
            )
        )
        .unionByName(_get_value_defect_changes(bars))
    )


def _build_validity_intervals(
    history: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Build `[since, until)` validity intervals of `value_col` per key. The last is open-ended."""
    versions = history.select(
        key, "ingested_at", F.struct(value_col).alias("state")
    ).distinct()
    lagged = with_previous(versions, [key], "ingested_at", "state")
    until = F.lead("ingested_at").over(Window.partitionBy(key).orderBy("ingested_at"))
    return lagged.filter("NOT state <=> previous").select(
        key, "state.*", F.col("ingested_at").alias("since"), until.alias("until")
    )


def _intersect_intervals(
    defects: DataFrame, intervals: DataFrame, join_key: str
) -> DataFrame:
    """Intersect defect intervals with the validity intervals that share their join key."""
    is_nonempty = "cleared_at IS NULL OR opened_at < cleared_at"
    bounds = {
        "opened_at": F.greatest("opened_at", "since"),
        "cleared_at": F.least("cleared_at", "until"),
    }
    overlaps = splittable_join(
        defects.filter(is_nonempty), intervals, [join_key]
    ).withColumns(bounds)
    return overlaps.filter(is_nonempty).drop("since", "until")


def _get_covered_days(ledger: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Return each stock's covered days ever marked as trading, and when each was first covered.

    Coverage only grows. A day is covered once some load's range starts on or before it and some
    load's range ends on or after it, so all days between two adjacent boundaries share that time.
    """
    loads = ledger.filter((F.col("dataset") == DAILY_BARS) & succeeded())
    starts = loads.selectExpr(
        "log_key AS symbol", "start_date AS day", "ingested_at AS started"
    )
    ends = loads.selectExpr(
        "log_key AS symbol", "end_date + 1 AS day", "ingested_at AS ended"
    )
    boundaries = starts.unionByName(ends, allowMissingColumns=True).dropna(subset="day")
    boundaries = boundaries.groupBy("symbol", "day").agg(
        *[F.min(x).alias(x) for x in ("started", "ended")]
    )

    min_date, max_date = (
        trading_days.agg(agg_fn("event_date")).scalar() for agg_fn in (F.min, F.max)
    )
    symbol_window = Window.partitionBy("symbol")
    following_window = symbol_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranges = boundaries.select(
        "symbol",
        F.greatest("day", min_date).alias("first"),
        F.least(F.min("day").over(following_window) - 1, max_date).alias("last"),
        F.min("started").over(symbol_window.orderBy("day")).alias("started"),
        F.min("ended").over(following_window).alias("ended"),
    )
    covered = (
        ranges.dropna()
        .filter("first <= last")
        .select(
            "symbol",
            F.explode(F.sequence("first", "last")).alias("event_date"),
            F.greatest("started", "ended").alias("opened_at"),
        )
    )
    # Small enough to broadcast: one row per day.
    return covered.join(
        F.broadcast(trading_days.select("event_date").distinct()), "event_date"
    )


def _intervals_to_changes(defects: DataFrame, check_name: str) -> DataFrame:
    """Convert defect intervals to +1/-1 changes. Shared endpoints of adjacent intervals cancel."""
    endpoints = F.expr("stack(2, opened_at, 1, cleared_at, -1) AS (run_at, change)")
    by_run = defects.select(*_BAR_KEY, endpoints).dropna().groupBy(*_BAR_KEY, "run_at")
    net_changes = by_run.agg(
        F.lit(check_name).alias("check_name"), F.sum("change").alias("change")
    )
    return net_changes.filter("change != 0")


def _get_value_defect_changes(bars: DataFrame) -> DataFrame:
    """Compare consecutive versions, only for bars that have ever failed a value check."""
    flags = {
        name: check().eqNullSafe(True).cast("int")
        for name, check in _VALUE_CHECKS.items()
    }
    failed_keys = bars.filter(sum(flags.values()) > 0).select(_BAR_KEY).distinct()
    state = F.struct(*[flag.alias(name) for name, flag in flags.items()]).alias(
        "faults"
    )
    versions = splittable_join(
        bars.select(*_BAR_KEY, "ingested_at", state), failed_keys, _BAR_KEY, "semi"
    )

    def build_change_struct(name: str) -> Column:
        delta = F.col("faults")[name] - F.coalesce(F.col("previous")[name], F.lit(0))
        return F.struct(F.lit(name).alias("check_name"), delta.alias("change"))

    lagged = with_previous(versions.distinct(), _BAR_KEY, "ingested_at", "faults")
    changes = F.inline(F.array(*map(build_change_struct, flags)))
    deltas = lagged.select(*_BAR_KEY, F.col("ingested_at").alias("run_at"), changes)
    return deltas.filter("change != 0")


def _with_open_count(runs: DataFrame) -> DataFrame:
    """Add `n_open`: the intraday running total plus the cumulative total of prior days."""
    runs = runs.withColumn("day", F.col("run_at").cast("date"))
    net_change = F.sum(F.col("n_opened") - F.col("n_cleared"))
    daily_totals = runs.groupBy("check_name", "day").agg(net_change.alias("net"))
    prior_total = F.sum("net").over(
        Window.partitionBy("check_name").orderBy("day")
    ) - F.col("net")
    offsets = F.broadcast(
        daily_totals.select("check_name", "day", prior_total.alias("before"))
    )
    intraday_total = net_change.over(
        Window.partitionBy("check_name", "day").orderBy("run_at")
    )
    return runs.join(offsets, ["check_name", "day"]).withColumn(
        "n_open", F.col("before") + intraday_total
    )
