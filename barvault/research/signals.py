"""Signal evaluation by information coefficient (IC): rank correlation with forward returns."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barvault.market.calendar import number_trading_days, with_next_day_no


def rank_correlations(
    signals_df: DataFrame,
    calendar: DataFrame,
    signals: Sequence[str],
    horizons: Sequence[int],
) -> DataFrame:
    """Compute the daily Spearman correlation of each signal with each horizon's forward return.

    `signals_df` has `symbol`, `event_date`, a positive `close_hfq` and the `signals` columns.
    Horizons are in trading days. Forward returns use the last close on or before `end_date`, so
    halted and delisted stocks are included. Returns `signal_name`, `horizon`, `event_date`,
    `end_date`, `n_stocks` (stocks with a non-null signal) and `rank_ic`. Ties get their average
    rank, and the correlation is null if either side is constant. Horizons that extend past the
    calendar produce no row.

    Signals and horizons are kept in wide format, so each day's rows are shuffled only once.
    """
    trading_days = number_trading_days(calendar)
    pairs = list(product(signals, horizons))
    window = Window.partitionBy("symbol").orderBy("day_no")
    last_close = F.max_by("close_hfq", "event_date")
    forward_returns = {
        f"ret_{horizon}": last_close.over(window.rangeBetween(0, horizon))
        / F.col("close_hfq")
        - 1
        for horizon in horizons
    }
    ranks = {f"rank_{name}": _average_rank(name, name) for name in signals}
    ranks |= {
        f"rank_{name}_{horizon}": _average_rank(f"ret_{horizon}", name)
        for name, horizon in pairs
    }
    # A close on a non-trading day can end a return period, so it gets the next trading day's number.
    numbered = with_next_day_no(signals_df, trading_days, "event_date", "day_no")
    ranked = numbered.withColumns(forward_returns).withColumns(ranks)

    results = F.array(*[_build_correlation_struct(*pair) for pair in pairs]).alias(
        "results"
    )
    daily_ic = (
        ranked.groupBy("event_date")
        .agg(results)
        .join(F.broadcast(trading_days), "event_date")
    )
    end_dates = trading_days.select(
        F.col("day_no").alias("end_no"), F.col("event_date").alias("end_date")
    )
    return (
        daily_ic.select("event_date", "day_no", F.inline("results"))
        .filter("n_stocks > 0")
        .join(
            F.broadcast(end_dates),
            F.col("day_no") + F.col("horizon") == F.col("end_no"),
        )
        .select(
            "signal_name", "horizon", "event_date", "end_date", "n_stocks", "rank_ic"
        )
    )


def _average_rank(value_col: str, signal: str) -> Column:
    """Rank `value_col` per day, averaging ties. Null-signal rows are excluded and get null."""
    date_window = Window.partitionBy("event_date").orderBy(value_col)
    ties_window = date_window.rangeBetween(Window.currentRow, Window.currentRow)
    rank = (
        F.count(signal).over(date_window) - (F.count(signal).over(ties_window) - 1) / 2
    )
    return F.when(F.col(signal).isNotNull(), rank)


def _build_correlation_struct(signal: str, horizon: int) -> Column:
    x = f"rank_{signal}"
    y = f"rank_{signal}_{horizon}"
    return F.struct(
        F.lit(signal).alias("signal_name"),
        F.lit(horizon).alias("horizon"),
        F.count(signal).alias("n_stocks"),
        F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y))).alias(
            "rank_ic"
        ),
    )
