"""Adjusted prices, risk warnings, suspensions and the SQL views that expose them."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.market import panel, prices, status
from barvault.market.views import register_views
from barvault.plans.defaults import KNOWN_AT
from barvault.sources.store import Store
from barvault.tables import BARS, CALENDAR, FACTORS

# Period views use their start date as the date column.
_VIEW_DATES = {"st_periods": "start_date", "index_membership": "first_seen"}


def daily_bars_adj(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return each bar with its factor, back- and forward-adjusted prices and daily return.

    `start` and `end` filter the bars that are read. Adjustment factors are not filtered by date.
    """
    store = Store(spark, data_dir)
    bars = store.latest(BARS, since=start, until=end)
    return prices.adjusted_bars(bars, store.latest(FACTORS, missing_ok=True))


def filled_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each stock's adjusted close over all trading days from its first to last bar."""
    adjusted = prices.back_adjusted(*_read_bars_and_factors(spark, data_dir))
    return panel.build_filled_panel(adjusted, Store(spark, data_dir).latest(CALENDAR))


def adjusted_bars_as_known_at(
    spark: SparkSession, data_dir: str, known_at: datetime = KNOWN_AT
) -> DataFrame:
    """Return point-in-time adjusted prices as of `known_at`, without look-ahead bias."""
    return prices.adjusted_bars(*_read_bars_and_factors(spark, data_dir, known_at))


def asof_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjustment factor in effect for each bar, with the factor's ex-date."""
    bars_with_factor = prices.with_factor(*_read_bars_and_factors(spark, data_dir))
    return bars_with_factor.select(*BARS.key, "factor_date", "back_adj_factor")


def back_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's back-adjusted OHLC prices, for backtesting."""
    adjusted = prices.back_adjusted(*_read_bars_and_factors(spark, data_dir))
    return adjusted.select(*BARS.key, *prices.BACK_ADJUSTED.values())


def forward_adjusted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and forward-adjusted closes (on the current share basis), for charting."""
    return daily_bars_adj(spark, data_dir).select(*BARS.key, "close_price", "close_qfq")


def weekly_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return back-adjusted weekly bars."""
    return prices.weekly_bars(
        prices.back_adjusted(*_read_bars_and_factors(spark, data_dir))
    )


def st_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each stock was under risk warning."""
    return status.st_periods(Store(spark, data_dir).latest(BARS))


def suspensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which each stock was suspended."""
    return status.suspensions(Store(spark, data_dir).latest(BARS))


def suspension_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each suspension period with its resumption-day return."""
    return status.suspension_periods(Store(spark, data_dir).latest(BARS))


def refresh_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the store's views and summarize each one by querying it by name."""
    view_names = register_views(Store(spark, data_dir))
    return reduce(
        DataFrame.union, [_summarize_view(spark, name) for name in view_names]
    )


def _summarize_view(spark: SparkSession, name: str) -> DataFrame:
    view = spark.sql("SELECT * FROM IDENTIFIER(:name)", {"name": name})
    date_col = _VIEW_DATES.get(name, "event_date")
    symbol = F.col("symbol") if "symbol" in view.columns else F.lit(None)
    symbol_stats = view.groupBy(symbol.alias("symbol")).agg(
        F.count("*").alias("n_rows"),
        F.min(date_col).alias("min_date"),
        F.max(date_col).alias("max_date"),
    )
    return symbol_stats.agg(
        F.lit(name).alias("view_name"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.when(F.lit("symbol" in view.columns), F.count("symbol")).alias("n_symbols"),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
    )


def _read_bars_and_factors(
    spark: SparkSession, data_dir: str, known_at: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    store = Store(spark, data_dir)
    return store.latest(BARS, known_at), store.latest(
        FACTORS, known_at, missing_ok=True
    )
