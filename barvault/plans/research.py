"""Statistics and models on the latest bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.market.prices import back_adjusted, returns
from barvault.operators.joins import broadcast_if_small
from barvault.plans.defaults import MODEL_SPLIT
from barvault.plans.series import daily_bars_adj
from barvault.research import (
    anomalies,
    events,
    momentum,
    outliers,
    peers,
    signals,
    st_risk,
    statistics,
)
from barvault.research.evaluation import area_under_roc, with_auc_metadata
from barvault.scratch import materialized
from barvault.sources.store import Store
from barvault.tables import BARS, CALENDAR, CONSTITUENTS, FACTORS, SECURITIES


def trailing_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum and volatility over a rolling window of 20 traded bars."""
    return statistics.trailing_stats(daily_bars_adj(spark, data_dir))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly returns and turnover for market-wide momentum quintiles."""
    store = Store(spark, data_dir)
    return momentum.quintile_backtest(
        store.latest(BARS),
        store.latest(FACTORS, missing_ok=True),
        store.latest(SECURITIES),
        store.latest(CALENDAR),
    )


def signal_rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rank IC of momentum, volatility and turnover against forward returns.

    Horizons of 1, 5 and 20 trading days are evaluated once the store has bars up to their end date.
    """
    store = Store(spark, data_dir)
    adjusted = returns(
        back_adjusted(store.latest(BARS), store.latest(FACTORS, missing_ok=True))
    )
    rank_ic = signals.rank_correlations(
        statistics.trailing_stats(adjusted, keep=["close_hfq", "turnover_pct"]),
        store.latest(CALENDAR),
        signals=["momentum_20", "volatility_20", "turnover_pct"],
        horizons=[1, 5, 20],
    )
    return rank_ic.filter(
        F.col("end_date") <= store.read(BARS).agg(F.max("event_date")).scalar()
    )


def event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-adjusted returns around risk warnings, resumptions and corporate actions."""
    store = Store(spark, data_dir)
    status_events = events.detect_status_events(
        store.latest(BARS), store.latest(FACTORS, missing_ok=True)
    )
    return events.event_study(status_events, store.latest(BARS), store.latest(CALENDAR))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's beta to the equal-weight market."""
    return statistics.market_betas(Store(spark, data_dir).latest(BARS))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate tail quantiles and the median of daily returns per board and year."""
    store = Store(spark, data_dir)
    return statistics.return_quantiles(store.latest(BARS), store.latest(SECURITIES))


def clipped_return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's return outliers by iterative sigma clipping at four standard deviations."""
    return outliers.find_sigma_clipped_outliers(Store(spark, data_dir).latest(BARS))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each index's current members into connected components by strong return correlation."""
    store = Store(spark, data_dir)
    return peers.comovement_groups(store.latest(BARS), store.read(CONSTITUENTS))


def trading_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into three peer groups by volatility and turnover."""
    return peers.style_clusters(Store(spark, data_dir).latest(BARS))


def st_risk_model(
    spark: SparkSession, data_dir: str, split: date = MODEL_SPLIT
) -> DataFrame:
    """Predict the probability of an upcoming risk warning for bars on or after `split`.

    Trains on earlier bars and reports the ROC AUC on the scored bars.
    """
    backtest = st_risk.backtest(Store(spark, data_dir).latest(BARS), split)
    return with_auc_metadata(backtest.scores, coming_warnings=backtest.auc)


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for valid bar versions and rank all latest versions for review.

    Reports the ROC AUC for detecting later-corrected versions and for detecting return outliers.
    """
    store = Store(spark, data_dir)
    valid_bars = anomalies.filter_valid_bars(
        store.read(BARS),
        store.latest(FACTORS, missing_ok=True),
        store.latest(SECURITIES),
        store.latest(CALENDAR, missing_ok=True),
    )
    scores = anomalies.score_anomalies(valid_bars)
    return_outliers = broadcast_if_small(
        outliers.find_sigma_clipped_outliers(store.latest(BARS))
    )
    latest = scores.filter("is_latest").join(return_outliers, list(BARS.key), "left")
    with materialized(
        latest.selectExpr("score", "round_no IS NOT NULL AS label")
    ) as labeled:
        return with_auc_metadata(
            scores,
            corrected_versions=area_under_roc(
                scores.withColumn("label", F.col("was_corrected"))
            ),
            outlying_returns=area_under_roc(labeled),
        )
