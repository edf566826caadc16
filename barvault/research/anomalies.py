"""Anomaly detection for bars that pass rule-based checks but are atypical for their stock.

Each bar's features are standardized per stock. A covariance matrix is then estimated per board, and
each bar is scored by its Mahalanobis distance. Every stored version is scored on its own values, so
versions that the vendor later corrected can be used to evaluate how well the score detects bad
data. Price moves explained by market rules are clipped, so they can score as unusual but never as
extreme.
"""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.functions import bars as bar
from barvault.functions.price_limits import closes_at_limit, has_rules, is_breach
from barvault.market import limits
from barvault.market.calendar import closed_days, number_trading_days
from barvault.operators.columns import with_columns_once
from barvault.operators.joins import broadcast_if_small, splittable_join
from barvault.operators.ranking import with_rank
from barvault.operators.sieve import BroadcastBloomFilter
from barvault.operators.versions import keep_last
from barvault.quality import bars as checks
from barvault.research.statistics import clamp
from barvault.scratch import materialize, materialized
from barvault.tables import BARS

FEATURES = ("move", "opening_gap", "wicks", "activity", "average_price", "float_shares")

# Features are on a log scale. Variation below 0.5% is rounding noise, even for a very stable stock.
MIN_SCALE = 0.005

# Clip scaled features to this magnitude during training so that anomalies do not skew the baseline.
TRAINING_CLIP_LIMIT = 4.0

# Added to the covariance diagonal to keep the matrix invertible when a feature has zero variance.
RIDGE = 0.1

_FEATURE_PAIRS = list(combinations_with_replacement(FEATURES, 2))
_VERSION_COLUMNS = [*BARS.key, "ingested_at", "is_latest", "was_corrected"]


def filter_valid_bars(
    history: DataFrame, factors: DataFrame, securities: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return traded bar versions that would pass all rule-based checks if they were the latest.

    Adds `is_latest` and `was_corrected` (the latest version has a different, positive volume).
    """
    flagged = checks.with_listing_problem(
        _get_flagged_versions(history, factors), broadcast_if_small(securities)
    )
    violations = [
        bar.is_ohlc_inconsistent(),
        bar.is_pct_chg_mismatch(),
        bar.traded_without_volume(),
        F.col("is_preclose_mismatch"),
        F.col("problem").isNotNull(),
    ]
    valid_bars = flagged.filter(F.col("is_trading") & ~F.greatest(*violations))
    open_day_bars = valid_bars.join(
        F.broadcast(closed_days(calendar)), "event_date", "anti"
    )

    trading_days = number_trading_days(calendar)
    listings = broadcast_if_small(
        limits.listings(securities, trading_days).drop("board")
    )
    bars_with_limits = limits.with_limits(
        limits.with_listing_day(open_day_bars, listings, trading_days, how="left")
    )
    return bars_with_limits.filter(~is_breach().eqNullSafe(True))


def compute_features(valid_bars: DataFrame) -> DataFrame:
    """Compute `FEATURES` per version, null if unknown. Boards without limit rules are pooled."""
    board = F.when(has_rules(), F.col("board")).otherwise("other").alias("board")
    # New listings have no price limit, and a close exactly at the limit is assumed to be genuine.
    is_at_limit = closes_at_limit("limit_up") | closes_at_limit("limit_down")
    is_explained = ~F.col("is_band").eqNullSafe(False) | is_at_limit
    feature_cols = [expr.alias(name) for name, expr in _feature_expressions().items()]
    return valid_bars.select(
        *_VERSION_COLUMNS,
        board,
        is_explained.eqNullSafe(True).alias("is_lawful"),
        *feature_cols,
    )


def scale(features_df: DataFrame) -> DataFrame:
    """Standardize `compute_features` output per stock, using statistics from latest versions."""

    def with_means(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
        means = [F.avg(expr).alias(name) for name, expr in exprs.items()]
        symbol_means = (
            df.filter("is_latest AND NOT is_lawful").groupBy("symbol").agg(*means)
        )
        return splittable_join(df, broadcast_if_small(symbol_means), ["symbol"], "left")

    def scale_feature(name: str) -> Column:
        # Scaled mean absolute deviation: equals stddev for normal data, but more outlier-robust.
        robust_std = F.col(f"{name}_spread") * math.sqrt(math.pi / 2)
        return F.coalesce(
            F.col(name) / F.greatest(robust_std, F.lit(MIN_SCALE)), F.lit(0.0)
        )

    means_df = with_means(
        features_df, {f"{name}_centre": F.col(name) for name in FEATURES}
    )
    centred_df = means_df.withColumns(
        {name: F.col(name) - F.col(f"{name}_centre") for name in FEATURES}
    )
    spread_df = with_means(
        centred_df, {f"{name}_spread": F.abs(name) for name in FEATURES}
    )
    scaled_cols = {name: scale_feature(name) for name in FEATURES}
    clipped_cols = {
        name: F.when(
            F.col("is_lawful"), clamp(F.col(name), TRAINING_CLIP_LIMIT)
        ).otherwise(F.col(name))
        for name in ("move", "opening_gap")
    }
    scaled_df = (
        spread_df.withColumns(scaled_cols)
        .withColumns(clipped_cols)
        .select(features_df.columns)
    )
    # If fused with downstream scoring, the generated method would be too large for the JVM to compile.
    return with_columns_once(scaled_df, {name: F.col(name) for name in FEATURES})


def fit(scaled_df: DataFrame) -> dict[str, list[float]]:
    """Estimate feature covariance for each of the few boards and return weights for `score`."""
    clipped = {name: clamp(F.col(name), TRAINING_CLIP_LIMIT) for name in FEATURES}
    products = [
        F.when(F.col("is_latest"), clipped[a] * clipped[b]) for a, b in _FEATURE_PAIRS
    ]
    moments = F.array(*[F.coalesce(F.avg(product), F.lit(0.0)) for product in products])
    rows = scaled_df.groupBy("board").agg(moments).collect()
    return {board: _weights(board_moments) for board, board_moments in rows}


def score(scaled_df: DataFrame, model: dict[str, list[float]]) -> DataFrame:
    """Compute each bar's per-board Mahalanobis distance and most extreme feature (`top_measure`)."""
    by_board = [
        F.when(F.col("board") == board, F.lit(coeffs))
        for board, coeffs in model.items()
    ]
    weights = F.coalesce(*by_board, F.lit(None).cast("array<double>"))
    terms = [
        F.col("_weights")[i] * F.col(a) * F.col(b)
        for i, (a, b) in enumerate(_FEATURE_PAIRS)
    ]
    max_abs_value = F.greatest(*[F.abs(name) for name in FEATURES])
    top_feature = F.coalesce(
        *[F.when(F.abs(name) == F.col("_largest"), name) for name in FEATURES]
    )
    return scaled_df.withColumns(
        {"_weights": weights, "_largest": max_abs_value}
    ).select(
        *_VERSION_COLUMNS,
        F.sqrt(F.abs(sum(terms))).alias("score"),
        top_feature.alias("top_measure"),
    )


def score_anomalies(valid_bars: DataFrame) -> DataFrame:
    """Score `filter_valid_bars` output. Latest versions get a `review_rank` (1 = most anomalous)."""
    sort_order = [
        F.desc("is_latest"),
        F.desc("score"),
        *map(F.col, [*BARS.key, "ingested_at"]),
    ]
    with materialized(compute_features(valid_bars)) as features_df:
        scaled_df = scale(features_df)
        ranked = with_rank(score(scaled_df, fit(scaled_df)), sort_order, "review_rank")
    return ranked.withColumn(
        "review_rank", F.when(F.col("is_latest"), F.col("review_rank"))
    )


def _get_flagged_versions(history: DataFrame, factors: DataFrame) -> DataFrame:
    """Deduplicate versions and add `is_latest`, `was_corrected` and `is_preclose_mismatch`.

    A narrow projection is enough to find bars with multiple rows or a `preclose` mismatch. Every
    other row is the only version of its bar and needs no shuffle.
    """
    projected = history.select(
        *BARS.key, "ingested_at", "close_price", "preclose", "volume"
    )
    latest_df = checks.with_expected_preclose(
        keep_last(projected, BARS.key, ["ingested_at"]), factors
    )
    flagged = materialize(
        latest_df.filter(
            (F.col("n_rows") > 1) | checks.is_preclose_mismatch()
        ).selectExpr(
            *BARS.key,
            "expected_preclose",
            "ingested_at AS latest_at",
            "volume AS latest_volume",
        )
    )
    keyed = history.dropna(subset=list(BARS.key))
    bloom_filter = BroadcastBloomFilter(flagged, BARS.key)
    versions = bloom_filter.passed(keyed).dropDuplicates([*BARS.key, "ingested_at"])
    joined = splittable_join(versions, flagged.hint("merge"), BARS.key, "left")
    return joined.unionByName(
        bloom_filter.stopped(keyed), allowMissingColumns=True
    ).select(
        *history.columns,
        F.expr("ingested_at = coalesce(latest_at, ingested_at) AS is_latest"),
        F.expr(
            "(latest_volume > 0 AND latest_volume != volume) <=> true AS was_corrected"
        ),
        checks.is_preclose_mismatch().eqNullSafe(True).alias("is_preclose_mismatch"),
    )


def _feature_expressions() -> dict[str, Column]:
    def log_ratio(numerator: Column | str, denominator: Column | str) -> Column:
        ratio = F.try_divide(numerator, denominator)
        return F.when(ratio < math.inf, F.log(ratio))

    body_cols = ("open_price", "close_price")
    upper_wick = log_ratio("high_price", F.greatest(*body_cols))
    lower_wick = log_ratio(F.least(*body_cols), "low_price")
    midpoint = (F.col("open_price") + F.col("close_price")) / 2
    return {
        "move": log_ratio("close_price", "preclose"),
        "opening_gap": log_ratio("open_price", "preclose"),
        "wicks": F.when(midpoint.isNotNull(), upper_wick + lower_wick),
        "activity": F.log("volume"),
        "average_price": log_ratio("amount", F.col("volume") * midpoint),
        "float_shares": log_ratio("volume", "turnover_pct"),
    }


def _weights(moments: list[float]) -> list[float]:
    """Convert second moments to feature-pair weights for the squared Mahalanobis distance."""
    upper_indices = np.triu_indices(len(FEATURES))
    covariance = np.zeros((len(FEATURES), len(FEATURES)))
    covariance[upper_indices] = covariance.T[upper_indices] = moments
    precision = np.linalg.inv(covariance + RIDGE * np.eye(len(FEATURES)))
    return (2 * precision - np.diag(precision.diagonal()))[upper_indices].tolist()
