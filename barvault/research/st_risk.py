"""Model for predicting which stocks will receive a special treatment (ST) risk warning.

Warnings follow losses, so the features capture a stock's recent drift, plus its volatility and
turnover relative to its own history. Features use only the current and earlier bars (no look-ahead).
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barvault.functions.bars import daily_return, has_return
from barvault.research.evaluation import area_under_roc, compute_positive_rate
from barvault.research.statistics import clamp
from barvault.scratch import materialize

# Length in bars of both the minimum lookback and the forward label window.
HORIZON = 20

# Lookback lengths, in bars, for the drift features.
DRIFT_LENGTHS = (10, 20, 40, 60)

# Clip inputs and features to these magnitudes so that bad values cannot skew the fit.
MAX_RETURN = 0.3
MAX_TURNOVER = 100.0
MAX_FEATURE = 5.0


@dataclass(frozen=True)
class BacktestResult:
    """Held-out examples with `label` and `score`. `auc` is None if either class is missing."""

    scores: DataFrame
    auc: float | None


def with_features(bars: DataFrame) -> DataFrame:
    """Add a non-null numeric `features` array to every bar."""
    ret = F.when(has_return(), clamp(daily_return(), MAX_RETURN)).otherwise(0.0)
    daily_cols = {
        "ret": ret,
        "square": ret * ret,
        "turnover": clamp(F.coalesce("turnover_pct", F.lit(0.0)), MAX_TURNOVER),
        "warned": F.col("is_st").cast("double"),
    }
    totals = {f"_{name}": _running_total(expr) for name, expr in daily_cols.items()}

    def expanding_mean(name: str) -> Column:
        return F.col(f"_{name}") / F.col("bar_no")

    def rolling_mean(name: str, lookback: int) -> Column:
        # Differencing running totals costs the same for any lookback, unlike a sliding window frame.
        total = F.col(f"_{name}") - F.lag(f"_{name}", lookback, 0.0).over(
            _symbol_window()
        )
        return total / F.least("bar_no", F.lit(lookback))

    features = [
        *[
            F.try_divide(rolling_mean("ret", n), F.sqrt(expanding_mean("square")))
            for n in DRIFT_LENGTHS
        ],
        F.log(F.try_divide(rolling_mean("square", HORIZON), expanding_mean("square"))),
        F.log(
            F.try_divide(rolling_mean("turnover", HORIZON), expanding_mean("turnover"))
        ),
        expanding_mean("warned"),
    ]
    cleaned = F.array(
        *[clamp(F.coalesce(expr, F.lit(0.0)), MAX_FEATURE) for expr in features]
    )
    totals_df = bars.withColumns(
        {**totals, "bar_no": F.row_number().over(_symbol_window())}
    )
    return totals_df.withColumn("features", cleaned).drop(*totals)


def build_labeled_examples(bars: DataFrame) -> DataFrame:
    """Build labeled examples from non-ST bars with at least `HORIZON` bars before and after.

    `label` is true if a risk warning follows within the horizon, and is known as of `label_date`.
    """
    st_counts_df = bars.withColumn(
        "warned_bars", _running_total(F.col("is_st").cast("int"))
    )
    labeled_df = with_features(st_counts_df).withColumns(
        {
            "label": F.lead("warned_bars", HORIZON).over(_symbol_window())
            > F.col("warned_bars"),
            "label_date": F.lead("event_date", HORIZON).over(_symbol_window()),
        }
    )
    is_eligible = (
        ~F.col("is_st") & (F.col("bar_no") > HORIZON) & F.col("label_date").isNotNull()
    )
    return labeled_df.filter(is_eligible).select(
        "symbol", "event_date", "features", "label", "label_date"
    )


def fit(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its score as an expression over `features`.

    If either class is missing, no model can be trained and the score is the positive rate.
    """
    positive_rate = compute_positive_rate(train_df)
    if positive_rate in (None, 0, 1):
        return F.lit(float(positive_rate or 0))
    feature_vector = array_to_vector("features").alias("features")
    vectors_df = train_df.select(feature_vector, F.col("label").cast("double"))
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(vectors_df)
    terms = [
        float(weight) * F.col("features")[i]
        for i, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def backtest(bars: DataFrame, split_date: date) -> BacktestResult:
    """Train on labels known before `split_date` and score examples on or after that date."""
    examples = materialize(build_labeled_examples(bars))
    score = fit(examples.filter(F.col("label_date") < split_date))
    test_df = examples.filter(F.col("event_date") >= split_date)
    scores = test_df.select("symbol", "event_date", "label", score.alias("score"))
    return BacktestResult(scores, area_under_roc(scores))


def _symbol_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("event_date")


def _running_total(value: Column) -> Column:
    return F.sum(value).over(
        _symbol_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
