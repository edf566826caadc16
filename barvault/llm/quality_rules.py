"""Filter out documents whose text statistics are outliers for their language and source.

Fixed thresholds on individual statistics do not generalize across kinds of text. Instead, each
group gets a covariance estimate that is robust to low-quality documents, and each document is
scored by its Mahalanobis distance. Only DataFrame functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.llm.documents import row_key, exclude_rows
from barvault.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    shrink_estimates,
    squared_distance,
)
from barvault.llm.text_statistics import text_statistics
from barvault.llm.workspace import workspace
from barvault.operators.joins import splittable_join
from barvault.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    support_fraction: float = 0.6,
    tail_probability: float = 1e-6,
    prior_weight: float = 30,
) -> DataFrame:
    """Return `doc_id`, `text_statistics`, `base_failed`, `distance` and `kept` for each input row.

    `base_failed` flags texts with fewer than `MIN_WORDS` words or over `MAX_REPEAT_PERCENT` percent
    of their words in repeats. The rest are grouped by `group_cols` and compared with the most
    concentrated `support_fraction` of their group. A text is kept unless its distance falls in the
    upper `tail_probability` tail expected for normally distributed data. Each group's estimate is
    shrunk towards that of its parent group, formed by dropping the last grouping column, and so on
    up to the whole table. A group of `prior_weight` texts gives its own estimate half the weight,
    and there is no group size cutoff. `distance` is null only where the base rules failed.

    Estimates use all documents, deduplicated so that heavily duplicated texts cannot dominate
    them. A null language or source is treated as a regular group value. Null and empty texts fail
    the base rules, long texts are not truncated, and identical rows get identical results. Other
    columns are ignored, and an empty table gives an empty result.
    """
    return _compute_quality_flags(
        docs, group_cols, support_fraction, tail_probability, prior_weight
    ).drop("row_key")


def drop_low_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    support_fraction: float = 0.6,
    tail_probability: float = 1e-6,
    prior_weight: float = 30,
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, preserving all columns."""
    rejected = _compute_quality_flags(
        docs, group_cols, support_fraction, tail_probability, prior_weight
    ).filter(~F.col("kept"))
    return exclude_rows(docs, materialize(rejected.select("row_key")))


def _scaled_features() -> list[Column]:
    """Transform the statistics to be roughly normal, scaled so one unit is a negligible difference."""

    def arcsine_sqrt_ratio(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(F.try_divide(numerator, denominator)))

    return [
        F.log(F.try_divide("word_chars", "n_words")) / 0.05,
        F.try_divide(F.log("n_distinct_words"), F.log("n_words")) / 0.03,
        arcsine_sqrt_ratio("n_letters", "word_chars") / 0.08,
        arcsine_sqrt_ratio("n_capitals", "word_chars") / 0.05,
        arcsine_sqrt_ratio("n_symbols", "word_chars") / 0.02,
        arcsine_sqrt_ratio("n_dup_lines", "n_lines") / 0.2,
    ]


def _compute_quality_flags(
    docs: DataFrame,
    group_cols: Sequence[str],
    support_fraction: float,
    tail_probability: float,
    prior_weight: float,
) -> DataFrame:
    features = _scaled_features()
    group_values = F.array(*[F.col(name).cast("string") for name in group_cols]).cast(
        "array<string>"
    )
    group_keys = [
        F.to_json(F.slice(group_values, 1, depth))
        for depth in range(len(group_cols) + 1)
    ]
    statistics = text_statistics(
        docs, "doc_id", row_key().alias("row_key"), F.array(*group_keys).alias("groups")
    )
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    with workspace(docs.sparkSession) as scratch:
        features_df = scratch.result(statistics).withColumns(
            {
                "base_failed": (n_words < MIN_WORDS) | too_repetitive,
                "point": F.array(*features),
            }
        )
        valid_df = features_df.filter("NOT base_failed")
        points = valid_df.select(F.explode("groups").alias("group"), "point")
        estimates = fit_mcd(
            scratch.table(points.distinct()), len(features), support_fraction
        )
        group_hierarchy = valid_df.select("groups").distinct()
        estimates = scratch.result(
            shrink_estimates(group_hierarchy, estimates, prior_weight)
        )

    distance = F.when(~F.col("base_failed"), F.sqrt(squared_distance(len(features))))
    is_inlier = F.col("distance") ** 2 <= chi_square_quantile(
        1 - tail_probability, len(features)
    )
    return (
        splittable_join(features_df, estimates, ["groups"], "left")
        .withColumn("distance", distance)
        .withColumn("kept", ~F.col("base_failed") & is_inlier)
        .drop("groups", "point", "centre", "precision")
    )
