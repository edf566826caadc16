"""Helpers for computing and reporting binary classification metrics."""

import sys

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_positive_rate(df: DataFrame) -> float | None:
    """Return the fraction of rows whose `label` is true, or None if the input is empty."""
    return df.agg(F.avg(F.col("label").cast("double"))).first()[0]


def area_under_roc(df: DataFrame) -> float | None:
    """The exact area under the ROC curve of `score` for `label`; None unless both labels occur."""
    if compute_positive_rate(df) in (None, 0, 1):
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    return evaluator.evaluate(df.select("score", F.col("label").cast("double")))


def with_auc_metadata(scores: DataFrame, **aucs: float | None) -> DataFrame:
    """Print ROC AUC values to stderr and attach them to the `score` column's metadata.

    The metadata is saved along with the table.
    """
    for name, auc in aucs.items():
        auc_text = (
            "undefined, since only one label occurs" if auc is None else f"{auc:.4f}"
        )
        print(f"area under the ROC curve for {name}: {auc_text}", file=sys.stderr)
    metadata = {f"auc_{name}": auc for name, auc in aucs.items() if auc is not None}
    return scores.withMetadata("score", metadata)
