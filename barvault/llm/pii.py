"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

High-recall regexes generate overlapping candidate spans. Well-formed matches of the base patterns
are always accepted. Boosted trees score the rest on format and context, and they are filtered by a
per-kind threshold calibrated on held-out spans. A fitted model is a native column expression, so
inference is a single pass with no shuffle and no Python UDF.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.llm import boosting
from barvault.llm.arrays import let, prefix_scan
from barvault.llm.calibration import fit_temperature, sigmoid
from barvault.llm.documents import bounded_sample, text_or_empty
from barvault.llm.pii_candidates import (
    KINDS,
    find_candidate_spans,
    features,
    is_well_formed,
)
from barvault.llm.pii_examples import generate_synthetic_examples
from barvault.llm.workspace import workspace
from barvault.operators.joins import splittable_join

_HOLDOUT_INTERVAL = 3
_TREE_DEPTH = 6
_MARGIN_STEP = 0.05
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanModel:
    """PII span classifier: boosted trees, a calibration temperature and per-kind thresholds."""

    trees: list[boosting.Split | float]
    temperature: float
    thresholds: dict[str, float]

    def spans(self, text: Column) -> Column:
        """Return the PII spans in `text`, ordered by position. Null or empty text has none.

        Each span has `kind`, `start` and exclusive `end` in code points, `is_base`, and
        `probability`, which is 1 for base spans. Base spans of different kinds may overlap. A span
        added by the model is dropped if another span contains it.
        """
        thresholds = F.lit([self.thresholds[kind] for kind in KINDS])

        def score_span(span: Column) -> Column:
            def build_scored_span(is_base: Column) -> Column:
                return F.struct(
                    span["start"].alias("start"),
                    (-span["end"]).alias("minus_end"),
                    (~is_base).alias("is_added"),
                    span["kind"].alias("kind"),
                    F.when(is_base, 1.0)
                    .otherwise(self._probability(span))
                    .alias("probability"),
                )

            return let(span["from_base"] & is_well_formed(span), build_scored_span)

        selected = F.filter(
            F.transform(find_candidate_spans(text), score_span),
            lambda span: span["probability"] >= thresholds[span["kind"]],
        )
        return let(F.sort_array(selected), _drop_nested_spans)

    def _probability(self, span: Column) -> Column:
        margin = let(
            features(span), lambda values: boosting.predict_margin(self.trees, values)
        )
        return 1 / (1 + F.exp(-margin / self.temperature))


def fit_span_model(
    docs: DataFrame,
    labelled_spans: DataFrame | None = None,
    false_negative_cost: float = 2.0,
    max_examples: int = 50_000,
) -> SpanModel:
    """Train a model that classifies candidate spans as PII in text similar to `docs`.

    `labelled_spans` holds the ground truth for these documents: `doc_id`, `kind`, `start` and
    `end`. If omitted, the model trains on `generate_synthetic_examples(docs)`, whose labels come
    from the inserted values rather than from pattern matches.

    The trees are fitted on at most `max_examples` distinct candidates. A third of all values is
    held out, and the full holdout set is used to pick the lowest-cost threshold for each kind,
    with a missed span weighted as `false_negative_cost` false positives. If there are no
    candidates, as in an empty table, the model returns only base spans.
    """
    with workspace(docs.sparkSession) as scratch:
        if labelled_spans is None:
            docs = labelled_spans = scratch.table(generate_synthetic_examples(docs))
        examples = scratch.table(_build_training_examples(docs, labelled_spans))
        train_df = examples.filter(~F.col("held_out"))
        sample_hash = F.xxhash64("value_hash", "features", "label")
        sample = bounded_sample(train_df, sample_hash, max_examples, train_df.count())
        sample = sample.select("features", "label").collect()
        if not sample:
            return SpanModel([], 1.0, dict.fromkeys(KINDS, 1.0))
        trees = boosting.fit_trees(
            *map(np.array, zip(*sample, strict=True)), depth=_TREE_DEPTH
        )
        return _calibrate_model(trees, examples.filter("held_out"), false_negative_cost)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id` and the `SpanModel.spans` of each row's full text.

    Rows are processed independently, so null ids, duplicate rows, extra columns and empty tables
    need no special handling.
    """
    return docs.select(
        "doc_id", F.explode(F.array(model.spans(text_or_empty()))).alias("spans")
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `<EMAIL>`. Other columns are unchanged.

    Overlapping spans are merged under the first span's tag. Null or empty text is unchanged, and
    long text is not truncated. Rows are processed independently, and an empty table stays empty.
    """
    text = F.col("text")

    def redact_text(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0, _replace_spans_with_tags(text, spans)
        ).otherwise(text)

    return docs.withColumn("text", let(model.spans(text), redact_text))


def _build_training_examples(docs: DataFrame, labelled_spans: DataFrame) -> DataFrame:
    """Return the distinct candidate spans with their `features` and `label`."""
    span = F.col("span")
    join_keys = ["doc_id", "kind", "start", "end"]
    candidates = docs.select(
        "doc_id", F.explode(find_candidate_spans(text_or_empty())).alias("span")
    ).withColumns(
        {
            "kind": F.lit(list(KINDS))[span["kind"]],
            "start": span["start"],
            "end": span["end"],
        }
    )
    ground_truth = (
        labelled_spans.select(*join_keys, F.lit(True).alias("is_marked"))
        .distinct()
        .hint("merge")
    )
    value_hash = F.xxhash64(span["value"])
    examples = splittable_join(candidates, ground_truth, join_keys, "left").select(
        span["kind"].alias("kind"),
        features(span).alias("features"),
        F.col("is_marked").isNotNull().alias("label"),
        value_hash.alias("value_hash"),
        (F.pmod(value_hash, F.lit(_HOLDOUT_INTERVAL)) == 0).alias("held_out"),
    )
    return examples.distinct()


def _calibrate_model(
    trees: list, holdout_df: DataFrame, false_negative_cost: float
) -> SpanModel:
    """Fit the temperature and thresholds from a histogram of margins, whose range is bounded."""
    margin_bin = F.round(
        boosting.predict_margin(trees, F.col("features")) / _MARGIN_STEP
    ).alias("step")
    histogram = holdout_df.groupBy("kind", margin_bin).agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    )
    kinds, bins, positives, negatives = (
        np.array(sorted(histogram.collect()), dtype=float).reshape(-1, 4).T
    )
    margins = bins * _MARGIN_STEP
    temperature = fit_temperature(margins, positives, negatives)
    margin_bound = np.abs(margins).max(initial=0) + 1

    def select_threshold(kind_mask: np.ndarray) -> float:
        """Return the probability at the midpoint of the margin interval with the lowest cost."""
        costs = np.cumsum(
            [0, *(false_negative_cost * positives[kind_mask] - negatives[kind_mask])]
        )
        interval = np.array([-margin_bound, *margins[kind_mask], margin_bound])[
            costs.argmin() :
        ][:2]
        return float(sigmoid(interval.mean() / temperature))

    return SpanModel(
        trees,
        temperature,
        {kind: select_threshold(kinds == i) for i, kind in enumerate(KINDS)},
    )


def _drop_nested_spans(sorted_spans: Column) -> Column:
    """Drop model-added spans nested in an earlier span. Expects spans sorted by start, longest first."""

    def filter_nested(max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                ~span["is_added"]
                | (i == 0)
                | (-span["minus_end"] > F.get(max_ends, i - 1))
            )

        return F.filter(sorted_spans, should_keep)

    ends = F.transform(sorted_spans, lambda span: -span["minus_end"])
    return F.transform(
        let(prefix_scan(ends, F.greatest), filter_nested),
        lambda span: F.struct(
            F.lit(list(KINDS))[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            (-span["minus_end"]).alias("end"),
            (~span["is_added"]).alias("is_base"),
            span["probability"].alias("probability"),
        ),
    )


def _replace_spans_with_tags(text: Column, spans: Column) -> Column:
    """Replace spans with tags, slicing in fixed-width UTF-32 to avoid scanning for each offset."""

    def build_redacted_text(bindings: Column) -> Column:
        utf32_bytes = bindings["wide"]
        max_ends = bindings["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def build_tagged_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), tag),
            )

        trailing_text = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(spans, build_tagged_segment), trailing_text)

    max_ends = prefix_scan(spans["end"], F.greatest)
    return let(
        F.struct(F.encode(text, "UTF-32").alias("wide"), max_ends.alias("reach")),
        build_redacted_text,
    )
