"""Test the predefined queries on a sample dataset."""

import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from barvault.llm import queries, queries_sql
from barvault.llm.pii_candidates import KINDS
from tests.comparing import assert_matches_sql
from tests.llm.corpora import split, to_sorted_tuples
from tests.llm.test_decontamination import align_all_pairs
from tests.llm.test_pii import reference_base_spans
from tests.llm.test_quality_rules import brute_force

EXACT_QUERIES = [
    "repeated_passages",
    "near_duplicates",
    "chat_transcripts",
    "embedding_clusters",
    "url_verdicts",
]


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


def read_column(data_dir, table_name, column_name):
    """Read a column into a dict keyed by the table's ID (its first column)."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True))


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_exact_queries_match_reference_sql(spark, data_dir, name):
    result = getattr(queries, name)(spark, data_dir)
    assert_matches_sql(result, getattr(queries_sql, name.upper()), data_dir)


def test_pii_spans_include_all_base_spans(spark, data_dir):
    texts = read_column(data_dir, "documents", "text")
    spans_df = queries.pii_spans(spark, data_dir)
    for row in spans_df.collect():
        spans = sorted(
            reference_base_spans(texts.pop(row.doc_id)),
            key=lambda x: (KINDS.index(x[0]), x[1]),
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
    assert not texts


def test_quality_filter_results_agree_with_labels(spark, data_dir):
    texts = read_column(data_dir, "documents", "text")
    labels = read_column(data_dir, "labels", "quality")
    rows = queries.quality_filter_results(spark, data_dir).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        n: brute_force(x) for n, x in texts.items()
    }
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, True] > 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]


def test_quality_scores_predict_held_out_labels(spark, data_dir):
    labels = read_column(data_dir, "labels", "quality")
    scores_df = queries.quality_scores(spark, data_dir)
    held_out_rows = [
        row for row in scores_df.collect() if row.held_out and row.doc_id in labels
    ]
    assert (
        sum(row.predicted == labels[row.doc_id] for row in held_out_rows)
        >= 0.95 * len(held_out_rows)
        > 0
    )


def test_benchmark_contamination_finds_documents_containing_benchmark_items(
    spark, data_dir
):
    texts, items = (
        read_column(data_dir, table, "text") for table in ("documents", "benchmark")
    )
    exact_matches = {
        (n, m) for n, text in texts.items() for m, item in items.items() if item in text
    }
    actual = queries.benchmark_contamination(spark, data_dir).collect()
    assert exact_matches and exact_matches <= {row[:2] for row in actual}
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        align_all_pairs(texts.items(), items.items())
    )


def test_source_mix_meets_targets(spark, data_dir):
    texts, sources = (
        read_column(data_dir, "documents", name) for name in ("text", "source")
    )
    rows = queries.source_mix(spark, data_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        n: len(split(x)) for n, x in texts.items()
    }
    targets = {sources[row.doc_id]: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if sources[row.doc_id] == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_shards_are_balanced(spark, data_dir):
    sizes = dict(
        queries.balanced_shards(spark, data_dir).groupBy("shard").sum("size").collect()
    )
    assert sizes.keys() == set(range(8)) and max(sizes.values()) < 1.1 * min(
        sizes.values()
    )


def test_archive_round_trip_preserves_pages(spark, data_dir):
    pages = read_column(data_dir, "pages", "html")
    archived_df = queries.archived_pages(spark, data_dir)
    digests = {n: hashlib.sha1(html.encode()).hexdigest() for n, html in pages.items()}
    assert {row.page_id: row.payload_digest for row in archived_df.collect()} == digests
