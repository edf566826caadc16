import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_df,
    generate_prose,
    split,
    to_sorted_tuples,
)

BENCHMARK_ITEM = generate_prose(10**6, 40)


def write_benchmark(spark, data_dir):
    benchmark = make_df(spark, [(1, BENCHMARK_ITEM)], item_id="int64", text="string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")


def run_pipeline_on_rows(spark, data_dir, rows):
    docs = documents(spark, rows)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    write_benchmark(spark, data_dir)
    result = corpus_pipeline.run(spark, str(data_dir))
    assert_columns_preserved(result, docs)
    return result.collect()


def test_pipeline_applies_all_stages(spark, tmp_path):
    # The sources have weights 1, 2 and 3 and word shares 2/6, 1/6 and 3/6, giving 0.5, 2 and 1 epochs.
    sources = ["a", "a", "b", None, None, None]
    clean_rows = [(n, generate_prose(n, 200), None, sources[n % 6]) for n in range(180)]
    # The first of these is deliberately corrupted for the test.
    rejected_rows = [
        (900, " | ".join(split(generate_prose(900, 200)))),
        (901, None),
        (902, ""),
        (903, generate_prose(3, 200) + " more"),
        (None, generate_prose(4, 200)),
        clean_rows[5],
        (904, f"{generate_prose(904, 30_000)} {BENCHMARK_ITEM}"),
    ]
    rows = run_pipeline_on_rows(spark, tmp_path, clean_rows + rejected_rows)
    copy_counts = Counter(row.doc_id for row in rows)
    assert copy_counts.keys() <= set(range(180))
    copy_histogram = Counter(
        (sources[n % 6], count) for n, count in copy_counts.items()
    )
    assert copy_histogram == {("a", 1): 30, ("b", 2): 30, (None, 1): 90}
    for shard in range(8):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert 20 <= len(slots) <= 25 and slots == list(range(len(slots)))
    assignments = {(row.doc_id, row.shard, row.slot) for row in rows}
    assert (
        sum(
            (doc_id, shard, slot + 1) in assignments
            for doc_id, shard, slot in assignments
        )
        < 4
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [0, 1, 2]),
        ("jaccard_join", [4]),
        ("decontamination", [7]),
        ("source_mixing", []),
        ("sharding", []),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, dropped):
    rows = [
        (None, None),
        (1, None),
        (1, ""),
        *[(2, generate_prose(2, 200))] * 2,
        (None, generate_prose(3, 200)),
        (2, generate_prose(4, 40_000)),
        (2, f"{generate_prose(5, 200)} {BENCHMARK_ITEM}"),
    ]
    write_benchmark(spark, tmp_path)
    docs = documents(spark, rows)
    original_conf = spark.conf.getAll
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    expected = [row for index, row in enumerate(rows) if index not in dropped]
    assert to_sorted_tuples(result.select("doc_id", "text")) == to_sorted_tuples(
        expected
    )
    assert_columns_preserved(result, docs)
    assert spark.conf.getAll == original_conf


def test_pipeline_imports_without_zstandard():
    script = "import sys; sys.modules['zstandard'] = None; import corpus_pipeline"
    module_dir = Path(corpus_pipeline.__file__).parent
    subprocess.run([sys.executable, "-c", script], cwd=module_dir, check=True)


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    assert run_pipeline_on_rows(spark, tmp_path, []) == []
