import importlib
import inspect
import pkgutil
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from barvault import llm
from barvault.llm import documents as helpers
from barvault.llm.workspace import workspace
from tests.llm.corpora import documents, to_sorted_tuples


@pytest.mark.parametrize(
    ("bound", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_broadcast_and_sort_merge_joins_exclude_same_rows(
    spark, monkeypatch, bound, join
):
    monkeypatch.setattr(helpers, "MAX_BROADCAST_KEYS", bound)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = documents(session, [(1, "a"), (1, "b"), (None, "a"), (None, None), (2, "a")])
    excluded_df = documents(session, [(1, "a"), (None, "a")])
    result = helpers.exclude_rows(
        docs, excluded_df.select(helpers.row_key().alias("row_key"))
    )
    assert to_sorted_tuples(result.select("doc_id", "text")) == [
        (1, "b"),
        (2, "a"),
        (None, None),
    ]
    assert join in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("population", "expected"), [(50, 50), (100_000, 500)])
def test_sample_is_bounded_and_independent_of_partitioning(spark, population, expected):
    def sample(n_partitions):
        df = spark.range(0, population, 1, n_partitions)
        return helpers.bounded_sample(df, F.xxhash64("id"), 500, population).collect()

    assert len(sample(1)) == expected and sample(1) == sample(7)


def test_workspace_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    with workspace(spark) as scratch:
        df = scratch.table(spark.range(5).distinct())
        assert df.sparkSession is spark and df.count() == 5
        assert spark.conf.getAll == original_conf


def test_task_functions_unpickle_without_library_installed(tmp_path):
    module_names = [
        info.name for info in pkgutil.iter_modules(llm.__path__, f"{llm.__name__}.")
    ]
    tasks = [
        function
        for module in map(importlib.import_module, module_names)
        for _, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.isgeneratorfunction(function) and function.__module__ in module_names
    ]
    program = "import pickle, sys; sys.modules['barvault'] = None; pickle.load(sys.stdin.buffer)"
    assert len(tasks) > 20
    command = [sys.executable, "-c", program]
    subprocess.run(command, input=cloudpickle.dumps(tasks), cwd=tmp_path, check=True)
