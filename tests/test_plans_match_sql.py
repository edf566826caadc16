"""Check that each plan with reference SQL returns the same rows as that SQL, even on dirty data."""

import importlib
import random
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barvault import tables
from barvault.plans.catalog import all_plans
from barvault.sources import feeds
from tests.comparing import assert_matches_sql

# Plans with no exact expected result. `test_research` checks their accuracy instead.
APPROXIMATE_PLANS = {
    "approx_feed_cardinality",
    "approx_return_quantiles",
    "bar_anomaly_scores",
    "st_risk_model",
    "trading_style_clusters",
}

# Physical operators for all-pairs joins and row-at-a-time Python UDFs.
SLOW_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython")

# Non-nullable columns, in addition to a versioned table's key and `ingested_at`.
NON_NULL_COLUMNS = {
    tables.BARS: {"is_trading", "is_st", "publish_date"},
    tables.FACTORS: set(),
    tables.SECURITIES: {"board", "exchange_code", "is_listed"},
    tables.CONSTITUENTS: set(),
    tables.CALENDAR: {"is_trading_day"},
    tables.LEDGER: {
        "run_id",
        "dataset",
        "log_key",
        "rows_fetched",
        "status",
        "ingested_at",
    },
    tables.REQUESTS: {"request_id", "requested_at"},
    **dict.fromkeys(feeds.FEEDS, {*feeds.ROW_IDENTITY, "index_code", "query_date"}),
}


def get_reference_sql(plan) -> str | None:
    """Return the SQL constant named after the plan from its sibling `_sql` module, if defined."""
    return getattr(
        importlib.import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None
    )


PLANS = {name: (plan, get_reference_sql(plan)) for name, plan in all_plans().items()}


def inject_dirty_data(
    table: tables.Table, rows: list[dict], rng: random.Random
) -> list[dict]:
    """Inject nulls in nullable columns, duplicates, reversed ranges and an unknown board."""
    required_cols = NON_NULL_COLUMNS[table]
    if isinstance(table, tables.VersionedTable):
        version_key = [*table.key, "ingested_at"]
        required_cols = required_cols | set(version_key)
        rows = list(
            {tuple(row[name] for name in version_key): row for row in rows}.values()
        )
    for row in rows:
        row.update(
            {
                name: None
                for name in row
                if name not in required_cols and rng.random() < 0.03
            }
        )
        if "start_date" in row and rng.random() < 0.03:
            row["start_date"], row["end_date"] = row["end_date"], row["start_date"]
        if table is tables.SECURITIES and rng.random() < 0.05:
            row["board"] = "otc"
        if table is tables.LEDGER and rng.random() < 0.1:
            row["status"] = rng.choice(["error", "error", "OK"])
    if "ingested_at" in table.columns:
        rows += rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * (
            len(rows) // 2
        )
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def rough_dir(data_root, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("rough")
    rng = random.Random(2)
    for table in NON_NULL_COLUMNS:
        source = pq.read_table(data_root / "sf0.01" / f"{table.name}.parquet")
        rows = inject_dirty_data(table, source.to_pylist(), rng)
        pq.write_table(
            pa.Table.from_pylist(rows, source.schema), folder / f"{table.name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def comparisons(request, spark, rough_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(name: str) -> None:
        plan, sql = PLANS[name]
        result_df = plan(spark.newSession(), rough_dir)
        assert not SLOW_OPERATORS.search(
            result_df._jdf.queryExecution().executedPlan().toString()
        )
        assert_matches_sql(result_df, sql, rough_dir)

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    names = [item.callspec.params["name"] for item in selected]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in names}
    pool.shutdown(cancel_futures=True)


def test_every_exact_plan_has_reference_sql():
    assert {
        name for name, (_, sql) in PLANS.items() if sql is None
    } == APPROXIMATE_PLANS


def test_every_plan_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE)) == PLANS.keys()


@pytest.mark.parametrize("name", sorted(PLANS.keys() - APPROXIMATE_PLANS))
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()
