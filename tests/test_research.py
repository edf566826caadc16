"""Test exact statistics against brute-force results, and estimates and models for accuracy."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from barvault import Store
from barvault.plans import common_sql
from barvault.plans import feeds as feed_plans
from barvault.plans import research as plans
from barvault.quality import profile
from barvault.research import anomalies, outliers, peers, st_risk, statistics
from barvault.sources.feeds import RAW_BARS
from barvault.tables import BARS, CALENDAR, CONSTITUENTS, FACTORS, SECURITIES
from tests.building import (
    bar,
    calendar,
    day,
    make_date_range,
    make_df,
    listed,
    members,
    make_pull,
    raw_bar,
    security,
)
from tests.comparing import connect


@pytest.fixture
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def make_bars_from_returns(symbol: str, returns, **overrides) -> list[dict]:
    dated_returns = zip(
        make_date_range("2024-01-01", len(returns)), returns, strict=True
    )
    return [
        bar(event_date, 10 * (1 + float(ret)), symbol, **overrides)
        for event_date, ret in dated_returns
    ]


def test_sigma_clipping_iterates_until_no_outliers_remain(spark):
    small_returns = [0.001, -0.001] * 50
    rows = make_bars_from_returns(
        "masked", [0.9, 0.09, 0.009, *small_returns]
    ) + make_bars_from_returns("flat", [0.03] * 50)
    rows += [
        *make_bars_from_returns("single", [0.5]),
        bar("2025-01-01", 99.0, "flat", is_trading=False),
    ]
    outliers_df = outliers.find_sigma_clipped_outliers(make_df(spark, BARS, rows))
    assert listed(outliers_df, "symbol", "event_date", "round_no") == [
        ("masked", "2024-01-01", 1),
        ("masked", "2024-01-02", 2),
        ("masked", "2024-01-03", 3),
    ]


def test_betas_are_null_when_undefined(spark):
    rows = make_bars_from_returns(
        "moving", [0.02, -0.04, 0.06]
    ) + make_bars_from_returns("flat", [0.0] * 3)
    assert listed(statistics.market_betas(make_df(spark, BARS, rows), min_days=3)) == [
        ("flat", 3, 0.0, 0.0, None),
        ("moving", 3, pytest.approx(2), pytest.approx(0), pytest.approx(1)),
    ]
    single_stock_df = make_df(spark, BARS, make_bars_from_returns("flat", [0.01] * 3))
    assert listed(statistics.market_betas(single_stock_df, min_days=3)) == [
        ("flat", 3, None, None, None)
    ]


def test_comovement_groups_are_connected_components_within_each_index(spark):
    x, y, z = np.random.default_rng(5).normal(scale=0.01, size=(3, 200))
    returns_by_symbol = {"a": x, "b": x + y, "c": y, "d": z}
    rows = [
        row
        for symbol, returns in returns_by_symbol.items()
        for row in make_bars_from_returns(symbol, returns)
    ]
    constituents = [
        *members("with b", "2024-02-05", "abcde"),
        *members("without b", "2024-01-01", "abc"),
        *members("without b", "2024-02-05", "ac"),
    ]
    groups_df = peers.comovement_groups(
        make_df(spark, BARS, rows),
        make_df(spark, CONSTITUENTS, constituents),
        block_size=2,
    )
    assert listed(groups_df) == [
        *[("with b", symbol, "a", 3) for symbol in "abc"],
        *[("with b", symbol, symbol, 1) for symbol in "de"],
        *[("without b", symbol, symbol, 1) for symbol in "ac"],
    ]


def test_approx_quantiles_are_observed_returns_within_rank_tolerance(spark, sample_dir):
    reference_sql = f"""
        SELECT board, year(r.event_date), list(ret ORDER BY ret)
        FROM {common_sql.RETURNS} AS r JOIN {common_sql.SECURITIES} USING (symbol) GROUP BY 1, 2"""
    returns_by_group = {
        row[:2]: row[2] for row in connect(sample_dir).sql(reference_sql).fetchall()
    }
    actual = plans.approx_return_quantiles(spark, sample_dir).collect()
    assert len(actual) == len(returns_by_group)
    for row in actual:
        returns = returns_by_group[row.board, row.event_year]
        assert row.n_returns == len(returns)
        for name, probability in statistics.QUANTILES.items():
            ranks = range(
                bisect_left(returns, row[name]) + 1,
                bisect_right(returns, row[name]) + 1,
            )
            rank_error = min(abs(rank - probability * len(returns)) for rank in ranks)
            assert rank_error <= 0.002 * len(returns) + 1


def test_quantiles_exclude_bars_without_return_or_security(spark):
    excluded_bars = [
        bar("2024-12-01", 99.0, is_trading=False),
        bar("2024-12-02", None),
        bar("2024-12-03", 0.0),
        bar("2024-12-04", preclose=0.0),
        bar("2024-12-05", 99.0, "unknown"),
    ]
    rows = (
        make_bars_from_returns("600001.SH", np.arange(1, 100) / 1000)
        + excluded_bars
        + [bar("2025-01-02", 15.0)]
    )
    securities_df = make_df(spark, SECURITIES, [security()])
    assert listed(
        statistics.return_quantiles(make_df(spark, BARS, rows), securities_df)
    ) == [
        pytest.approx(("main", 2024, 99, 0.001, 0.050, 0.099)),
        ("main", 2025, 1, 0.5, 0.5, 0.5),
    ]


def test_cardinality_normalizes_symbols_rolls_up_days_and_skips_rejects(spark):
    first_rows = [
        raw_bar("2024-01-02"),
        raw_bar("2024-01-02", code="600001"),
        raw_bar(None),
    ]
    second_rows = [
        *first_rows,
        raw_bar("2024-01-03"),
        raw_bar("2024-01-03", code="2"),
        raw_bar("", code=""),
    ]
    raw_df = make_df(
        spark,
        RAW_BARS,
        make_pull(first_rows, "2025-01-01 23:59")
        + make_pull(second_rows, "2025-01-02"),
    )
    assert listed(profile.estimate_feed_cardinality(raw_df, RAW_BARS)) == [
        ("2025-01-01", 2, 1, 1),
        ("2025-01-02", 4, 2, 3),
        ("ALL", 6, 2, 3),
    ]


def test_cardinality_estimates_are_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    reference_sql = f"""
        SELECT coalesce(day, 'ALL'), count(*), count(DISTINCT symbol),
            count(DISTINCT (symbol, event_date))
        FROM (SELECT *, fetched_at::DATE::VARCHAR AS day FROM {common_sql.FEED_BARS})
        GROUP BY ROLLUP (day) ORDER BY 1"""
    expected = [
        (
            fetch_day,
            n_rows,
            *[pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts],
        )
        for fetch_day, n_rows, *distinct_counts in connect(data_dir)
        .sql(reference_sql)
        .fetchall()
    ]
    assert listed(feed_plans.approx_feed_cardinality(spark, data_dir)) == expected
    empty_df = make_df(spark, RAW_BARS, [])
    assert listed(profile.estimate_feed_cardinality(empty_df, RAW_BARS)) == [
        ("ALL", 0, 0, 0)
    ]


def test_style_clusters_are_compact_and_converged(spark, sample_dir):
    reference_sql = f"""
        SELECT symbol, stddev_samp(ret), avg(turnover_pct) FROM {common_sql.RETURNS}
        WHERE turnover_pct IS NOT NULL GROUP BY symbol HAVING count(*) >= 60 ORDER BY symbol"""
    expected = connect(sample_dir).sql(reference_sql).fetchall()
    actual = listed(plans.trading_style_clusters(spark, sample_dir))
    assert [row[:3] for row in actual] == [pytest.approx(row) for row in expected]

    points, cluster_ids = np.array([row[1:3] for row in actual]), np.array(
        [row[3] for row in actual]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(cluster_ids) == {0, 1, 2}
    centroids = np.array([points[cluster_ids == n].mean(axis=0) for n in range(3)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_clustering_recovers_synthetic_styles_despite_invalid_bars(spark):
    styles = {"calm": (0.005, 1.0), "wild": (0.05, 1.0), "busy": (0.005, 20.0)}
    rows = make_bars_from_returns("brief", [0.01, 0.02], turnover_pct=1.0)
    for style, (abs_return, turnover) in styles.items():
        for n in range(4):
            rows += make_bars_from_returns(
                f"{style} {n}",
                [abs_return, -abs_return] * 3,
                turnover_pct=turnover + n / 10,
            )
            rows.append(bar("2024-06-03", 99.0 * n, f"{style} {n}", turnover_pct=None))
    actual = listed(peers.style_clusters(make_df(spark, BARS, rows), min_days=6))
    style_cluster_pairs = {(row[0].split()[0], row[-1]) for row in actual}
    assert len(actual) == 12 and sorted(
        cluster_id for _, cluster_id in style_cluster_pairs
    ) == [0, 1, 2]


@pytest.mark.parametrize("symbols, clusters", [("", 0), ("a", 1), ("ab", 2)])
def test_clustering_handles_fewer_stocks_than_clusters(spark, symbols, clusters):
    rows = [
        row
        for n, symbol in enumerate(symbols)
        for row in make_bars_from_returns(symbol, [0.01, 0.02], turnover_pct=float(n))
    ]
    cluster_ids = listed(
        peers.style_clusters(make_df(spark, BARS, rows), min_days=2), "cluster_id"
    )
    assert len(cluster_ids) == len(symbols) and len(set(cluster_ids)) == clusters


def test_risk_model_beats_chance_on_holdout_period(spark, sample_dir):
    labels_sql = f"""
        SELECT symbol, event_date::VARCHAR,
            bool_or(is_st) OVER (stock ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING)
        FROM {common_sql.BARS} WINDOW stock AS (PARTITION BY symbol ORDER BY event_date)
        QUALIFY NOT is_st AND event_date >= '2026-01-01'
            AND count(*) OVER (stock ROWS BETWEEN 20 PRECEDING AND 20 FOLLOWING) = 41
        ORDER BY 1, 2"""
    backtest = st_risk.backtest(
        Store(spark, sample_dir).latest(BARS), day("2026-01-01")
    )
    actual = listed(backtest.scores)
    assert [row[:3] for row in actual] == connect(sample_dir).sql(labels_sql).fetchall()

    labels = np.array([row[2] for row in actual])
    scores = np.array([row[3] for row in actual])
    assert ((scores >= 0) & (scores <= 1)).all()
    pairwise_auc = (scores[labels][:, None] > scores[~labels]).mean()
    assert pairwise_auc >= 0.7
    assert backtest.auc == pytest.approx(pairwise_auc, abs=0.005)


def test_risk_model_learns_synthetic_decline_before_st_warnings(spark):
    rng = np.random.default_rng(13)
    rows = []
    for stock_id in range(8):
        for n, event_date in enumerate(make_date_range("2024-01-01", 400)):
            phase = (n + 13 * stock_id) % 100
            ret = rng.normal(-0.01 if 65 <= phase < 90 else 0.003, 0.01)
            close = None if rng.random() < 0.05 else 10 * (1 + ret)
            rows.append(
                bar(
                    event_date,
                    close,
                    str(stock_id),
                    is_st=phase >= 90,
                    is_trading=n % 37 > 0,
                )
            )
    backtest = st_risk.backtest(make_df(spark, BARS, rows), day("2024-09-01"))
    assert backtest.auc > 0.9
    assert None not in listed(backtest.scores, "score")


def test_risk_features_have_no_lookahead_bias(spark, data_root):
    bars_df = Store(spark, data_root / "sf0.001").latest(BARS)
    is_before_cutoff = F.col("event_date") < day("2025-06-01")
    columns = ("symbol", "event_date", "features")
    full_history_features = listed(
        st_risk.with_features(bars_df).filter(is_before_cutoff), *columns
    )
    assert full_history_features == listed(
        st_risk.with_features(bars_df.filter(is_before_cutoff)), *columns
    )


def test_backtest_scores_all_examples_without_st_warnings_or_prices(spark):
    rows = [bar(event_date, None) for event_date in make_date_range("2024-01-01", 100)]
    backtest = st_risk.backtest(make_df(spark, BARS, rows), day("2024-03-01"))
    assert listed(backtest.scores, "score") == [0.0] * 20
    assert backtest.auc is None


def test_injected_anomalies_rank_highest_and_invalid_bars_are_excluded(spark):
    rng = np.random.default_rng(11)
    calendar_rows = calendar("2024-01-01", 200)
    # Listing-day and limit-up moves are large but legitimate, so they should not be flagged.
    valid_jumps = {"2024-01-01": 1.5, "2024-02-06": 0.1}
    bars_by_date, close = {}, 20.0
    for event_date in [
        row["event_date"] for row in calendar_rows if row["is_trading_day"]
    ]:
        ret = valid_jumps.get(event_date, rng.normal(scale=0.01))
        preclose = close
        close = round(close * (1 + ret) + 1e-9, 2)
        volume = int(1e6 * rng.lognormal(sigma=0.3))
        bars_by_date[event_date] = bar(
            event_date, close, preclose=preclose, open_price=preclose
        ) | {
            "high_price": max(preclose, close) + 0.05,
            "low_price": min(preclose, close) - 0.05,
            "volume": volume,
            "amount": volume * (preclose + close) / 2,
            "turnover_pct": volume / 1e6,
        }
    # Inject synthetic errors: an incorrect amount, an outlying high, and an invalid low.
    bars_by_date["2024-03-05"]["amount"] *= 1.05
    bars_by_date["2024-04-09"]["high_price"] *= 1.05
    bars_by_date["2024-05-14"]["low_price"] *= 2
    valid_df = anomalies.filter_valid_bars(
        make_df(spark, BARS, bars_by_date.values()),
        make_df(spark, FACTORS, []),
        make_df(spark, SECURITIES, [security(list_date="2024-01-01")]),
        make_df(spark, CALENDAR, calendar_rows),
    )
    scored_df = anomalies.score_anomalies(valid_df)
    assert set(bars_by_date) - set(listed(scored_df, "event_date")) == {"2024-05-14"}
    assert listed(
        scored_df.filter("review_rank <= 2"), "event_date", "top_measure"
    ) == [
        ("2024-03-05", "average_price"),
        ("2024-04-09", "wicks"),
    ]


def test_each_bar_version_is_validated_independently(spark):
    def make_version(event_date, version, **overrides):
        return bar(event_date, ingested_at=f"2025-01-0{version}", **overrides)

    history = [
        *[make_version("2024-01-02", 1, volume=1)] * 2,
        make_version("2024-01-02", 2),
        make_version("2024-01-03", 1),
        make_version("2024-01-03", 2, volume=0),
        make_version("2024-01-04", 1, preclose=10.5),
        make_version("2024-01-04", 2, close_price=None),
    ]
    reference_data = [
        (FACTORS, []),
        (SECURITIES, [security()]),
        (CALENDAR, calendar("2024-01-01", 7)),
    ]
    input_dfs = [
        make_df(spark, table, rows)
        for table, rows in [(BARS, history), *reference_data]
    ]
    scored_df = anomalies.score_anomalies(anomalies.filter_valid_bars(*input_dfs))
    assert listed(
        scored_df.dropna(subset="score"), "event_date", "is_latest", "was_corrected"
    ) == [
        ("2024-01-02", False, True),
        ("2024-01-02", True, False),
        ("2024-01-03", False, False),
        ("2024-01-04", True, False),
    ]


def test_anomaly_scores_rank_all_latest_bars_and_detect_bad_data(
    spark, sample_dir, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    scored_df = plans.bar_anomaly_scores(session, sample_dir)
    rows = sorted(
        scored_df.collect(), key=lambda row: (-row.score, row.symbol, row.event_date)
    )
    ranks = [row.review_rank for row in rows if row.is_latest]
    assert len(ranks) > 10_000 and ranks == list(range(1, len(ranks) + 1))
    assert {row.review_rank for row in rows if not row.is_latest} == {None}
    auc_metrics = scored_df.schema["score"].metadata
    assert len(auc_metrics) == 2 and min(auc_metrics.values()) >= 0.8
    assert capsys.readouterr().err.count("area under the ROC curve") == 2
