"""Stock peer groups based on return correlation or trading style."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.market.indexes import current_members
from barvault.market.prices import returns
from barvault.operators.components import connected_components
from barvault.operators.correlation import correlation_links
from barvault.operators.joins import splittable_join
from barvault.scratch import materialize
from barvault.session import run_concurrently

STYLE_FEATURES = ("volatility", "mean_turnover")


def comovement_groups(
    bars: DataFrame,
    constituents: DataFrame,
    min_days: int = 60,
    min_correlation: float = 0.5,
    block_size: int = 512,
) -> DataFrame:
    """Group each index's current members into connected components of the return correlation graph.

    The group ID is the component's smallest symbol. A member with no edges forms its own group.
    `block_size` controls task size and has no effect on the result.
    """
    members = materialize(current_members(constituents).toDF("group", "node"))
    series = (
        returns(bars).select("symbol", "event_date", "ret").toDF("node", "day", "value")
    )
    edges = correlation_links(members, series, min_days, min_correlation, block_size)
    components = connected_components(edges, ["group"])
    assignments = members.join(components, ["group", "node"], "left").select(
        F.col("group").alias("index_code"),
        F.col("node").alias("symbol"),
        F.coalesce("component", "node").alias("group_id"),
    )
    sizes = assignments.groupBy("index_code", "group_id").agg(
        F.count("*").alias("group_size")
    )
    return splittable_join(assignments, sizes, ["index_code", "group_id"])


def style_clusters(
    bars: DataFrame, n_clusters: int = 3, min_days: int = 60, n_init: int = 4
) -> DataFrame:
    """Cluster stocks by standardized volatility and mean turnover.

    K-means can converge to a poor local optimum, so the lowest-cost model of `n_init` runs is used.
    """
    by_symbol = returns(bars).dropna(subset="turnover_pct").groupBy("symbol")
    stats = by_symbol.agg(
        F.stddev_samp("ret").alias("volatility"),
        F.avg("turnover_pct").alias("mean_turnover"),
        F.count("*").alias("n_days"),
    )
    features_df = materialize(stats.filter(F.col("n_days") >= min_days).drop("n_days"))
    moments = features_df.agg(
        *[F.struct(F.avg(x), F.stddev_pop(x)) for x in STYLE_FEATURES]
    ).first()
    if not any(stddev for _, stddev in moments):
        return features_df.withColumn("cluster_id", F.lit(0))

    standardized = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(STYLE_FEATURES, moments, strict=True)
    ]
    vectors_df = features_df.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    fit_jobs = [
        partial(
            KMeans(
                k=n_clusters, seed=seed, maxIter=100, predictionCol="cluster_id"
            ).fit,
            vectors_df,
        )
        for seed in range(n_init)
    ]
    best_model = min(
        run_concurrently(bars.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(vectors_df).drop("features")
