"""Helpers for creating Spark sessions, running concurrent actions and caching expressions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, wraps

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "barvault") -> SparkSession:
    """Build the session for the CLI. Master, memory and directories come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .getOrCreate()
    )


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Create a new session with the current configuration of `spark`, then apply `overrides`."""
    session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in {**inherited_conf, **overrides}.items():
        session.conf.set(key, value)
    return session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind the logical plan of `df` to `session`, so it runs with that session's configuration.

    Both sessions must belong to the same application.
    """
    dataset_class = getattr(session._jvm, "org.apache.spark.sql.classic.Dataset")
    plan = df._jdf.queryExecution().analyzed()
    return DataFrame(dataset_class.ofRows(session._jsparkSession, plan), session)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions run to completion before the first failure is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def built_once[T](builder: Callable[..., T]) -> Callable[..., T]:
    """Memoize an expression builder per SparkContext, as large expressions take many JVM calls."""
    cached_builder = lru_cache(lambda sc, *args: builder(*args))
    return wraps(builder)(
        lambda *args: cached_builder(SparkContext.getOrCreate(), *args)
    )
