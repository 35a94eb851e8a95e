"""Spark session helpers and recommended settings for this library."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single feature plan generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, so Spark should avoid them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing each expression's Python call site dominates planning time for wide DataFrames.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master and resources are left to ``spark-submit``."""
    config = RECOMMENDED_SETTINGS | dict(settings or {})
    return SparkSession.builder.appName("skyproof").config(map=config).getOrCreate()


def local_session(cores: int, memory: str = "6g") -> SparkSession:
    """Get or create a local-mode session for experiments and tests."""
    return get_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MaxNewSize=768m",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.buffer.pageSize": "2m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[T, R](func: Callable[[T], R], items: Collection[T]) -> list[R]:
    """Apply ``func`` to a few items, one thread each, so that their Spark jobs run concurrently."""
    if len(items) <= 1:
        return list(map(func, items))
    make_inheritable = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(func), item)
            for item in items
        ]
    return [future.result() for future in futures]
