"""Helpers for creating a local SparkSession and running jobs concurrently."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def create_local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Create a local SparkSession tuned to use all ``cores`` threads even on small inputs."""
    return (
        SparkSession.builder.appName("tidelex")
        .master(f"local[{cores}]")
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.files.openCostInBytes", "256k")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "128k")
        # The small first-level hash map only slows down these high-cardinality aggregations.
        .config("spark.sql.codegen.aggregate.map.twolevel.enabled", "false")
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, func: Callable, arguments: Collection
) -> list:
    """Call ``func`` on each argument in its own thread, so small Spark jobs share the cluster."""
    with ThreadPoolExecutor(len(arguments)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]
