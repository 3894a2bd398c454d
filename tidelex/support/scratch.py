"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from tidelex.support.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Cleanup callbacks for the directories created so far in the innermost `dropping_steps` block.
_cleanup_callbacks: ContextVar[list[Callable[[], None]]] = ContextVar("removals")


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    checkpoint_dir = posixpath.join(
        tempfile.gettempdir(), f"tidelex-{uuid.uuid4().hex}"
    )
    Location(spark, checkpoint_dir).create_for_this_run()
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory, cleaned up by the end of the run."""
    scratch_dir = posixpath.join(shared_folder(spark), f"tidelex-{uuid.uuid4().hex}")
    _cleanup_callbacks.get([]).append(
        Location(spark, scratch_dir).create_for_this_run()
    )
    return posixpath.join(scratch_dir, label)


@contextmanager
def dropping_steps(keep_last: bool = True) -> Iterator[None]:
    """Delete the scratch tables created in this block or decorated function when it completes.

    The last table is retained so the result can read from it, unless ``keep_last`` is false.
    """
    outer_callbacks = _cleanup_callbacks.get([])
    callbacks = []
    token = _cleanup_callbacks.set(callbacks)
    try:
        yield
    finally:
        _cleanup_callbacks.reset(token)
    if keep_last and callbacks:
        outer_callbacks.append(callbacks.pop())
    for cleanup in callbacks:
        cleanup()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, truncating its lineage.

    Unlike a cache, the table survives executor loss. Unlike ``checkpoint()``, it supports column
    pruning and gives the planner an accurate size, so estimation errors do not compound in loops.
    """
    spark = df.sparkSession
    path = create_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and also return aggregate metrics computed over all written rows."""
    materialized_df = materialize(df)
    metrics_df = materialized_df.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialized_df, metrics_df.first().asDict()
