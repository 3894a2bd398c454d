"""Helpers for inspecting Spark physical plans and shuffle output."""

import io
from collections.abc import Callable
from contextlib import redirect_stdout, suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return (
        stdout.getvalue().rpartition("\n+- == Initial Plan ==")[0] or stdout.getvalue()
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action in a local session and return the size of new shuffle files still on disk."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_block_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes
