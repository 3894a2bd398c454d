"""Join helpers for size-aware broadcasting and salting skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tidelex.support.scratch import materialize_with_metrics

MAX_BROADCAST_BYTES_KEY = "spark.tidelex.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 256 * 2**20
PAIRS_PER_BLOCK = 1_000_000


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a tight upper bound on a value's size in bytes in Spark's row format."""
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)) + 16
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_size_bytes(value[f.name], f.dataType) for f in data_type),
            lit(16),
        )
    if isinstance(data_type, ArrayType):
        return aggregate(
            coalesce(value, array()),
            lit(24).cast("long"),
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType) + 1,
        )
    return lit(8)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes for broadcasting a lookup table."""
    return int(
        spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly materialize a lookup table and add a broadcast hint if its measured size allows.

    Unlike adaptive query execution, this avoids shuffling the other side entirely. A table over
    ``spark.tidelex.maxBroadcastBytes`` is returned without a hint and uses a shuffle join.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    row_size = _estimate_size_bytes(struct(*df.columns), df.schema)
    lookup_df, metrics = materialize_with_metrics(df, size=F.sum(row_size))
    return broadcast(lookup_df) if (metrics["size"] or 0) <= threshold else lookup_df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left join on ``keys``, keeping only the left key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def repartition_for_fanout(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys`` into the full shuffle partition count before a high-fanout step.

    Adaptive query execution sizes tasks by input and would coalesce this into too few partitions.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *keys)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pairs_per_block: int = PAIRS_PER_BLOCK,
    max_blocks: int | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys to spread their output across tasks.

    Each key is split into blocks (salt buckets) based on its output size, capped at ``max_blocks``.
    Left rows are hashed to one block and right rows are replicated to all of them. Non-skewed keys
    have a single block and are not replicated.
    """
    n_pairs = col("_n_left").cast("double") * col("_n_right")
    n_blocks = least(ceil(n_pairs / pairs_per_block), col("_n_left"), lit(max_blocks))
    block_counts = (
        left.groupBy(*keys)
        .agg(count("*").alias("_n_left"))
        .join(right.groupBy(*keys).agg(count("*").alias("_n_right")), list(keys))
        .select(*keys, n_blocks.alias("_block"))
    )
    left_salt = pmod(xxhash64(*left.columns), col("_block"))
    right_salts = explode(sequence(lit(0), col("_block") - 1))
    salted_keys = [*keys, "_block"]
    left = repartition_for_fanout(
        left.join(block_counts, list(keys)).withColumn("_block", left_salt),
        *salted_keys,
    )
    right = repartition_for_fanout(
        right.join(block_counts, list(keys)).withColumn("_block", right_salts),
        *salted_keys,
    )
    return left.join(right, salted_keys).drop("_block")
