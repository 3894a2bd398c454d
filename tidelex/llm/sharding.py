"""Assign documents to shards of nearly equal size using sample-based range partitioning.

Documents are ordered by text hash, which interleaves sources and keeps duplicate texts adjacent.
Size-weighted samples split that order into ranges. A range is subdivided while it is too large for
one task, or too coarse at a shard boundary. Each shard consists of consecutive ranges.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, octet_length, row_number, when

from tidelex.llm.frames import document_key_columns, unpack_row, pack_row, text_or_empty
from tidelex.llm.ranges import KeyRanges, look_up, sample_ranges
from tidelex.support.scratch import materialize_with_metrics

RANGE_BYTES = 2**28


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.01,
    max_group_fraction: float = 0.1,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (consecutive from 0 in each shard).

    Duplicate texts go to the same shard unless their total size exceeds ``max_group_fraction`` of
    a shard. Shard sizes deviate from the mean by at most ``tolerance`` times the mean, or by the
    largest document or unsplit group if that is greater. Null and empty texts have size 1.
    Duplicate rows each get their own slot. Duplicate texts are ordered by id, nulls last. Existing
    columns with these three names are replaced and all others are preserved. Empty input produces
    an empty result.
    """
    return unpack_row(
        _assign_shard_slots(docs, n_shards, tolerance, max_group_fraction),
        "size",
        "shard",
        "slot",
    )


def write_shards(docs: DataFrame, output_dir: str, n_shards: int) -> None:
    """Write :func:`assign_shards` output to new ``shard=N`` Parquet partitions, files sorted by slot."""
    sharded_docs = assign_shards(docs, n_shards).sortWithinPartitions("shard", "slot")
    sharded_docs.write.partitionBy("shard").parquet(output_dir)


def _assign_shard_slots(
    docs: DataFrame, n_shards: int, tolerance: float, max_group_fraction: float
) -> DataFrame:
    if n_shards < 1 or tolerance <= 0 or max_group_fraction <= 0:
        raise ValueError("n_shards, tolerance and max_group_share must be positive")
    size = octet_length(text_or_empty()).cast("long") + 1
    keyed_docs = docs.select(pack_row(), *document_key_columns(), size.alias("size"))
    doc_sizes, metrics = materialize_with_metrics(
        keyed_docs.drop("row"), total=F.sum("size")
    )
    total_size = metrics["total"] or 1
    shard_size = total_size / n_shards
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task_size = min(RANGE_BYTES, total_size / n_partitions, shard_size / 4)

    def get_limits(ranges: KeyRanges) -> list[float]:
        def get_limit(start: int, size: int) -> float:
            spans_shards = (
                start * n_shards // total_size
                != (start + size - 1) * n_shards // total_size
            )
            return (
                tolerance * shard_size
                if spans_shards and size <= task_size
                else task_size
            )

        return list(map(get_limit, ranges.weights_before(), ranges.weights))

    key = _sort_key(doc_sizes, max_group_fraction * shard_size)
    ranges = sample_ranges(doc_sizes, key, col("size"), get_limits)
    shards = []
    slot_offsets = []
    shard_row_counts = Counter()
    for start, weight, n_rows in zip(
        ranges.weights_before(), ranges.weights, ranges.n_rows
    ):
        shard = min((2 * start + weight) * n_shards // (2 * total_size), n_shards - 1)
        shards.append(shard)
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += n_rows
    index_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("text_hash", "id")) - 1
    )
    return keyed_docs.withColumn("range", ranges.index_of(key)).withColumns(
        {
            "shard": look_up(shards, col("range"), "int"),
            "slot": look_up(slot_offsets, col("range")) + index_in_range,
        }
    )


def _sort_key(doc_sizes: DataFrame, max_group_size: float) -> Column:
    """Build a key from the text hash, adding the id for the bounded number of oversized groups."""
    group_sizes = doc_sizes.groupBy("text_hash").agg(F.sum("size").alias("size"))
    hot_keys = [
        row[0] for row in group_sizes.filter(col("size") > max_group_size).collect()
    ]
    return array(
        "text_hash", when(col("text_hash").isin(hot_keys), col("id")).otherwise(0)
    )
