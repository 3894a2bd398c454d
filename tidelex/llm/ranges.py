"""Sample-based range partitioning: split rows into key ranges of known size.

Given exact totals for each range, a global running total only needs a window within each range,
so no task has to process more than one range's worth of rows.
"""

import json
import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, count, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from tidelex.llm.frames import let

SAMPLES_PER_PART = 32
PARTS_PER_SAMPLE = 2**15


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous key ranges, with the row count and total weight of each.

    Keys are arrays of longs. Each splitter is the inclusive lower bound of a range. The first
    range has no lower bound.
    """

    splitters: list[tuple[int, ...]]
    n_rows: list[int]
    weights: list[int]

    def index_of(self, key: Column) -> Column:
        """Return the index of the range that contains ``key``."""
        return _find_range_index(self.splitters, key)

    def weights_before(self) -> list[int]:
        """Return the exclusive prefix sums of the range weights."""
        return list(accumulate(self.weights[:-1], initial=0))


def look_up(values: Sequence, index: Column, value_type: str = "long") -> Column:
    """Return ``values[index]``, or null if out of bounds. A list of any length is one literal."""
    return get(from_json(lit(json.dumps(values)), f"array<{value_type}>"), index)


def sample_ranges(
    df: DataFrame,
    key: Column,
    weight: Column,
    get_limits: Callable[[KeyRanges], Sequence[float]],
) -> KeyRanges:
    """Split the key space until every range is within its weight limit or contains a single key.

    ``weight`` is a positive integer, and ``get_limits`` returns the maximum weight of each range.
    Each iteration collects at most about two million keys. Sampling is hash-based, so the result
    does not depend on partitioning. ``df`` is scanned several times and should have few columns.
    """
    df = df.select(
        key.cast("array<long>").alias("key"), weight.cast("long").alias("weight")
    )
    splitters: list[tuple[int, ...]] = []
    for iteration in count():
        bucketed = df.withColumn("range", _find_range_index(splitters, col("key")))
        ranges, splittable = _compute_range_stats(bucketed, splitters)
        # Target half the limit so that sampling error rarely pushes a subrange over it.
        n_parts = [
            (
                math.ceil(2 * total / max(limit, 1))
                if total > limit and index in splittable
                else 0
            )
            for index, (total, limit) in enumerate(
                zip(ranges.weights, get_limits(ranges))
            )
        ]
        if not any(n_parts):
            return ranges
        n_parts = [
            min(n_requested, PARTS_PER_SAMPLE) if n_preceding < PARTS_PER_SAMPLE else 0
            for n_requested, n_preceding in zip(n_parts, accumulate(n_parts, initial=0))
        ]
        splitters = sorted(
            {*splitters, *_sample_splitters(bucketed, ranges, n_parts, iteration)}
        )


def compute_balanced_ranges(
    df: DataFrame, key: Column, weight: Column, max_weight: int
) -> KeyRanges:
    """Compute ranges of at most ``max_weight``, small enough to use every shuffle partition."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def get_limits(ranges: KeyRanges) -> list[float]:
        return [min(max_weight, 2 * sum(ranges.weights) / n_partitions)] * len(
            ranges.weights
        )

    return sample_ranges(df, key, weight, get_limits)


def _find_range_index(splitters: list[tuple[int, ...]], key: Column) -> Column:
    """Count the splitters less than or equal to ``key`` using binary search."""
    if not splitters:
        return lit(0)
    steps = lit([2**bit for bit in reversed(range(len(splitters).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            splitter = look_up(splitters, index + step - 1, "array<long>")
            return when(splitter <= target, index + step).otherwise(index)

        return aggregate(steps, lit(0), advance)

    return let(key.cast("array<long>"), binary_search)


def _compute_range_stats(
    bucketed: DataFrame, splitters: list[tuple[int, ...]]
) -> tuple[KeyRanges, set[int]]:
    """Return exact totals per range and the indices of ranges with multiple distinct keys."""
    has_multiple_keys = F.min(xxhash64("key")) != F.max(xxhash64("key"))
    stats = (
        bucketed.groupBy("range")
        .agg(F.count("*"), F.sum("weight"), has_multiple_keys)
        .collect()
    )
    n_rows = [0] * (len(splitters) + 1)
    weights = [0] * (len(splitters) + 1)
    for index, row_count, total_weight, _ in stats:
        n_rows[index], weights[index] = row_count, total_weight
    return KeyRanges(splitters, n_rows, weights), {row[0] for row in stats if row[3]}


def _sample_splitters(
    bucketed: DataFrame, ranges: KeyRanges, n_parts: list[int], seed: int
) -> list[tuple[int, ...]]:
    """Choose splitters at the quantiles of a sample drawn with probability proportional to weight."""
    rates = [
        SAMPLES_PER_PART * n / max(total, 1)
        for n, total in zip(n_parts, ranges.weights)
    ]
    probability = col("weight") * look_up(rates, col("range"), "double")
    uniform_draw = pmod(xxhash64("key", lit(seed)), lit(2**53)) / 2**53
    sample = (
        bucketed.filter(probability > 0)
        .groupBy("range", "key")
        .agg(F.sum("weight").alias("weight"))
        .filter(uniform_draw < probability)
        .select("range", "key", greatest(probability, lit(1.0)))
        .collect()
    )
    splitter_counts: Counter = Counter()
    for index, range_sample in groupby(sorted(sample), key=lambda row: row[0]):
        _, keys, sample_weights = zip(*range_sample)
        cum_weights = list(accumulate(sample_weights))
        quantiles = (
            cum_weights[-1] * part / n_parts[index] for part in range(1, n_parts[index])
        )
        splitter_counts.update(
            tuple(keys[bisect_left(cum_weights, quantile)]) for quantile in quantiles
        )
    # Isolate hot keys that span a whole subrange: a longer array sorts right after its prefix.
    return [
        *splitter_counts,
        *((*key, 0) for key, frequency in splitter_counts.items() if frequency > 1),
    ]
