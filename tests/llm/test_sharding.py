"""Test sample-based range partitioning and shard assignment."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tidelex.llm import queries
from tidelex.llm.ranges import compute_balanced_ranges
from tidelex.llm.sharding import assign_shards, write_shards


def shard_sizes(rows: list) -> list[int]:
    """Return the size of each shard, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [sizes[shard] for shard in range(max(sizes) + 1)]


def test_oversized_ranges_are_split_down_to_single_keys(spark):
    weight = when(col("id") == 777, 10**6).otherwise(1 + col("id") % 7)
    weighted_df = spark.range(20_000).select(
        array(col("id") % 5000).alias("key"), weight.alias("w")
    )
    ranges = compute_balanced_ranges(weighted_df, col("key"), col("w"), max_weight=2000)
    range_stats_df = weighted_df.groupBy(ranges.index_of(col("key"))).agg(
        F.sum("w"), count_distinct("key")
    )
    for index, total_weight, n_keys in range_stats_df.collect():
        assert total_weight == ranges.weights[index]
        assert total_weight <= 2000 or n_keys == 1
    assert sum(ranges.n_rows) == 20_000


def test_sample_shards_are_balanced_and_colocate_duplicate_texts(spark, medium_data):
    texts = load_sample_texts(medium_data)
    rows = queries.shard_assignments(spark, medium_data).collect()
    sizes = shard_sizes(rows)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.1)
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_hot_key_is_split_across_shards(spark):
    rows = [(doc_id, generate_prose(doc_id % 2 * doc_id, 20)) for doc_id in range(4000)]
    docs_df = documents(spark, rows)
    assignments = assign_shards(docs_df, 5).collect()
    sizes = shard_sizes(assignments)
    assert sizes == pytest.approx([sum(sizes) / 5] * 5, rel=0.01)
    assert sorted(assign_shards(docs_df.repartition(7), 5).collect()) == sorted(
        assignments
    )


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id", None), *[(3, "twin")] * 5]
    write_shards(
        with_conflicting_columns(documents(spark, rows)), str(tmp_path / "out"), 3
    )
    shards_df = spark.read.parquet(str(tmp_path / "out"))
    assignments = shards_df.select(
        "doc_id", "text", "size", "shard", "slot", "`a.b`"
    ).collect()
    assert sum(shard_sizes(assignments)) == sum(
        len((row[1] or "").encode()) + 1 for row in rows
    )
    assert Counter(row[:2] for row in assignments) == Counter(row[:2] for row in rows)
