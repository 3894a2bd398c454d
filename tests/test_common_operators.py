"""Test the skew-resistant operators against single-machine reference implementations."""

import random
import statistics
from collections import Counter
from datetime import timezone

import pytest
from pyspark.sql.functions import col

from tests.builders import time_at, make_df, collect_rows, sorted_rows
from tidelex.functions.times import DAY, HOUR, MINUTE
from tidelex.operators.common.graphs import connected_components, tree_roots
from tidelex.operators.common.medians import compute_exact_medians
from tidelex.operators.common.sequences import with_sequence_columns


@pytest.mark.parametrize(
    "slice_width, crowded_rows", [(MINUTE, 999), (HOUR, 8), (30 * DAY, 999)]
)
def test_sequence_columns_are_independent_of_time_bucketing(
    spark, slice_width, crowded_rows
):
    rng = random.Random(0)
    records, expected = [], []
    for key, size in [("hot", 300), ("lone", 1), ("sparse", 6)]:
        times = [time_at(minute) for minute in sorted(rng.sample(range(2000), size))]
        values = [rng.choice([0, 0, 0, 0, 1]) for _ in times]
        padded_times, run_no = [None, *times, None], 0
        for index, (time, value) in enumerate(zip(times, values)):
            run_no += index == 0 or value != values[index - 1]
            records.append((key, time.replace(tzinfo=timezone.utc), value))
            expected.append(
                (
                    key,
                    time,
                    padded_times[index],
                    padded_times[index + 2],
                    index + 1,
                    run_no,
                )
            )
    rng.shuffle(records)
    actual_df = with_sequence_columns(
        make_df(spark, "key time value", records),
        "key",
        "time",
        lambda previous, row: previous.value != row.value,
        slice_width,
        crowded_rows,
    )
    previous_time = col("previous.time").alias("before")
    next_time = col("next.time").alias("after")
    assert (
        sorted_rows(
            actual_df.select(
                "key", "time", previous_time, next_time, "row_no", "run_no"
            )
        )
        == expected
    )


def test_exact_medians(spark):
    rng = random.Random(0)
    groups = {
        None: [0.0, 100.0],
        "one": [3.0],
        "tied": [1.0, 1.0, 1.0, 9.0],
        "narrow": [5 + rng.random() * 1e-6 for _ in range(40)],
        "wide": [float(rng.randrange(300)) for _ in range(501)],
    }
    counts = [
        (key, *pair)
        for key, values in groups.items()
        for pair in Counter(values).items()
    ]
    medians_df = compute_exact_medians(
        make_df(spark, "key value n", counts), ["key"], "value", "n"
    )
    assert dict(collect_rows(medians_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((299, leaf) for leaf in range(200, 299))]
    edges += [(300, 301), (301, 302), (302, 300), (301, 300)]
    groups = [range(150), range(200, 300), range(300, 303)]
    components_df = connected_components(make_df(spark, "source target", edges))
    assert sorted_rows(components_df) == [
        (node, group[0], len(group)) for group in groups for node in group
    ]


def test_tree_roots_at_any_depth(spark):
    parents = [(0, None), *((node, node - 1) for node in range(1, 40)), (50, None)]
    roots_df = tree_roots(make_df(spark, "node parent", parents))
    assert sorted_rows(roots_df) == [
        *((node, 0, node) for node in range(40)),
        (50, 50, 0),
    ]
