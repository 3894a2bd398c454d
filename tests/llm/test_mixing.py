"""Tests for source mixing: per-source targets, knapsack budget fitting and document sampling."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tests.llm.brute_force import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tidelex.llm import queries
from tidelex.llm.mixing import fit_budget, mix_sources, plan_mix, compute_source_targets


def test_excess_budget_is_redistributed_within_epoch_limits():
    sizes = {"a": 10, "b": 100, "c": 890, "empty": 0, "unweighted": 50}
    weights = {"a": 5, "b": 2, "c": 1, "empty": 5}
    targets = compute_source_targets(sizes, weights, budget=1000, max_epochs=3)
    assert targets == {"a": 30, "b": 300, "c": 670, "empty": 0, "unweighted": 0}
    assert compute_source_targets({"a": 10}, {"a": 1}, budget=1000, max_epochs=3) == {
        "a": 30
    }


def test_fit_budget_matches_brute_force_optimum():
    rng = random.Random(0)
    for seed in range(300):
        lengths = np.array(sorted(rng.sample(range(60), 4)))
        counts = np.array(rng.choices(range(1, 4), k=4))
        budget = rng.randrange(lengths @ counts)
        selected_counts = fit_budget(lengths, counts, budget, seed)
        candidates = np.array(list(product(*(range(count + 1) for count in counts))))
        assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
        assert (
            abs(lengths @ selected_counts - budget)
            == abs(candidates @ lengths - budget).min()
        )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 3000)
    counts = 10**9 // lengths
    budget = int(lengths @ counts) // 3 + 17
    selected_counts = fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(1 / 3, rel=0.01)


def test_source_mix_meets_targets_on_sample_data(spark, medium_data):
    texts = load_sample_texts(medium_data)
    rows = queries.source_mix(spark, medium_data).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, len(split_words(texts[doc_id]))) for doc_id in sorted(texts)
    ]
    sizes = Counter()
    sampled_sizes = Counter()
    subset_sums = defaultdict(lambda: 1)
    for row in rows:
        subset_sums[row.source] |= subset_sums[row.source] << row["size"]
        sizes[row.source] += row["size"]
        sampled_sizes[row.source] += row.taken
    weights = dict(zip(sorted(sizes), [5, 2, 1] * len(sizes)))
    targets = compute_source_targets(sizes, weights, sizes.total(), 3)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            float(targets[row.source]),
        )
        assert row.taken <= 3 * row["size"]
    for source, target in targets.items():
        remainder = round(target) % sizes[source]
        min_error = min(
            abs(n - remainder)
            for n in range(sizes[source] + 1)
            if subset_sums[source] >> n & 1
        )
        assert abs(sampled_sizes[source] - round(target)) == min_error


def test_sampling_equal_length_documents_depends_only_on_seed(spark):
    docs = documents(spark, [(doc_id, "two words", "hot") for doc_id in range(9000)])

    def sample_doc_ids(df, seed):
        plan_df = plan_mix(df, {"hot": 1}, budget=6002, seed=seed).filter(
            "n_copies = 1"
        )
        return {row.doc_id for row in plan_df.select("doc_id").collect()}

    baseline_ids = sample_doc_ids(docs, 1)
    assert len(baseline_ids) == 3001
    assert (
        sample_doc_ids(docs.repartition(5), 1)
        == baseline_ids
        != sample_doc_ids(docs, 2)
    )


def test_mixing_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, generate_prose(1, 10), "é"),
        *[(5, generate_prose(2, 10), "Z")] * 2,
        (6, None, "Z"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    seen_sources = []
    mixed_df = mix_sources(
        docs, lambda sources: seen_sources.extend(sources) or dict.fromkeys(sources, 1)
    )
    assert seen_sources == ["Z", "é", None]
    assert mixed_df.columns == docs.columns
    copies = Counter((row.doc_id, row.source) for row in mixed_df.collect())
    assert [copies[key] for key in [(None, "é"), (5, "Z"), (6, "Z"), (8, None)]] == [
        3,
        6,
        3,
        1,
    ]
