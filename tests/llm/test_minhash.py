"""Tests for MinHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from tests.llm.brute_force import near_duplicate_components, shingle_set
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)
from tidelex.llm.linking import connect_alike
from tidelex.llm.minhash import (
    drop_near_duplicates,
    match_threshold,
    near_duplicate_groups,
)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize("width, slice_rows", [(2, 256), (5, 8)])
def test_groups_match_brute_force_components(spark, width, slice_rows):
    original = generate_prose(7, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:3],
        replace_random_words(EDGE_CASE_TEXTS[-1], 0, 300),
        *(replace_random_words(original, seed, 1 + seed % 12) for seed in range(120)),
        *[original] * 40,
        # A transitive chain with disjoint endpoints, and pairs at and just below the threshold.
        *(make_numbered_words(start, start + 100) for start in range(200, 0, -10)),
        *(make_numbered_words(1000, 1000 + count + width - 1) for count in (100, 80)),
        *(make_numbered_words(2000, 2000 + count + width - 1) for count in (100, 79)),
        *("É b", "é b", "é  B", "b é"),
    ]
    docs = documents(spark, list(enumerate(texts)))
    rows_by_id = collect_by_id(near_duplicate_groups(docs, width, 80, slice_rows))
    expected = near_duplicate_components(dict(enumerate(texts)), width)
    assert {doc_id: row.component_id for doc_id, row in rows_by_id.items()} == expected
    for doc_id, row in rows_by_id.items():
        assert row.n_shingles == len(shingle_set(texts[doc_id], width))
        assert row.kept == (doc_id == row.component_id)


@pytest.mark.parametrize("width, least_own", [(1, 12), (2, 0), (5, 10)])
def test_templated_pages_match_brute_force_components(spark, width, least_own):
    rng = random.Random(width)
    vocabulary = [f"own{i}" for i in range(1500)]
    bodies = [rng.choices(vocabulary, k=rng.randint(least_own, 40)) for _ in range(250)]
    # Some bodies share a prefix so that matches at the threshold depend on a few rare shingles.
    for body in bodies[:150]:
        bodies.append(
            body[: rng.randint(1, 30)] + rng.choices(vocabulary, k=rng.randint(6, 14))
        )
    texts = {
        i: " ".join([make_numbered_words(0, 80), *body])
        for i, body in enumerate(bodies)
    }
    groups_df = near_duplicate_groups(
        documents(spark, list(texts.items())), width, 80, slice_rows=8
    )
    expected = near_duplicate_components(texts, width)
    assert 50 < len(set(expected.values())) < 350
    assert dict(groups_df.select("doc_id", "component_id").collect()) == expected


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    n_compared = spark.sparkContext.accumulator(0)

    def connect_alike_spy(members, comparer, slice_rows):
        def make_counting_comparer(batch):
            is_similar = comparer(batch)
            return lambda left, right: n_compared.add(len(left)) or is_similar(
                left, right
            )

        return connect_alike(members, make_counting_comparer, slice_rows)

    monkeypatch.setattr("tidelex.llm.minhash.connect_alike", connect_alike_spy)
    pages = [
        f"{generate_prose(0, 170)} {generate_prose(seed, 30 + seed % 40)}"
        for seed in range(1, 3001)
    ]
    pages += [
        replace_random_words(page, seed, 1) for seed, page in enumerate(pages[:300])
    ]
    groups_df = near_duplicate_groups(
        documents(spark, list(enumerate(pages))), slice_rows=32
    )
    expected = {doc_id: doc_id % 3000 for doc_id in range(len(pages))}
    assert dict(groups_df.select("doc_id", "component_id").collect()) == expected
    assert n_compared.value < 10 * len(pages)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a = generate_prose(1, 100)
    text_b = generate_prose(2, 100)
    expected = [
        (1, text_a),
        (1, text_b),
        (None, generate_prose(3, 100)),
        (8, None),
        (9, None),
    ]
    duplicates = [(1, text_a), (2, replace_random_words(text_a, 0, 1)), (None, text_b)]
    docs = with_conflicting_columns(documents(spark, duplicates + expected))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_match_threshold_allows_for_sampling_error():
    assert match_threshold(1.0) == 128
    assert 75 < match_threshold(0.8) < 85
