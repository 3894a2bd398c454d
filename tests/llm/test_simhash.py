"""Test SimHash against a reference implementation, and blocking against an all-pairs search."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.brute_force import ascii_lower, find_component_roots, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)
from tidelex.llm import simhash


def plain_simhash(text: str | None) -> int:
    votes = [0] * 64
    for word, count in Counter(split_words(ascii_lower(text))).items():
        word_hash = xxhash.xxh3_64_intdigest(word.encode())
        weight = min(len(word), 12) ** 2 * count.bit_length()
        for bit in range(64):
            votes[bit] += weight if word_hash >> bit & 1 else -weight
    return sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def clustered_fingerprints() -> list[int]:
    rng = random.Random(0)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 7)) for n in range(400)
    )
    return [(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks]


def test_fingerprints_match_reference(spark):
    original = generate_prose(1, 1000)
    texts = [
        original,
        replace_random_words(original, 0, 5),
        generate_prose(2, 1000),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    actual = docs_df.select(simhash.as_hex(simhash.fingerprint(docs_df.text))).collect()
    expected = list(map(plain_simhash, texts))
    assert actual == [(f"{value:016x}",) for value in expected]
    assert hamming_distance(*expected[:2]) < 8 < 20 < hamming_distance(*expected[1:3])


@pytest.mark.parametrize("radius, n_blocks, slice_rows", [(3, 6, 256), (4, 5, 8)])
def test_near_duplicate_classes_match_connected_components(
    spark, radius, n_blocks, slice_rows
):
    fingerprints = clustered_fingerprints()
    rows = [
        *enumerate(fingerprints),
        (1, fingerprints[1]),
        (None, fingerprints[2]),
        (999, None),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, fingerprint long")
    )
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    ]
    roots = find_component_roots(range(len(fingerprints)), edges)
    actual_df = simhash.with_near_duplicate_classes(
        docs_df, radius, n_blocks, slice_rows
    )
    expected = [*roots.items(), (1, roots[1]), (None, roots[2]), (999, None)]
    assert Counter(actual_df.select("doc_id", "class_id").collect()) == Counter(
        expected
    )


def test_radius_search_returns_each_match_once(spark):
    fingerprints = clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(
        [*enumerate(fingerprints), (0, None)], "doc_id long, fingerprint long"
    )
    actual = simhash.find_within_radius(
        fingerprints_df.filter(col("doc_id") % 20 == 0), fingerprints_df
    ).collect()
    pairs = {
        (query, candidate, hamming_distance(query, candidate))
        for query in fingerprints[::20]
        for candidate in fingerprints
    }
    assert sorted(actual) == sorted(pair for pair in pairs if pair[2] <= 3)
