"""Test repeated passage detection and LCP arrays against brute-force references."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.brute_force import remove_spans, repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)
from tidelex.llm.burrows_wheeler import compute_lcp_array, suffix_array
from tidelex.llm.passages import (
    remove_repeated_passages,
    with_repeated_spans,
    strip_spans,
)

PIECES = [b"a", b"b", b"\0", b"\xff", b"ab" * 9]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(PIECES), min_size=1), st.integers(1, 40))
def test_lcp_array_is_exact_up_to_limit(pieces, limit):
    content = b"".join(pieces)
    text = np.frombuffer(content, np.uint8)
    suffix_order = suffix_array(text, limit)
    rotations = [
        (content * (limit + 1))[start : start + limit] for start in suffix_order
    ]
    assert rotations == sorted(rotations)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(rotations, rotations[1:]))]
    assert compute_lcp_array(text[suffix_order - 1], limit).tolist() == expected


def assert_matches_brute_force(
    spark, texts: list[str | None], min_length: int, **options
) -> None:
    doc_ids = random.Random(0).sample(range(-1000, 1000), len(texts))
    spans_df = with_repeated_spans(
        documents(spark, list(zip(doc_ids, texts))), min_length, **options
    )
    actual = collect_by_id(
        spans_df.select("doc_id", "spans", strip_spans(col("text"), col("spans")))
    )
    expected = repeated_spans(dict(zip(doc_ids, texts)), min_length)
    for doc_id, text in zip(doc_ids, texts):
        assert actual[doc_id][1:] == (
            expected[doc_id],
            remove_spans(text, expected[doc_id]),
        )


@pytest.mark.parametrize("crowded_bytes", [2**18, 500])
def test_spans_are_exact_with_skewed_anchors(spark, crowded_bytes):
    original = generate_prose(5, 300)
    shared = generate_prose(6, 60).replace("é", "e").replace("ü", "u")
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1][60_000:140_000],
        *[original] * 3,
        *(replace_random_words(original, seed, 4) for seed in range(10)),
        *(
            f"{generate_prose(n, 20)}<{n}{shared[: 60 + n % 60]}{n}>{generate_prose(-n, 20)}"
            for n in range(10, 150)
        ),
        *("a" * 40 + "b" + "a" * count + "b" + "a" * 70 for count in (50, 60, 60, 61)),
        *("x" * count for count in (99, 100, 101)),
        # Both halves are below the minimum length, and matches must not cross document boundaries.
        *(original[::-1][:80], original[::-1][80:160], original[::-1][:160]),
    ]
    assert_matches_brute_force(spark, texts, 100, crowded_bytes=crowded_bytes)


def test_dense_short_repeats_match_brute_force(spark):
    rng = random.Random(1)
    assert_matches_brute_force(
        spark, ["".join(rng.choices("aé", k=size)) for size in range(120)], 17
    )


def test_removal_preserves_multibyte_characters_and_edge_case_rows(spark):
    passage = generate_prose(1, 60)
    other_passage = generate_prose(2, 60)
    # The leading characters share their last UTF-8 byte; the trailing ones share their first.
    rows = [
        (1, f"ä{passage}é"),
        (2, f"Ĥ{passage}ü"),
        (3, passage),
        (None, f"<{other_passage}>"),
    ]
    rows += [(4, other_passage), (4, other_passage), (5, None), (6, "")]
    self_repeating_rows = [(7, f"{generate_prose(3, 90)}|" * 2)] * 2
    docs_df = with_conflicting_columns(
        documents(spark, rows + self_repeating_rows)
    ).coalesce(1)
    cleaned_df = remove_repeated_passages(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected = [
        rows[0],
        (2, "Ĥü"),
        (None, "<>"),
        *rows[4:],
        *[(7, f"{generate_prose(3, 90)}|")] * 2,
    ]
    assert Counter(cleaned_df.collect()) == Counter(
        with_conflicting_columns(documents(spark, expected)).collect()
    )
