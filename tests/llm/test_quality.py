"""Test quality signals, label model fitting, and predictions against held-out labels."""

import random
from collections import Counter

import pytest

from tests.llm.brute_force import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tidelex.llm import quality, queries


def compute_reference_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_signals_match_reference(spark, small_data):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *load_sample_texts(small_data).values(),
        *(
            "".join(rng.choices(["a ", "b ", "b\n", "\n", "#\r"], k=n))
            for n in range(60)
        ),
        "a a a a a",
        "a a a a a a",
        f"a b c d e {generate_prose(2, 40)} a b c d e",
        f"a b c d e {generate_prose(2, 39)} a b c d e",
    ]
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = collect_by_id(
        quality.score_quality(documents(spark, list(enumerate(texts))))
    )
    for doc_id, text in enumerate(texts):
        assert tuple(
            actual[doc_id][column] for column in signal_columns
        ) == compute_reference_signals(text), text
    assert not any(row.kept for row in actual.values() if row.base_failed)


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = random.Random(1)
    accuracies = (0.95, 0.85, 0.75, 0.6, 0.9)
    pattern_counts = Counter()
    for _ in range(20_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[tuple(vote * (rng.random() < 0.7) for vote in votes)] += 1
    model = quality.fit_label_model(pattern_counts, len(accuracies))
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )
    assert model.log_odds((1, 0, -1, -1, 0)) > 0


def test_predictions_agree_with_held_out_labels(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet").selectExpr(
        "doc_id", "quality = 1"
    )
    predictions_df = queries.quality_verdicts(spark, medium_data).filter(
        "NOT base_failed"
    )
    confusion_matrix = Counter(
        row[1:]
        for row in labels_df.join(predictions_df["doc_id", "kept"], "doc_id").collect()
    )
    assert confusion_matrix[True, True] > 200 * confusion_matrix[True, False]
    assert confusion_matrix[False, False] > 10 * confusion_matrix[False, True]


def test_single_negative_vote_does_not_reject_document(spark):
    no_stop_words = " ".join(
        word for word in generate_prose(0, 300).split() if len(word) > 3
    )
    rows = [
        (0, no_stop_words),
        *((seed, generate_prose(seed, 60)) for seed in range(1, 30)),
    ]
    actual = collect_by_id(quality.score_quality(documents(spark, rows)))
    assert -1 in actual[0].votes
    assert all(row.kept for row in actual.values())


def test_filter_preserves_valid_rows_with_duplicate_or_null_ids(spark):
    low_quality_text = " | ".join(generate_prose(3, 90).split()[::3])
    valid_rows = [
        (1, generate_prose(1, 50)),
        (1, generate_prose(1, 50)),
        (None, generate_prose(2, 50), None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*valid_rows, (1, low_quality_text), (2, None), (3, "")])
    )
    filtered_df = quality.filter_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(filtered_df.collect()) == Counter(docs_df.head(3))
