"""Tests for corpus models: held-out quality, label leakage and model persistence."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tests.builders import (
    make_assignments_df,
    make_entries_df,
    collect_rows,
    sorted_rows,
)
from tidelex.models.category_classifier import N_PARTS, classify_stories
from tidelex.models.naive_bayes import NaiveBayes, rank_unseen_stories
from tidelex.models.story_clusters import cluster_stories
from tidelex.operators.corpus.documents import collect_term_sets


def test_saved_naive_bayes_model_scores_new_stories(spark, tmp_path):
    assignments = make_assignments_df(spark, "A 2", "A 3", "B 4", "held_out 6")
    entries = make_entries_df(spark, "2 x y", "3 x", "4 z", "6 w")
    rank_unseen_stories(assignments, entries, str(tmp_path / "model"))
    model = NaiveBayes.load(spark, str(tmp_path / "model"))
    assert sorted_rows(
        model.rank(collect_term_sets(make_entries_df(spark, "new z w", "strange w")))
    ) == [
        ("new", 1, "B", pytest.approx(math.log(1 / 3 * 2 / 4))),
        ("new", 2, "A", pytest.approx(math.log(2 / 3 * 1 / 6))),
        ("strange", 1, "A", pytest.approx(math.log(2 / 3))),
        ("strange", 2, "B", pytest.approx(math.log(1 / 3))),
    ]
    with pytest.raises(FileExistsError):
        model.save(str(tmp_path / "model"))


def micro_f1(predicted: set, actual: set) -> float:
    return 2 * len(predicted & actual) / (len(predicted) + len(actual))


@pytest.mark.parametrize("lines", [["1 a:1"], ["1 a:1 b:2", "2 a:1 b:2"]])
def test_clustering_handles_fewer_stories_than_clusters(spark, tmp_path, lines):
    clustered_df = cluster_stories(
        make_entries_df(spark, *lines), str(tmp_path / "centres")
    )
    assert [cosine for _, _, cosine in collect_rows(clustered_df)] == pytest.approx(
        [1] * len(lines)
    )


def test_classifier_learns_category_present_only_in_holdout_split(spark, tmp_path):
    doc_ids = spark.range(300).select(col("id").cast("string").alias("doc_id"))
    holdout_df = doc_ids.filter(pmod(xxhash64("doc_id"), lit(N_PARTS)) == 0)
    holdout_sample_ids = {int(doc_id) for (doc_id,) in collect_rows(holdout_df)[::2]}
    labels = {
        doc: "S" if doc in holdout_sample_ids else "ABC"[doc % 3] for doc in range(300)
    }
    assignments = make_assignments_df(
        spark, *(f"{label} {doc}" for doc, label in labels.items())
    )
    entries = make_entries_df(
        spark, *(f"{doc} {label}:1" for doc, label in labels.items())
    )
    predictions = collect_rows(classify_stories(assignments, entries, str(tmp_path)))
    assert all(
        predicted == [labels[int(doc_id)]] for doc_id, _, predicted in predictions
    )


def test_classifier_predicts_category_shared_by_all_stories(spark, tmp_path):
    assignment_lines = [
        f"{label} {doc}" for doc in range(200) for label in ("root", "ABC"[doc % 3])
    ]
    entries = make_entries_df(
        spark, *(f"{doc} t{doc % 3}:1 u{doc % 7}:1" for doc in range(210))
    )
    predictions = collect_rows(
        classify_stories(
            make_assignments_df(spark, *assignment_lines), entries, str(tmp_path)
        )
    )
    assert all(
        predicted == ["ABC"[int(doc_id) % 3], "root"]
        for doc_id, _, predicted in predictions
    )
