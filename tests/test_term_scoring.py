"""Broadcast scoring matches join-based scoring without exploding to a row per term and category."""

import pytest

from tests.builders import sorted_rows
from tests.plans import executed_plan
from tidelex.models.category_classifier import EVERY_STORY, CategoryClassifier
from tidelex.models.naive_bayes import NaiveBayes
from tidelex.support.joins import MAX_BROADCAST_BYTES_KEY

VECTORS = "doc_id string, term_ids array<string>, weights array<double>"


@pytest.mark.parametrize("limit", ["0", "1000000"], ids=["joined", "broadcast"])
def test_classifier_explodes_vectors_only_above_broadcast_limit(spark, setting, limit):
    setting(MAX_BROADCAST_BYTES_KEY, limit)
    terms = [("x", "A", 4.0), ("x", "B", 1.0), ("y", "B", 2.0), ("z", "C", 1.0)]
    terms += [(EVERY_STORY, "root", 0.0)]
    rules = [("A", -1.0, 0.1, 1.0), ("B", -1.0, 0.1, 1.0), ("C", 5.0, 0.0, 0.0)]
    rules += [("root", 5.0, 0.0, 0.0)]
    model = CategoryClassifier(
        spark.createDataFrame(terms, ["term_id", "category", "log_odds"]),
        spark.createDataFrame(
            rules, ["category", "intercept", "per_strength", "per_share"]
        ),
    )
    docs = [
        ("1", ["x"], [1.0]),
        ("2", ["x", "y"], [0.6, 0.8]),
        ("3", ["unseen"], [1.0]),
    ]
    actual = model.predict(spark.createDataFrame(docs, VECTORS)).select(
        "doc_id", "predicted"
    )
    assert ("Generate" in executed_plan(actual)) == (limit == "0")
    assert sorted_rows(actual) == [
        ("1", ["A", "root"]),
        ("2", ["A", "B", "root"]),
        ("3", ["root"]),
    ]


@pytest.mark.parametrize("limit", ["0", "1000000"], ids=["joined", "broadcast"])
def test_naive_bayes_explodes_vectors_only_above_broadcast_limit(spark, setting, limit):
    setting(MAX_BROADCAST_BYTES_KEY, limit)
    categories = [(name, -1.0, 2.0) for name in "ABCD"]
    # B, C and D tie after rounding, so they rank by name even though D has the highest raw score.
    terms = [
        ("x", "B", 1.0),
        ("x", "C", 1 + 1e-8),
        ("x", "D", 1 + 2e-8),
        ("y", "D", 1.5),
    ]
    model = NaiveBayes(
        spark.createDataFrame(categories, ["category", "log_prior", "log_total"]),
        spark.createDataFrame(terms, ["term_id", "category", "evidence"]),
    )
    docs = [
        ("1", ["x"], [9.0]),
        ("2", ["y", "unseen", "x"], [9.0] * 3),
        ("3", ["new"], [9.0]),
    ]
    actual = model.rank(
        spark.createDataFrame([*docs, ("no terms", [], [])], VECTORS), k=2
    )
    assert ("Generate" in executed_plan(actual)) == (limit == "0")
    assert sorted_rows(actual) == [
        ("1", 1, "B", pytest.approx(-2)),
        ("1", 2, "C", pytest.approx(-2)),
        ("2", 1, "D", pytest.approx(-2.5)),
        ("2", 2, "B", pytest.approx(-4)),
        ("3", 1, "A", pytest.approx(-1)),
        ("3", 2, "B", pytest.approx(-1)),
    ]
