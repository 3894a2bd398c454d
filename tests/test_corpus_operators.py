"""Tests for corpus operators against brute-force results and at threshold boundaries."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.builders import (
    make_assignments_df,
    make_entries_df,
    collect_rows,
    sorted_rows,
)
from tests.compare import sql_rows
from tidelex.operators.corpus import associations, categories, rules, sketches
from tidelex.queries.corpus import mining
from tidelex.sources.dataset import Dataset


def documents_by(column: str, relation: str, data_dir: str) -> dict[str, set]:
    docs_by_key = defaultdict(set)
    sql = f"-- uses: {relation}\nSELECT {column}, doc_id FROM {relation}"
    for key, doc_id in sql_rows(sql, data_dir):
        docs_by_key[key].add(doc_id)
    return docs_by_key


def index(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("dataset", ["small_data", "dirty_data"])
def test_keyword_cover_matches_greedy_reference(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    docs_by_term = documents_by("term_id", "doc_terms", data_dir)
    expected = []
    for category, category_docs in documents_by(
        "category", "doc_categories", data_dir
    ).items():
        matched_docs = set()
        for step in range(1, 6):
            neg_jaccard, best_term = min(
                (-index(matched_docs | docs, category_docs), term)
                for term, docs in docs_by_term.items()
            )
            if -neg_jaccard <= index(matched_docs, category_docs):
                break
            matched_docs = matched_docs | docs_by_term[best_term]
            expected.append(
                (category, step, best_term, len(matched_docs), -neg_jaccard)
            )
    assert sorted_rows(mining.category_keyword_cover(spark, data_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "min_jaccard, min_shared", [(0.5, 3), (0.2, 1), (0.75, 10), (1.0, 2)]
)
def test_pruning_preserves_all_term_associations(spark, min_jaccard, min_shared):
    rng = random.Random(0)
    docs_by_term = {}
    for group in range(40):
        base_docs = rng.sample(range(200), rng.choice([2, 3, 4, 6, 9, 20, 64, 150]))
        for variant, fraction in enumerate([1, 1, 0.8, 0.67, 0.5, 0.5]):
            docs_by_term[f"{group}-{variant}"] = set(
                rng.sample(base_docs, max(1, int(len(base_docs) * fraction)))
            )
    entries = make_entries_df(
        spark, *(f"{doc} {term}" for term in docs_by_term for doc in docs_by_term[term])
    )
    expected = [
        (
            a,
            b,
            len(docs_by_term[a] & docs_by_term[b]),
            index(docs_by_term[a], docs_by_term[b]),
        )
        for a, b in combinations(sorted(docs_by_term), 2)
        if len(docs_by_term[a] & docs_by_term[b]) >= min_shared
        and index(docs_by_term[a], docs_by_term[b]) >= min_jaccard
    ]
    assert (
        sorted_rows(
            associations.find_term_associations(entries, min_jaccard, min_shared)
        )
        == expected
    )


def test_parent_category_requires_90_percent_containment_and_more_documents(spark):
    docs_by_category = {
        "top": range(30),
        "in": range(21, 31),
        "out": range(22, 32),
        "twin": range(21, 31),
    }
    docs_by_category["leaf"] = range(25, 27)
    lines = (
        f"{category} {doc}"
        for category, docs in docs_by_category.items()
        for doc in docs
    )
    assert sorted_rows(
        categories.infer_category_hierarchy(make_assignments_df(spark, *lines))
    ) == [
        ("in", 10, "top", "top", 1),
        ("leaf", 2, "in", "top", 2),
        ("out", 10, None, "out", 0),
        ("top", 30, None, "top", 0),
        ("twin", 10, "top", "top", 1),
    ]


@pytest.mark.parametrize("n_docs, n_rules", [(1600, 1), (1601, 0)])
def test_rule_requires_minimum_support(spark, n_docs, n_rules):
    assignments = make_assignments_df(
        spark, *(f"{'AB'[doc >= 8]} {doc}" for doc in range(n_docs))
    )
    entries = make_entries_df(
        spark, *(f"{d} {'9 10' if d < 10 else 'x'}" for d in range(n_docs + 9))
    )
    actual = collect_rows(rules.mine_category_term_rules(assignments, entries))
    assert actual == [("10", "9", "A", 10, 8, 0.8)] * n_rules


@pytest.mark.parametrize("dataset, size", [("dirty_data", 4096), ("large_data", 1000)])
def test_estimated_jaccard_is_within_tolerance(spark, request, dataset, size):
    data = Dataset(spark, request.getfixturevalue(dataset))
    estimates_df = sketches.estimate_term_category_jaccard(
        data.assignments(), data.entries(), sketch_size=size
    )
    sql = """-- uses: document_jaccard
        SELECT avg((found.jaccard IS NOT NULL)::INT) FILTER (exact.jaccard >= 0.2),
            min(coalesce(exact.jaccard, 0)) FILTER (found.jaccard IS NOT NULL),
            max(abs(found.jaccard - exact.jaccard))
        FROM found FULL JOIN document_jaccard exact USING (category, term_id)"""
    [(recall, min_exact_jaccard, max_abs_error)] = sql_rows(
        sql, data.folder, found=estimates_df
    )
    assert recall >= 0.99
    assert min_exact_jaccard >= 0.1
    assert max_abs_error <= 0.05
