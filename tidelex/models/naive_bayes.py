"""Naive Bayes over document term sets, with add-one (Laplace) smoothing."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    ln,
    size,
)

from tidelex.models.holdout import is_held_out
from tidelex.models.tables import TableModel
from tidelex.models.term_matrix import TermMatrix
from tidelex.operators.common.ranking import top_per_group
from tidelex.operators.corpus.documents import (
    build_document_sets,
    explode_categories,
    explode_terms,
    is_labelled,
)
from tidelex.support.frames import scalar
from tidelex.support.joins import broadcast_if_small
from tidelex.support.scratch import materialize

# Round scores so that sums differing only in floating-point addition order rank as ties.
SCORE_DECIMALS = 6


@dataclass(frozen=True)
class NaiveBayes(TableModel):
    """A sparse model that stores only the term-category pairs observed in training.

    A document with ``n`` in-vocabulary terms scores ``log_prior - n * log_total`` in a category,
    plus the ``evidence``, ``ln(count + 1)``, of each of its terms observed in that category.
    """

    categories: DataFrame
    terms: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "NaiveBayes":
        """Fit on a materialized DataFrame of documents with ``term_ids`` and ``categories``."""
        examples = explode_categories(train_df)
        n_total_docs = scalar(train_df, count("*"))
        vocabulary_size = scalar(explode_terms(train_df), count_distinct("term_id"))
        categories = (
            examples.groupBy("category")
            .agg(count("*").alias("n_docs"), F.sum(size("term_ids")).alias("n_terms"))
            .select(
                "category",
                ln(col("n_docs") / n_total_docs).alias("log_prior"),
                ln(col("n_terms") + vocabulary_size).alias("log_total"),
            )
        )
        terms = (
            explode_terms(examples)
            .groupBy("term_id", "category")
            .agg(ln(count("*") + 1).alias("evidence"))
        )
        return cls(categories, terms)

    def rank(self, documents: DataFrame, k: int = 3) -> DataFrame:
        """Return ``doc_id, place, category, score`` for each document's top ``k`` categories."""
        matrix = TermMatrix.if_small(self.terms, "evidence", self.categories)
        scores = (
            self._in_tasks(matrix, documents, k)
            if matrix
            else self._by_join(documents, k)
        )
        return _select_top_categories(scores, "doc_id", k).select(
            "doc_id", "place", "category", "score"
        )

    def _in_tasks(self, matrix: TermMatrix, documents: DataFrame, k: int) -> DataFrame:
        """Score every category and return those that could rank in the top ``k`` after rounding."""
        log_prior, log_total = matrix.per_category("log_prior", "log_total")
        effective_k = min(k, len(log_prior))

        def is_top_k_candidate(
            evidence: np.ndarray, _: np.ndarray, n_known: np.ndarray
        ) -> np.ndarray:
            scores = log_prior - n_known * log_total + evidence
            kth_score = np.partition(scores, -effective_k, axis=1)[:, [-effective_k]]
            return scores >= kth_score - 2 * 10**-SCORE_DECIMALS

        non_empty_docs = documents.filter(size("term_ids") > 0).select(
            "doc_id", "term_ids"
        )
        return (
            matrix.sums(non_empty_docs, is_top_k_candidate)
            .withColumnRenamed("total", "evidence")
            .join(broadcast(self.categories), "category")
        )

    def _by_join(self, documents: DataFrame, k: int) -> DataFrame:
        """Find top-``k`` candidate categories using joins, for a model of any size."""
        doc_terms = explode_terms(documents.select("doc_id", "term_ids"))
        vocabulary = (
            self.terms.select("term_id").distinct().withColumn("is_known", lit(True))
        )
        doc_lengths = materialize(
            doc_terms.join(broadcast_if_small(vocabulary), "term_id", "left")
            .groupBy("doc_id")
            .agg(count("is_known").alias("n_known"))
        )
        return (
            doc_terms.join(broadcast_if_small(self.terms), "term_id")
            .drop("term_id")
            .unionByName(self._likeliest_without_evidence(doc_lengths, k))
            .groupBy("doc_id", "category")
            .agg(F.sum("evidence").alias("evidence"))
            .join(broadcast_if_small(self.categories), "category")
            .join(doc_lengths, "doc_id")
        )

    def _likeliest_without_evidence(self, doc_lengths: DataFrame, k: int) -> DataFrame:
        """Return the categories that could rank in a document's top ``k`` with no matching terms.

        Their scores depend only on document length, so they are ranked once per length instead of
        scoring every document against every category. The number of distinct lengths is small, as
        it is bounded by the term count of the longest document.
        """
        by_length = self.categories.withColumn(
            "lengths",
            scalar(doc_lengths.select("n_known").distinct(), collect_list("n_known")),
        ).select(*self.categories.columns, explode("lengths").alias("n_known"))
        top_categories = _select_top_categories(
            by_length.withColumn("evidence", lit(0.0)), "n_known", k
        )
        return doc_lengths.join(top_categories, "n_known").select(
            "doc_id", "category", "evidence"
        )


def _score() -> Column:
    return col("log_prior") - col("n_known") * col("log_total") + col("evidence")


def _select_top_categories(candidates: DataFrame, group_key: str, k: int) -> DataFrame:
    order_by = [F.round("score", SCORE_DECIMALS).desc(), "category"]
    return top_per_group(
        candidates.withColumn("score", _score()), [group_key], order_by, k
    )


def rank_unseen_stories(
    assignments: DataFrame, entries: DataFrame, model_path: str
) -> DataFrame:
    """Fit and save a model, and rank categories for the held-out and unlabelled documents."""
    documents = materialize(
        build_document_sets(assignments.filter(~is_held_out("doc_id")), entries)
    )
    model = NaiveBayes.fit(documents.filter(is_labelled())).save(model_path)
    return model.rank(documents.filter(~is_labelled()))
