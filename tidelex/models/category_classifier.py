"""A two-stage multi-label classifier that predicts all categories of a document.

The first stage weights each term in the categories where it is significantly over-represented, and
sums a document's weighted terms into a score per category. The second stage is a single logistic
regression shared by all categories. Its features come from that score, its ratio to the document's
highest score and the category prior. Training takes a few passes over the corpus regardless of the
number of categories.
"""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    ln,
    pmod,
    rint,
    sort_array,
    sqrt,
    try_divide,
    xxhash64,
)

from tidelex.functions.scores import chi_square
from tidelex.models.holdout import TEST, TRAIN, assign_split_role
from tidelex.models.tables import TableModel
from tidelex.models.term_matrix import Shortlist, TermMatrix
from tidelex.models.vectors import explode_weights, presence_vectors
from tidelex.operators.corpus.documents import (
    explode_categories,
    is_labelled,
    with_categories,
)
from tidelex.operators.corpus.relevance import (
    compute_category_totals,
    compute_document_contingency_counts,
)
from tidelex.support.scratch import materialize, materialize_with_metrics

# Keep term-category pairs that co-occur in enough documents and are significant at the 1% level.
MIN_SHARED_DOCS, MIN_CHI_SQUARE = 2, 6.63
# Categories this common have few distinctive terms, so they are candidates for every document. Each
# is linked to a zero-weight sentinel term added to all documents; real term IDs contain no spaces.
COMMON_PRIOR, EVERY_STORY = 0.25, "every story"
# Pseudo-count of documents at the category prior, which shrinks rare terms' weights towards zero.
SMOOTHING_DOCS = 2.0
# Number of training folds. One fold is held out of the first stage to train the second stage.
# The first stage is then refitted on all folds.
N_PARTS = 5
# The second stage trains on feature values rounded to this step and weighted by their counts.
FEATURE_STEP = 0.05
FEATURES = ("strength", "share_of_best", "prior_log_odds")
# Log-odds of 40%: F1 is highest with a decision threshold slightly below 50%.
DECISION_LOG_ODDS = -0.4
# Fallback when the second stage cannot be fitted: predict categories with at least half the top score.
DEFAULT_RULE = (DECISION_LOG_ODDS - 0.5, 0.0, 1.0, 0.0)


@dataclass(frozen=True)
class CategoryClassifier(TableModel):
    """A model of first-stage weights (``terms``) and per-category decision rules (``rules``)."""

    terms: DataFrame
    rules: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "CategoryClassifier":
        """Fit on a materialized DataFrame of presence vectors and their ``categories``."""
        is_holdout = pmod(xxhash64("doc_id"), lit(N_PARTS)) == 0
        initial_terms, initial_priors = _fit_first_stage(train_df.filter(~is_holdout))
        examples = (
            _score_categories(
                train_df.filter(is_holdout),
                initial_terms,
                initial_priors,
                _shortlist_all_matched,
            )
            .join(train_df.filter(is_holdout).select("doc_id", "categories"), "doc_id")
            .withColumn(
                "label", array_contains("categories", col("category")).cast("double")
            )
            .join(initial_priors, "category")
        )
        terms, priors = _fit_first_stage(train_df)
        intercept, strength_coef, share_coef, prior_coef = _fit_decision_rule(examples)
        rules = priors.select(
            "category",
            (intercept + prior_coef * col("prior_log_odds")).alias("intercept"),
            lit(strength_coef).alias("per_strength"),
            lit(share_coef).alias("per_share"),
        )
        return cls(terms, rules)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``predicted`` to presence vectors: an ascending, possibly empty array of categories."""
        log_odds = (
            col("intercept")
            + col("per_strength") * col("strength")
            + col("per_share") * col("share_of_best")
        )
        predictions = (
            _score_categories(documents, self.terms, self.rules, _shortlist_categories)
            .join(self.rules, "category")
            .filter(log_odds >= DECISION_LOG_ODDS)
            .groupBy("doc_id")
            .agg(sort_array(collect_set("category")).alias("predicted"))
        )
        predicted = coalesce("predicted", array())
        return documents.join(predictions, "doc_id", "left").withColumn(
            "predicted", predicted
        )


def _fit_first_stage(train_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the per-category term weights and the category priors."""
    terms = materialize(_compute_term_weights(train_df))
    return (
        terms.drop("prior_log_odds"),
        terms.select("category", "prior_log_odds").distinct(),
    )


def _compute_term_weights(train_df: DataFrame) -> DataFrame:
    """Compute how much each significant term increases a category's ``log_odds``."""

    def logit(probability: Column) -> Column:
        return ln(probability / (1 - probability))

    n_docs = train_df.count()
    prior = col("n_category") / (n_docs + 1)
    posterior = (col("n_both") + SMOOTHING_DOCS * prior) / (
        col("n_term") + SMOOTHING_DOCS
    )
    significant_terms = (
        compute_document_contingency_counts(train_df)
        .withColumn("n_docs", lit(n_docs))
        .filter((col("n_both") >= MIN_SHARED_DOCS) & (posterior > prior))
        .filter(
            chi_square("n_both", "n_category", "n_term", "n_docs") >= MIN_CHI_SQUARE
        )
        .withColumn("log_odds", logit(posterior) - logit(prior))
    )
    common_categories = (
        compute_category_totals(explode_categories(train_df))
        .filter(prior >= COMMON_PRIOR)
        .withColumns({"term_id": lit(EVERY_STORY), "log_odds": lit(0.0)})
    )
    return significant_terms.unionByName(
        common_categories, allowMissingColumns=True
    ).select("term_id", "category", "log_odds", logit(prior).alias("prior_log_odds"))


def _score_categories(
    documents: DataFrame,
    terms: DataFrame,
    categories: DataFrame,
    build_shortlist: Callable[[TermMatrix], Shortlist],
) -> DataFrame:
    """Compute ``strength`` and ``share_of_best`` for document-category pairs that share a term.

    Rows rejected by the filter from ``build_shortlist`` may be omitted.
    """
    matrix = TermMatrix.if_small(terms, "log_odds", categories)
    vectors = documents.select(
        "doc_id",
        array_append("term_ids", EVERY_STORY).alias("term_ids"),
        array_append("weights", 0.0).alias("weights"),
    )
    scores = (
        matrix.sums(vectors, build_shortlist(matrix))
        if matrix
        else _sum_scores_with_join(vectors, terms)
    )
    share = coalesce(try_divide("total", "best_total"), lit(0.0))
    return scores.withColumns({"strength": sqrt("total"), "share_of_best": share})


def _sum_scores_with_join(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute each document's per-category ``total`` and ``best_total``, for a model of any size."""
    return (
        explode_weights(documents)
        .join(terms, "term_id")
        .groupBy("doc_id", "category")
        .agg(F.sum(col("weight") * col("log_odds")).alias("total"))
        .withColumn("best_total", F.max("total").over(Window.partitionBy("doc_id")))
    )


def _shortlist_all_matched(_: TermMatrix) -> Shortlist:
    return lambda totals, is_matched, n_known: is_matched


def _shortlist_categories(matrix: TermMatrix) -> Shortlist:
    """Build a filter for categories that meet the decision threshold, with a rounding tolerance."""
    intercept, strength_coef, share_coef = matrix.per_category(
        "intercept", "per_strength", "per_share"
    )

    def shortlist(
        totals: np.ndarray, is_matched: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        max_totals = totals.max(axis=1, keepdims=True)
        shares = totals / np.where(max_totals == 0, 1, max_totals)
        log_odds = intercept + strength_coef * np.sqrt(totals) + share_coef * shares
        return is_matched & (log_odds >= DECISION_LOG_ODDS - 1e-9)

    return shortlist


def _fit_decision_rule(examples: DataFrame) -> tuple[float, ...]:
    """Fit the second stage and return its intercept and coefficients for :data:`FEATURES`."""
    rounded = [
        (rint(col(name) / FEATURE_STEP) * FEATURE_STEP).alias(name) for name in FEATURES
    ]
    counts, label_range = materialize_with_metrics(
        examples.groupBy("label", *rounded).count(),
        least=F.min("label"),
        greatest=F.max("label"),
    )
    if label_range["least"] == label_range["greatest"]:
        return DEFAULT_RULE
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        counts
    )
    model = LogisticRegression(weightCol="count", regParam=1e-6, tol=1e-5).fit(vectors)
    return (model.intercept, *map(float, model.coefficients))


def compute_precision_recall(predictions: DataFrame) -> DataFrame:
    """Compute per-category precision and recall of ``predicted`` against the true ``categories``."""
    is_predicted = array_contains("predicted", col("category"))
    is_actual = array_contains("categories", col("category"))
    return (
        predictions.withColumn(
            "category", explode(array_union("predicted", "categories"))
        )
        .groupBy("category")
        .agg(
            count_if(is_predicted).alias("n_predicted"),
            count_if(is_actual).alias("n_actual"),
            count_if(is_predicted & is_actual).alias("n_correct"),
        )
        .withColumn("precision", try_divide("n_correct", "n_predicted"))
        .withColumn("recall", try_divide("n_correct", "n_actual"))
    )


def classify_stories(
    assignments: DataFrame, entries: DataFrame, output_dir: str
) -> DataFrame:
    """Fit on the training split only and return ``doc_id, role, categories`` for every document.

    Writes the model to ``output_dir/model`` and its test-set precision and recall to
    ``output_dir/test_report``.
    """
    documents = materialize(
        with_categories(presence_vectors(entries), assignments).select(
            "*", assign_split_role("doc_id", is_labelled())
        )
    )
    model = CategoryClassifier.fit(documents.filter(col("role") == TRAIN))
    model = model.save(posixpath.join(output_dir, "model"))
    predictions = materialize(model.predict(documents).drop("term_ids", "weights"))
    report = compute_precision_recall(predictions.filter(col("role") == TEST))
    report.write.parquet(posixpath.join(output_dir, "test_report"))
    return predictions.select("doc_id", "role", col("predicted").alias("categories"))
