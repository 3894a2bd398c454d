"""Keyword selection for categories and category suggestions for documents, by Jaccard relevance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    lit,
    size,
    when,
)

from tidelex.functions.scores import jaccard
from tidelex.operators.common.ranking import top_per_group, with_place
from tidelex.operators.corpus.documents import (
    build_document_sets,
    explode_terms,
    get_min_stem_per_term,
)
from tidelex.operators.corpus.relevance import (
    compute_document_contingency_counts,
    compute_document_jaccard,
    with_jaccard,
)
from tidelex.support.frames import scalar, union_all
from tidelex.support.joins import broadcast_if_small
from tidelex.support.scratch import materialize

# Round scores for ranking so that floating-point summation order does not break ties.
SCORE_DECIMALS = 9


def _select_top_terms(scores: DataFrame, k: int) -> DataFrame:
    return top_per_group(scores, ["category"], [desc("jaccard"), "term_id"], k)


def get_top_terms_per_category(
    assignments: DataFrame, entries: DataFrame, dictionary: DataFrame, k: int = 20
) -> DataFrame:
    """Return each category's ``k`` most relevant terms, with their minimum stem if available."""
    return (
        _select_top_terms(compute_document_jaccard(assignments, entries), k)
        .join(get_min_stem_per_term(dictionary), "term_id", "left")
        .select("category", "place", "term_id", "stem", "n_both", "jaccard")
    )


def get_best_category_per_term(assignments: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each term's number of co-occurring categories and the two most relevant ones."""
    scores = compute_document_jaccard(assignments, entries)

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("place") == rank, col(column)))

    return (
        with_place(scores, ["term_id"], [desc("jaccard"), "category"])
        .groupBy("term_id")
        .agg(
            count("*").alias("n_categories"),
            value_at_rank(1, "category").alias("category"),
            value_at_rank(1, "jaccard").alias("jaccard"),
            value_at_rank(2, "category").alias("second_category"),
            value_at_rank(2, "jaccard").alias("second_jaccard"),
        )
    )


def suggest_categories(
    assignments: DataFrame, entries: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` categories for each unlabelled document by summed term relevance."""
    documents = materialize(build_document_sets(assignments, entries))
    scores = with_jaccard(compute_document_contingency_counts(documents))
    totals = (
        explode_terms(documents.filter(size("categories") == 0))
        .join(
            broadcast_if_small(scores.select("term_id", "category", "jaccard")),
            "term_id",
        )
        .groupBy("doc_id", "category")
        .agg(F.sum("jaccard").alias("score"))
    )
    order_by = [F.round("score", SCORE_DECIMALS).desc(), "category"]
    top_categories = top_per_group(totals, ["doc_id"], order_by, k)
    return top_categories.select("doc_id", "place", "category", "score")


def build_category_keyword_cover(
    assignments: DataFrame, entries: DataFrame, max_terms: int = 5
) -> DataFrame:
    """Greedily build an OR query for each category whose hits best match its documents.

    Each round adds the term that most improves the Jaccard index between hits and category, and a
    query is complete when no term does. All categories are processed together. Returns one row per
    added term: ``category, round_no, term_id`` and the query's ``n_hits`` and ``jaccard`` so far.
    """
    documents = materialize(build_document_sets(assignments, entries))
    # Marginal gain per term and query. A term that adds no true positives can only lower the score.
    gains = materialize(
        compute_document_contingency_counts(documents)
        .withColumnRenamed("n_term", "more_hits")
        .withColumnRenamed("n_both", "more_both")
    )
    initial_state = {
        "n_hits": lit(0),
        "n_both": lit(0),
        "jaccard": lit(0.0),
        "terms": array(),
    }
    rounds = [_add_best_terms(gains.withColumns(initial_state))]
    while len(rounds) < max_terms and not rounds[-1].isEmpty():
        gains = materialize(_update_marginal_gains(gains, rounds[-1], documents))
        rounds.append(
            _add_best_terms(gains.join(rounds[-1].drop("term_id"), "category"))
        )
    return union_all(rounds).select(
        "category", size("terms").alias("round_no"), "term_id", "n_hits", "jaccard"
    )


def _add_best_terms(candidates: DataFrame) -> DataFrame:
    """Extend each category's query with the ``term_id`` that most improves its score, if any."""
    extended = candidates.withColumns(
        {
            "n_hits": col("n_hits") + col("more_hits"),
            "n_both": col("n_both") + col("more_both"),
        }
    )
    new_jaccard = jaccard("n_both", "n_category", "n_hits")
    best_terms = _select_top_terms(
        extended.filter(new_jaccard > col("jaccard")).withColumn(
            "jaccard", new_jaccard
        ),
        1,
    )
    terms = concat("terms", array("term_id")).alias("terms")
    return broadcast_if_small(
        best_terms.select(
            "category", "term_id", terms, "n_category", "n_hits", "n_both", "jaccard"
        )
    )


def _update_marginal_gains(
    gains: DataFrame, queries: DataFrame, documents: DataFrame
) -> DataFrame:
    """Subtract the documents newly matched by each query's latest term from their terms' gains."""
    is_in_category = array_contains("categories", col("category"))
    latest_terms = scalar(queries, collect_set("term_id"))
    gain_deltas = (
        documents.withColumn("found_by", array_intersect("term_ids", latest_terms))
        .withColumn("term_id", explode("found_by"))
        .join(queries, "term_id")
        .filter(size(array_intersect("term_ids", "terms")) == 1)
        .withColumns({"more_hits": lit(-1), "more_both": -is_in_category.cast("int")})
    )
    columns = ["category", "term_id", "more_hits", "more_both"]
    return (
        gains.select(columns)
        .union(explode_terms(gain_deltas).select(columns))
        .groupBy("category", "term_id")
        .agg(
            F.sum("more_hits").alias("more_hits"), F.sum("more_both").alias("more_both")
        )
        .filter(col("more_both") > 0)
    )
