"""Term-category relevance scores based on the Jaccard index.

The steps up to :func:`compute_term_category_jaccard` count rows, for consistency with the published
score files. Their score is a true Jaccard index only if there are no duplicate assignments or
entries; otherwise it can exceed 1, be negative or be null. :func:`compute_document_jaccard` counts
distinct documents instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    lit,
    posexplode_outer,
    struct,
    xxhash64,
    zeroifnull,
)

from tidelex.functions.scores import chi_square, jaccard, lift
from tidelex.operators.corpus.documents import (
    get_document_categories,
    build_document_sets,
    explode_categories,
    explode_terms,
    is_labelled,
    collect_term_sets,
)
from tidelex.support.scratch import materialize_with_metrics

COUNT_COLUMNS = ("category", "term_id", "n_both", "n_category", "n_term")


def compute_category_totals(assignments: DataFrame) -> DataFrame:
    """Count assignments per category as ``n_category``, including documents without a vector."""
    return assignments.groupBy("category").agg(count("*").alias("n_category"))


def compute_term_totals(entries: DataFrame) -> DataFrame:
    """Count entries of any weight per term as ``n_term``, including unlabelled documents."""
    return entries.groupBy("term_id").agg(count("*").alias("n_term"))


def build_category_term_pairs(assignments: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each entry to its document's categories: ``doc_id, category, term_id, n_assignments``.

    Duplicate assignments are aggregated before the join to avoid quadratic fan-out when a
    document's lines were delivered many times.
    """
    pairs = entries.join(count_assignments(assignments), "doc_id")
    return pairs.select("doc_id", "category", "term_id", "n_assignments")


def count_assignments(assignments: DataFrame) -> DataFrame:
    """Aggregate to ``doc_id, category, n_assignments``. Pre-aggregated input is returned as is."""
    if "n_assignments" in assignments.columns:
        return assignments
    return assignments.groupBy("doc_id", "category").agg(
        count("*").alias("n_assignments")
    )


def count_cooccurrences(assignments: DataFrame, entries: DataFrame) -> DataFrame:
    """Count assignment-entry pairs that share a document: ``category, term_id, n_both``."""
    return (
        build_category_term_pairs(assignments, entries)
        .groupBy("category", "term_id")
        .agg(F.sum("n_assignments").alias("n_both"))
    )


def with_category_counts(counts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add each category's total, ``n_category``."""
    totals = compute_category_totals(assignments)
    return counts.join(totals, "category").select(*counts.columns, "n_category")


def with_term_counts(counts: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each term's total, ``n_term``."""
    return counts.join(compute_term_totals(entries), "term_id").select(
        *counts.columns, "n_term"
    )


def with_stems(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``stem``, with one row per matching dictionary line. Unmatched terms are dropped."""
    return counts.join(dictionary, "term_id").select(*counts.columns, "stem")


def with_jaccard(counts: DataFrame) -> DataFrame:
    """Add ``jaccard`` from ``n_both``, ``n_category`` and ``n_term``."""
    return counts.withColumn("jaccard", jaccard("n_both", "n_category", "n_term"))


def compute_contingency_counts(assignments: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute ``category, term_id, n_both, n_category, n_term`` for all co-occurring pairs.

    Equivalent to the steps above, but minimises work on ``vectors`` (``doc_id, term_ids``), by far
    the largest input. They are joined before being exploded and are scanned only once: a term
    counts towards ``n_term`` under its document's first category, or under null if there is none.
    """
    # The hash stops this aggregation from sharing the join's shuffle. Adaptive execution can split
    # the rows of a skewed document only if the join reads both sides directly from a shuffle.
    labels = (
        count_assignments(assignments)
        .groupBy(xxhash64("doc_id"), "doc_id")
        .agg(collect_list(struct("category", "n_assignments")).alias("labels"))
    )
    counts = (
        vectors.join(labels, "doc_id", "left")
        # A plain explode would add a filter on the array's size, which parses each line again.
        .select(explode_outer("term_ids").alias("term_id"), "labels")
        .filter(col("term_id").isNotNull())
        .select("term_id", posexplode_outer("labels").alias("place", "label"))
        .groupBy("label.category", "term_id")
        .agg(
            F.sum("label.n_assignments").alias("n_both"),
            count_if(zeroifnull("place") == 0).alias("n_term"),
        )
        .withColumn("n_term", F.sum("n_term").over(Window.partitionBy("term_id")))
    )
    return with_category_counts(counts, assignments).select(*COUNT_COLUMNS)


def compute_document_contingency_counts(documents: DataFrame) -> DataFrame:
    """Compute contingency counts from a materialized table of document sets.

    Unlike :func:`compute_contingency_counts`, this needs no join on ``doc_id``.
    """
    categories = explode_categories(documents)
    terms = explode_terms(documents)
    pairs = (
        explode_terms(categories)
        .groupBy("category", "term_id")
        .agg(count("*").alias("n_both"))
    )
    return with_term_counts(with_category_counts(pairs, categories), terms)


def compute_jaccard_scores(assignments: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return :func:`compute_contingency_counts` with a ``jaccard`` column added."""
    return with_jaccard(compute_contingency_counts(assignments, vectors))


def compute_term_category_jaccard(
    assignments: DataFrame, vectors: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return :func:`compute_jaccard_scores` with stems. Terms that share a stem are not merged."""
    return with_stems(compute_jaccard_scores(assignments, vectors), dictionary).select(
        "category", "term_id", "stem", "n_both", "n_category", "n_term", "jaccard"
    )


def compute_document_jaccard(assignments: DataFrame, entries: DataFrame) -> DataFrame:
    """Run :func:`compute_jaccard_scores` on deduplicated input, so scores are always in (0, 1]."""
    return compute_jaccard_scores(
        get_document_categories(assignments), collect_term_sets(entries)
    )


def compute_stem_category_jaccard(
    assignments: DataFrame, entries: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Run :func:`compute_document_jaccard` per stem, counting documents with any of its terms."""
    stem_entries = entries.join(dictionary.distinct(), "term_id").select(
        "doc_id", col("stem").alias("term_id")
    )
    return compute_document_jaccard(assignments, stem_entries).withColumnsRenamed(
        {"term_id": "stem", "n_term": "n_stem"}
    )


def compute_term_category_chi_square(
    assignments: DataFrame, entries: DataFrame
) -> DataFrame:
    """Compute ``category, term_id, n_both, chi_square, lift`` over labelled docs with terms."""
    labelled_docs, metrics = materialize_with_metrics(
        build_document_sets(assignments, entries).filter(is_labelled()),
        n_docs=count("*"),
    )
    counts = compute_document_contingency_counts(labelled_docs).withColumn(
        "n_docs", lit(metrics["n_docs"])
    )
    contingency_cols = ("n_both", "n_category", "n_term", "n_docs")
    return counts.select(
        "category",
        "term_id",
        "n_both",
        chi_square(*contingency_cols).alias("chi_square"),
        lift(*contingency_cols).alias("lift"),
    )
