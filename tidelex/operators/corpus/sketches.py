"""Approximate term relevance for corpora where scoring every pair is too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    xxhash64,
)

from tidelex.functions.scores import jaccard
from tidelex.operators.corpus.documents import (
    get_document_categories,
    get_document_terms,
)
from tidelex.operators.corpus.relevance import (
    compute_category_totals,
    count_cooccurrences,
)
from tidelex.support.joins import broadcast_if_small
from tidelex.support.scratch import materialize

# 2**14 registers give a standard error under 1%, and small counts are exact.
SKETCH_PRECISION = 14


def estimate_term_category_jaccard(
    assignments: DataFrame,
    entries: DataFrame,
    min_jaccard: float = 0.15,
    sketch_size: int = 4096,
) -> DataFrame:
    """Return ``category, term_id, jaccard`` where the estimated score is at least ``min_jaccard``.

    Each category is summarised by a MinHash sketch: the roughly ``sketch_size`` documents with the
    smallest hashes. A strongly related term occurs in a large fraction of the category's documents,
    and the sketch estimates that fraction to within about 0.01. Candidate terms are then counted
    over the whole corpus with HyperLogLog. Only the entries of sketched documents are shuffled, and
    their number does not grow with the corpus.
    """
    categories = get_document_categories(assignments)
    hash_rank = (xxhash64("doc_id") / 2.0**64 + 0.5) * col("n_category")
    sketches = materialize(
        categories.join(compute_category_totals(categories), "category").filter(
            hash_rank <= sketch_size
        )
    )
    sketch_counts = sketches.groupBy("category", "n_category").agg(
        count("*").alias("n_sketched")
    )
    sketched_docs = broadcast_if_small(sketches.select("doc_id").distinct())
    sketched_terms = get_document_terms(
        entries.join(sketched_docs, "doc_id", "left_semi")
    )
    candidates = materialize(
        count_cooccurrences(sketches, sketched_terms)
        .join(sketch_counts, "category")
        .filter(col("n_both") / col("n_sketched") >= min_jaccard)
    )

    candidate_terms = broadcast_if_small(candidates.select("term_id").distinct())
    doc_frequencies = (
        entries.join(candidate_terms, "term_id", "left_semi")
        .groupBy("term_id")
        .agg(
            hll_sketch_estimate(hll_sketch_agg("doc_id", SKETCH_PRECISION)).alias(
                "n_term"
            )
        )
    )
    estimated_overlap = col("n_both") * (col("n_category") / col("n_sketched"))
    return (
        candidates.join(doc_frequencies, "term_id")
        .withColumn("n_both", least(estimated_overlap, col("n_term")))
        .select(
            "category",
            "term_id",
            jaccard("n_both", "n_category", "n_term").alias("jaccard"),
        )
        .withColumn("jaccard", least("jaccard", lit(1.0)))
        .filter(col("jaccard") >= min_jaccard)
    )
