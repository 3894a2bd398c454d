"""Relationships between categories: document overlap, hierarchy and vocabulary similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    sqrt,
    struct,
    try_divide,
)

from tidelex.operators.common.graphs import tree_roots
from tidelex.operators.common.overlap import compute_label_overlap
from tidelex.operators.corpus.documents import (
    get_document_categories,
    get_document_weights,
)
from tidelex.support.joins import repartition_for_fanout
from tidelex.support.scratch import materialize


def compute_category_overlap(assignments: DataFrame) -> DataFrame:
    """Compute the Jaccard index over documents for each category pair that shares a document."""
    return compute_label_overlap(
        assignments, ["doc_id"], "category"
    ).withColumnsRenamed({"label_a": "category_a", "label_b": "category_b"})


def infer_category_hierarchy(
    assignments: DataFrame, min_containment: float = 0.9
) -> DataFrame:
    """Infer the category tree from the assignments: ``category, n_docs, parent, root, depth``.

    A category's parent is the smallest larger category that contains at least a fraction
    ``min_containment`` of its documents. A threshold below 1 tolerates missing assignments.
    """
    category_a = struct(col("n_a").alias("n_docs"), col("category_a").alias("category"))
    category_b = struct(col("n_b").alias("n_docs"), col("category_b").alias("category"))
    parents = (
        compute_category_overlap(assignments)
        .filter(col("n_a") != col("n_b"))
        .filter(col("n_both") / least("n_a", "n_b") >= min_containment)
        .groupBy(least(category_a, category_b).category.alias("category"))
        .agg(F.min(greatest(category_a, category_b)).category.alias("parent"))
    )
    tree = materialize(
        assignments.groupBy("category")
        .agg(count_distinct("doc_id").alias("n_docs"))
        .join(parents, "category", "left")
    )
    roots = tree_roots(tree.select(col("category").alias("node"), "parent"))
    return tree.join(roots.withColumnRenamed("node", "category"), "category")


def compute_category_profile_similarity(
    assignments: DataFrame, entries: DataFrame
) -> DataFrame:
    """Compute ``cosine`` similarity of summed term weights for category pairs that share a term.

    The corpus is aggregated into category profiles before the self-join. Their size depends on the
    vocabulary and the number of categories, not on the number of documents.
    """
    profiles = (
        get_document_weights(entries)
        .join(get_document_categories(assignments), "doc_id")
        .groupBy("category", "term_id")
        .agg(F.sum("weight").alias("weight"))
    )
    norms = profiles.groupBy("category").agg(sqrt(F.sum(col("weight") ** 2)))
    profiles_by_term = repartition_for_fanout(profiles, "term_id")
    cosine = try_divide("dot_product", col("length_a") * col("length_b"))
    return (
        profiles_by_term.toDF("category_a", "term_id", "weight_a")
        .join(
            profiles_by_term.toDF("category_b", "term_id", "weight_b").hint("merge"),
            "term_id",
        )
        .filter(col("category_a") < col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(
            count("*").alias("n_shared_terms"),
            F.sum(col("weight_a") * col("weight_b")).alias("dot_product"),
        )
        .join(norms.toDF("category_a", "length_a"), "category_a")
        .join(norms.toDF("category_b", "length_b"), "category_b")
        .select("category_a", "category_b", "n_shared_terms", cosine.alias("cosine"))
    )
