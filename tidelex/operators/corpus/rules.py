"""Association rules that route a document to a category based on a pair of terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    greatest,
    least,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
)

from tidelex.operators.corpus.documents import (
    build_document_sets,
    explode_categories,
    explode_terms,
    is_labelled,
)
from tidelex.support.joins import broadcast_if_small, repartition_for_fanout
from tidelex.support.scratch import materialize, materialize_with_metrics


def mine_category_term_rules(
    assignments: DataFrame,
    entries: DataFrame,
    min_docs: int = 5,
    min_support: float = 0.005,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine all rules ``term_a < term_b -> category`` with ``n_pair, n_rule, confidence``.

    Only documents with terms and a category are counted. A rule must hold in at least ``min_docs``
    of them, in a fraction ``min_support`` of them, and in a fraction ``min_confidence`` of those
    that contain both terms.

    As in Apriori, two terms are paired only if each individually meets the minimum support in the
    category. Support is a fraction, so the number of frequent terms does not grow with the corpus.
    """
    documents, metrics = materialize_with_metrics(
        build_document_sets(assignments, entries).filter(is_labelled()),
        n_docs=F.count("*"),
    )
    count = col("count")
    has_min_support = (count >= min_docs) & (
        count / max(metrics["n_docs"], 1) >= min_support
    )

    labelled_terms = explode_terms(explode_categories(documents))
    frequent_terms = (
        labelled_terms.groupBy("category", "term_id").count().filter(has_min_support)
    )
    rules = materialize(
        _find_frequent_pairs(
            labelled_terms, frequent_terms.drop("count"), has_min_support
        )
    )

    rule_terms = rules.select(
        explode(array("term_a", "term_b")).alias("term_id")
    ).distinct()
    pairs = _find_frequent_pairs(explode_terms(documents), rule_terms, has_min_support)
    return (
        rules.withColumnRenamed("count", "n_rule")
        .join(pairs.withColumnRenamed("count", "n_pair"), ["term_a", "term_b"])
        .select("term_a", "term_b", "category", "n_pair", "n_rule")
        .withColumn("confidence", col("n_rule") / col("n_pair"))
        .filter(col("confidence") >= min_confidence)
    )


def _find_frequent_pairs(
    doc_terms: DataFrame, candidates: DataFrame, has_min_support: Column
) -> DataFrame:
    """Return ``term_a < term_b, count`` for candidate term pairs that meet the minimum support.

    Columns of ``candidates`` other than ``term_id`` are grouping keys, and terms are paired within
    each group. Candidates are encoded as integer ids so that each task counts pairs in a compact
    table and shuffles only its partial aggregates.
    """
    group_cols = [name for name in candidates.columns if name != "term_id"]
    items = broadcast_if_small(
        candidates.withColumn("item", monotonically_increasing_id())
    )
    later_items = F.slice("items", col("place") + 2, size("items"))
    return (
        repartition_for_fanout(
            doc_terms.join(items, candidates.columns), "doc_id", *group_cols
        )
        .groupBy("doc_id", *group_cols)
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", posexplode("items").alias("place", "item"))
        .select("item", explode(later_items).alias("other_item"))
        .groupBy("item", "other_item")
        .count()
        .filter(has_min_support)
        .join(items, "item")
        .join(
            items.select("item", "term_id").toDF("other_item", "other_term"),
            "other_item",
        )
        .select(
            least("term_id", "other_term").alias("term_a"),
            greatest("term_id", "other_term").alias("term_b"),
            *group_cols,
            "count",
        )
    )
