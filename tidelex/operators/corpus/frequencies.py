"""Document frequencies of categories and terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, ln

from tidelex.operators.corpus.documents import get_min_stem_per_term
from tidelex.support.frames import all_not_null
from tidelex.support.scratch import materialize_with_metrics


def count_docs_per_category(assignments: DataFrame, entries: DataFrame) -> DataFrame:
    """Count assignments, distinct documents and distinct documents with terms per category."""
    docs_with_terms = (
        entries.select("doc_id").distinct().withColumn("has_terms", lit(True))
    )
    return (
        assignments.groupBy("doc_id", "category")
        .agg(count("*").alias("n_assignments"))
        .join(docs_with_terms, "doc_id", "left")
        .groupBy("category")
        .agg(
            F.sum("n_assignments").alias("n_category"),
            count("*").alias("n_docs"),
            count("has_terms").alias("n_docs_with_terms"),
        )
    )


def count_docs_per_term(entries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the minimum stem, entry count, document count and IDF of each term in ``entries``."""
    # The rollup's grand total counts all documents in the same pass.
    counts, metrics = materialize_with_metrics(
        entries.rollup("term_id").agg(
            count("*").alias("n_term"), count_distinct("doc_id").alias("n_docs")
        ),
        n_all_docs=F.max("n_docs"),
    )
    return (
        counts.filter(all_not_null("term_id"))
        .join(get_min_stem_per_term(dictionary), "term_id", "left")
        .select("term_id", "stem", "n_term", "n_docs")
        .withColumn("idf", ln((metrics["n_all_docs"] or 0) / col("n_docs")))
    )
