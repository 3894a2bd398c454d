"""Documents represented as deduplicated sets of terms and categories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    left,
    length,
    lit,
    pmod,
    size,
)

from tidelex.support.frames import keep

N_BUCKETS = 4096


def document_bucket() -> Column:
    """Return a hash bucket for laying out a stored table so that a batch avoids a full scan.

    Ids that differ only in their last three characters share a bucket, so consecutively numbered
    documents, which arrive together, span few buckets.
    """
    return pmod(F.hash(left("doc_id", length("doc_id") - 3)), lit(N_BUCKETS))


def collect_term_sets(entries: DataFrame) -> DataFrame:
    """Aggregate entries into one ``doc_id, term_ids`` row per document.

    Duplicates are dropped before the shuffle, so a set is bounded by the vocabulary size no matter
    how many lines share the document id.
    """
    return entries.groupBy("doc_id").agg(collect_set("term_id").alias("term_ids"))


def with_categories(
    documents: DataFrame, assignments: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each document's set of ``categories``, which is empty if it has none."""
    labels = assignments.groupBy("doc_id").agg(
        collect_set("category").alias("categories")
    )
    categories = coalesce("categories", array())
    return documents.join(labels, "doc_id", how).withColumn("categories", categories)


def build_document_sets(assignments: DataFrame, entries: DataFrame) -> DataFrame:
    """Build one ``doc_id, term_ids, categories`` row per document. One of the sets may be empty."""
    documents = with_categories(collect_term_sets(entries), assignments, "full")
    return documents.withColumn("term_ids", coalesce("term_ids", array()))


def is_labelled() -> Column:
    """Check whether a row from :func:`build_document_sets` has both a term and a category."""
    return (size("term_ids") > 0) & (size("categories") > 0)


def explode_categories(documents: DataFrame) -> DataFrame:
    """Explode ``categories`` into one row per ``category``."""
    return documents.withColumn("category", explode("categories")).drop("categories")


def explode_terms(documents: DataFrame) -> DataFrame:
    """Explode ``term_ids`` into one row per ``term_id``."""
    return documents.withColumn("term_id", explode("term_ids")).drop("term_ids")


def get_document_terms(entries: DataFrame) -> DataFrame:
    """Return distinct ``doc_id, term_id``, partitioned for joins and aggregations by document."""
    return explode_terms(collect_term_sets(entries))


def get_document_categories(assignments: DataFrame) -> DataFrame:
    """Return distinct ``doc_id, category`` pairs."""
    return assignments.select("doc_id", "category").distinct()


def get_document_weights(entries: DataFrame) -> DataFrame:
    """Return the maximum ``weight`` per ``doc_id, term_id``, keeping only positive weights."""
    return (
        keep(entries.select("doc_id", "term_id", "weight"), col("weight") > 0)
        .groupBy("doc_id", "term_id")
        .agg(F.max("weight").alias("weight"))
    )


def get_min_stem_per_term(dictionary: DataFrame) -> DataFrame:
    """Return the minimum ``stem`` per ``term_id``, for labelling results."""
    return dictionary.groupBy("term_id").agg(F.min("stem").alias("stem"))
