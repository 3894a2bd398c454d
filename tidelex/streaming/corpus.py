"""Streaming term-category co-occurrence counts from vector files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery

from tidelex.operators.corpus.documents import document_bucket, explode_terms
from tidelex.operators.corpus.relevance import count_cooccurrences, count_assignments
from tidelex.sources.corpus import parse_vectors
from tidelex.sources.store import Changes, Store, Table
from tidelex.streaming.sinks import start_batch_commits, add_stored_totals
from tidelex.support.frames import null_safe_isin
from tidelex.support.scratch import materialize, materialize_with_metrics

TERM_CATEGORY_COUNTS = Table(
    "term_category_counts",
    "category string, term_id string, n_both bigint",
    keys=("category", "term_id"),
)


def start_term_category_counts(
    vector_lines: DataFrame,
    assignments: DataFrame,
    root: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start counting term-category co-occurrences in documents, using static assignments.

    Duplicates are counted. Assignments are aggregated and bucketed by document once at startup, so
    each micro-batch reads only the buckets containing its documents.
    """
    bucketed = count_assignments(assignments).withColumn("bucket", document_bucket())
    sorted_assignments = materialize(bucketed.orderBy("bucket", "doc_id"))

    def process_batch(lines: DataFrame, store: Store, changes: Changes) -> None:
        vectors, metrics = materialize_with_metrics(
            parse_vectors(lines), buckets=collect_set(document_bucket())
        )
        batch_assignments = sorted_assignments.filter(
            null_safe_isin("bucket", metrics["buckets"])
        )
        counts = count_cooccurrences(batch_assignments, explode_terms(vectors))
        table = TERM_CATEGORY_COUNTS
        changes.upsert(table, add_stored_totals(counts, store.read(table), table.keys))

    return [start_batch_commits(vector_lines, root, process_batch, interval)]


def read_term_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Read the current output of :func:`start_term_category_counts`."""
    return Store(spark, root).read(TERM_CATEGORY_COUNTS)
