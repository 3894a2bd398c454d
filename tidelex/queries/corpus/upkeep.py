"""Corpus data quality audits and incremental score updates."""

from pyspark.sql import DataFrame, SparkSession

from tidelex.operators.corpus import audit
from tidelex.plans import corpus_load, relevance_update
from tidelex.sources.dataset import Dataset
from tidelex.sources.store import Store
from tidelex.support.scratch import create_scratch_path


def corpus_line_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count blank, single-field and duplicate lines per file, and quarantine malformed lines."""
    data = Dataset(spark, data_dir)
    sources = {
        name: data.table(name)
        for name in ("category_lines", "vector_lines", "stem_lines")
    }
    return corpus_load.audit_corpus_lines(
        sources, output or create_scratch_path(spark, "quarantine")
    )


def corpus_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents and terms that are excluded from the relevance scores or distort them."""
    data = Dataset(spark, data_dir)
    return audit.audit_integrity(data.assignments(), data.entries(), data.dictionary())


def relevance_incremental_update(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Apply pending files in batches and return the updated Jaccard scores."""
    data = Dataset(spark, data_dir)
    lines = data.table("category_lines"), data.table("vector_lines")
    store = Store(spark, output or create_scratch_path(spark, "relevance"))
    relevance_update.update_relevance(*lines, store, min_batches=n_batches)
    return store.read(relevance_update.SCORES)
