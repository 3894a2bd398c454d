"""Jobs that prepare the corpus files for downstream processing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidelex.operators.corpus.audit import (
    union_sources,
    audit_lines,
    find_malformed_lines,
)
from tidelex.sources.corpus import read_entries


def load_doc_terms(
    spark: SparkSession, vectors_path: str, table_path: str
) -> DataFrame:
    """Flatten vector files into a new Parquet table of ``doc_id, term_id, weight``, and return it.

    Pass this table to the corpus operators as ``entries`` to avoid parsing the text again.
    """
    entries = read_entries(spark, vectors_path)
    entries.write.parquet(table_path)
    return spark.read.schema(entries.schema).parquet(table_path)


def audit_corpus_lines(
    sources: Mapping[str, DataFrame], quarantine_path: str
) -> DataFrame:
    """Quarantine malformed lines from the named sources and return line counts per file.

    The quarantine is a new Parquet table of ``source, file_name, line, reason``.
    """
    lines = union_sources(sources)
    find_malformed_lines(lines).write.parquet(quarantine_path)
    return audit_lines(lines)
