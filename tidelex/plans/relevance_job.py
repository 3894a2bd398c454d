"""Compute category-stem relevance scores from three text inputs and write them as text files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidelex.operators.corpus.audit import (
    ONE_FIELD,
    union_sources,
    find_malformed_lines,
)
from tidelex.operators.corpus.relevance import compute_term_category_jaccard
from tidelex.sources.corpus import parse_assignments, parse_dictionary, read_vectors
from tidelex.sources.lines import read_lines
from tidelex.sources.sinks import write_relevance_text
from tidelex.support.files import Location

logger = logging.getLogger(__name__)


class MalformedInputError(ValueError):
    """Raised when an input contains truncated lines."""


def run_relevance_job(
    spark: SparkSession,
    assignments_path: str,
    vectors_path: str,
    dictionary_path: str,
    output_path: str,
    strict: bool = False,
) -> dict[str, int]:
    """Write ``category ; stem ; score`` lines to ``output_path``, which must not exist.

    Each input is a file, a directory or a glob. Assignment and dictionary lines with only one field
    are skipped, logged, and counted per input in the returned mapping. With ``strict``, they raise
    :class:`MalformedInputError` before anything is written.
    """
    Location(spark, output_path).require_absent()
    assignment_lines = read_lines(spark, assignments_path)
    dictionary_lines = read_lines(spark, dictionary_path)
    sources_to_check = {"assignments": assignment_lines, "dictionary": dictionary_lines}
    skipped_counts = _check_lines(sources_to_check, strict)
    scores = compute_term_category_jaccard(
        parse_assignments(assignment_lines),
        read_vectors(spark, vectors_path),
        parse_dictionary(dictionary_lines),
    )
    write_relevance_text(scores, output_path)
    return skipped_counts


def _check_lines(sources: dict[str, DataFrame], strict: bool) -> dict[str, int]:
    malformed_counts = (
        find_malformed_lines(union_sources(sources))
        .filter(col("reason") == ONE_FIELD)
        .groupBy("source")
        .agg(count("*"), F.min("file_name"))
        .collect()
    )
    error_summary = "; ".join(
        f"{n_lines} one-field line(s) in the {source}, first in {file_name}"
        for source, n_lines, file_name in sorted(malformed_counts)
    )
    if error_summary and strict:
        raise MalformedInputError(error_summary)
    if error_summary:
        logger.warning("Skipping %s", error_summary)
    return {source: n_lines for source, n_lines, _ in malformed_counts}
