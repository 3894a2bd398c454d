"""Corpus data quality checks for malformed lines and ids that distort scores."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from tidelex.functions.text import fields, has_two_fields, is_blank
from tidelex.support.frames import sum_if, union_all

BLANK, ONE_FIELD = "blank", "one_field"


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union the lines of several inputs into one DataFrame of ``source, file_name, line``."""
    return union_all(
        lines.select(lit(name).alias("source"), "file_name", "line")
        for name, lines in sources.items()
    )


def _skip_reason() -> Column:
    line = col("line")
    return when(~has_two_fields(line), when(is_blank(line), BLANK).otherwise(ONE_FIELD))


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that parsers skip, with their ``reason``: ``blank`` or ``one_field``."""
    return lines.filter(~has_two_fields(col("line"))).withColumn(
        "reason", _skip_reason()
    )


def audit_lines(lines: DataFrame) -> DataFrame:
    """Count blank, one-field, distinct and duplicate lines per ``source`` and ``file_name``.

    Lines are duplicates if their fields are equal. They are compared by SHA-256 digest, so only
    32 bytes are shuffled for a line of any length.
    """
    content_hash = unhex(sha2(array_join(fields(col("line")), " "), 256))
    reason, copies = col("reason"), col("copies")
    return (
        lines.groupBy(
            "source", "file_name", _skip_reason().alias("reason"), content_hash
        )
        .agg(count("*").alias("copies"))
        .groupBy("source", "file_name")
        .agg(
            F.sum(copies).alias("n_lines"),
            sum_if(reason == BLANK, copies).alias("n_blank"),
            sum_if(reason == ONE_FIELD, copies).alias("n_one_field"),
            count_if(reason.isNull()).alias("n_distinct"),
            sum_if(reason.isNull(), copies - 1).alias("n_repeats"),
        )
    )


def audit_integrity(
    assignments: DataFrame, entries: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Report each document or term that is excluded from the scores or distorts them.

    Returns ``problem, id, n``, where ``n`` is the number of affected lines or entries.
    """
    doc_assignment_counts = assignments.groupBy("doc_id").agg(
        count("*").alias("n_assignments"),
        count_distinct("category").alias("n_categories"),
    )
    doc_terms = entries.groupBy("doc_id", "term_id").count()
    doc_entry_counts = doc_terms.groupBy("doc_id").agg(
        F.sum("count").alias("n_entries"), count("*").alias("n_terms")
    )
    term_entry_counts = doc_terms.groupBy("term_id").agg(
        F.sum("count").alias("n_entries")
    )
    dictionary_counts = dictionary.groupBy("term_id").agg(
        count("*").alias("n_listings")
    )

    n_assignments, n_entries, n_listings = map(
        col, ("n_assignments", "n_entries", "n_listings")
    )
    doc_problems = _unpivot_problem_counts(
        doc_assignment_counts.join(
            doc_entry_counts, "doc_id", "full"
        ).withColumnRenamed("doc_id", "id"),
        doc_without_terms=when(n_entries.isNull(), n_assignments),
        doc_without_category=when(n_assignments.isNull(), n_entries),
        repeated_assignment=n_assignments - col("n_categories"),
        repeated_entry=n_entries - col("n_terms"),
    )
    term_problems = _unpivot_problem_counts(
        term_entry_counts.join(dictionary_counts, "term_id", "full").withColumnRenamed(
            "term_id", "id"
        ),
        term_without_stem=when(n_listings.isNull(), n_entries),
        term_listed_again=when(n_listings > 1, n_listings),
    )
    return doc_problems.unionByName(term_problems)


def _unpivot_problem_counts(counts: DataFrame, **problem_counts: Column) -> DataFrame:
    problem_structs = [
        struct(lit(name).alias("problem"), n.alias("n"))
        for name, n in problem_counts.items()
    ]
    return (
        counts.select("id", inline(array(*problem_structs)))
        .filter(col("n") > 0)
        .select("problem", "id", "n")
    )
