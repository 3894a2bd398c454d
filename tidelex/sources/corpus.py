"""Readers and parsers for the three text inputs of a labelled corpus.

Fields are whitespace-delimited, and lines with fewer than two fields are skipped. IDs are kept as
strings, so ``007`` and ``7`` are distinct. Duplicate lines produce duplicate rows. The parsers
accept any batch or streaming DataFrame with a ``line`` column.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    instr,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    substr,
    substring_index,
    when,
)

from tidelex.functions.text import fields, has_two_fields, number
from tidelex.sources.lines import read_lines

# On the JVM, the explicit character class matches twice as fast as the equivalent [^\s:].
_TERM_ID_PATTERN = r"(?<=\S)\s++(?=\S)([^ \t\n\x0B\f\r:]*)\S*"


def _leading_field(position: int) -> Column:
    return _as_non_nullable(regexp_extract("line", r"\A\s*+(\S++)\s++(\S++)", position))


def _as_non_nullable(column: Column) -> Column:
    """Coalesce a join key with an empty string so the optimizer treats it as non-nullable.

    This avoids inferred null filters below joins, which would reparse each line and prevent scan
    reuse across branches of a query.
    """
    return coalesce(column, lit(""))


def _filter_complete_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(has_two_fields(col("line")))


def parse_assignments(lines: DataFrame) -> DataFrame:
    """Parse ``<category> <doc id> 1`` lines into ``doc_id, category``."""
    return _filter_complete_lines(lines).select(
        _leading_field(2).alias("doc_id"), _leading_field(1).alias("category")
    )


def parse_dictionary(lines: DataFrame) -> DataFrame:
    """Parse ``<stem> <term id> <rarity>`` lines into ``term_id, stem``."""
    return _filter_complete_lines(lines).select(
        _leading_field(2).alias("term_id"), _leading_field(1).alias("stem")
    )


def parse_vectors(lines: DataFrame) -> DataFrame:
    """Parse ``<doc id> <term id>:<weight> ...`` lines into ``doc_id, term_ids``, dropping weights.

    Each line produces one row, so a document spanning multiple lines has multiple rows.
    """
    term_ids = regexp_extract_all("line", lit(_TERM_ID_PATTERN), 1)
    return _filter_complete_lines(lines).select(
        _leading_field(1).alias("doc_id"), term_ids.alias("term_ids")
    )


def parse_entries(lines: DataFrame) -> DataFrame:
    """Explode ``<doc id> <term id>:<weight> ...`` lines into ``doc_id, term_id, weight``.

    Each entry produces one row. Missing or non-numeric weights become null.
    """
    entry = col("entry")
    colon_position = instr(entry, ":")
    return (
        _filter_complete_lines(lines)
        .select(_leading_field(1).alias("doc_id"), "line")
        .select("doc_id", posexplode(fields(col("line"))).alias("place", "entry"))
        .filter(col("place") > 0)
        .withColumn(
            "weight", when(colon_position > 0, substr(entry, colon_position + 1))
        )
        .select(
            "doc_id",
            _as_non_nullable(substring_index(entry, ":", 1)).alias("term_id"),
            number(col("weight")).alias("weight"),
        )
    )


def read_assignments(spark: SparkSession, path: str) -> DataFrame:
    """Read category assignments from text files."""
    return parse_assignments(read_lines(spark, path))


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read the stem dictionary from text files."""
    return parse_dictionary(read_lines(spark, path))


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read sparse vector term IDs from text files, one row per line."""
    return parse_vectors(read_lines(spark, path))


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read sparse term vectors from text files, one row per entry."""
    return parse_entries(read_lines(spark, path))
