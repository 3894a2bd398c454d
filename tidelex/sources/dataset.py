"""Access to a directory containing the five raw input tables, each named ``<table>.parquet``.

The position log may instead be a CSV file or directory named ``position_log.csv``.
"""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidelex.sources.corpus import (
    parse_assignments,
    parse_dictionary,
    parse_entries,
    parse_vectors,
)
from tidelex.sources.lines import LINES_SCHEMA, NUMBERED_LINES_SCHEMA
from tidelex.sources.positions import (
    LOG_SCHEMA,
    parse_csv_lines,
    parse_reports,
    read_csv_log,
)
from tidelex.support.files import Location

TABLE_SCHEMAS = {
    "position_log": LOG_SCHEMA,
    "backfill_lines": NUMBERED_LINES_SCHEMA,
    "category_lines": LINES_SCHEMA,
    "vector_lines": LINES_SCHEMA,
    "stem_lines": LINES_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the raw tables in ``folder`` and the parsed DataFrames used by operators."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        parquet_path = posixpath.join(self.folder, f"{name}.parquet")
        csv_path = posixpath.join(self.folder, f"{name}.csv")
        if name == "position_log" and Location(self.spark, csv_path).exists():
            return read_csv_log(self.spark, csv_path)
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(parquet_path)

    def reports(self) -> DataFrame:
        """Return typed reports from the position log."""
        return parse_reports(self.table("position_log"))

    def backfill_reports(self) -> DataFrame:
        """Return typed reports from the stations' backfill CSV files."""
        return parse_reports(parse_csv_lines(self.table("backfill_lines")))

    def assignments(self) -> DataFrame:
        """Return ``doc_id, category`` rows, including duplicates."""
        return parse_assignments(self.table("category_lines"))

    def vectors(self) -> DataFrame:
        """Return one ``doc_id, term_ids`` row per line, including duplicates."""
        return parse_vectors(self.table("vector_lines"))

    def entries(self) -> DataFrame:
        """Return ``doc_id, term_id, weight`` rows, including duplicates."""
        return parse_entries(self.table("vector_lines"))

    def dictionary(self) -> DataFrame:
        """Return ``term_id, stem`` rows, including duplicates."""
        return parse_dictionary(self.table("stem_lines"))
