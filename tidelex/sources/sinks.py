"""Sinks for the two text output formats. Neither overwrites an existing directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, get, lit

from tidelex.functions.text import fields

# Output line formats: "category ; stem ; score" and "[v1,v2,...]".
SCORE_SEPARATOR = " ; "
ROW_OPEN, ROW_SEPARATOR, ROW_CLOSE = "[", ",", "]"
NULL_TEXT = "null"


def _as_text(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(NULL_TEXT))


def write_relevance_text(scores: DataFrame, path: str) -> None:
    """Write unordered ``category ; stem ; score`` lines, casting the score to a 32-bit float."""
    score = _as_text(col("jaccard").cast("float"))
    scores.select(concat_ws(SCORE_SEPARATOR, "category", "stem", score)).write.text(
        path
    )


def read_relevance_text(spark: SparkSession, path: str) -> DataFrame:
    """Read score lines back as ``category, stem, jaccard``.

    Lines are split on whitespace because names may contain semicolons but never whitespace.
    """
    parts = col("parts")
    return (
        spark.read.text(path)
        .select(fields(col("value")).alias("parts"))
        .select(
            get(parts, 0).alias("category"),
            get(parts, 2).alias("stem"),
            get(parts, 4).try_cast("float").alias("jaccard"),
        )
    )


def write_bracket_rows(df: DataFrame, path: str) -> None:
    """Write a DataFrame as ``[v1,v2,...]`` lines, with no header or escaping.

    Sort order is preserved when the part files are read in filename order.
    """
    values = concat_ws(ROW_SEPARATOR, *(_as_text(df[name]) for name in df.columns))
    df.select(concat(lit(ROW_OPEN), values, lit(ROW_CLOSE))).write.text(path)
