"""Term-category relevance scores and the intermediate results needed to trace them."""

from pyspark.sql import DataFrame, SparkSession

from tidelex.operators.corpus import relevance, sketches
from tidelex.sources.dataset import Dataset


def category_term_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each document-term entry to its document's categories."""
    data = Dataset(spark, data_dir)
    return relevance.build_category_term_pairs(data.assignments(), data.entries())


def cooccurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count document co-occurrences for each category-term pair."""
    data = Dataset(spark, data_dir)
    return relevance.count_cooccurrences(data.assignments(), data.entries())


def with_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts with category totals."""
    assignments = Dataset(spark, data_dir).assignments()
    return relevance.with_category_counts(
        cooccurrence_counts(spark, data_dir), assignments
    )


def with_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts with category and term totals."""
    data = Dataset(spark, data_dir)
    return relevance.compute_contingency_counts(data.assignments(), data.vectors())


def with_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts and totals with stems in place of term IDs."""
    dictionary = Dataset(spark, data_dir).dictionary()
    return relevance.with_stems(with_term_counts(spark, data_dir), dictionary).drop(
        "term_id"
    )


def jaccard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jaccard scores per category and term ID, including terms not in the dictionary."""
    scores = relevance.with_jaccard(with_term_counts(spark, data_dir))
    return scores.select("category", "term_id", "jaccard")


def term_category_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Jaccard score, stem and counts for each co-occurring category-term pair."""
    data = Dataset(spark, data_dir)
    return relevance.compute_term_category_jaccard(
        data.assignments(), data.vectors(), data.dictionary()
    )


def stem_category_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true Jaccard index per category and stem, merging terms that share a stem."""
    data = Dataset(spark, data_dir)
    return relevance.compute_stem_category_jaccard(
        data.assignments(), data.entries(), data.dictionary()
    )


def term_category_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square and lift per category-term pair to distinguish relevance from chance."""
    data = Dataset(spark, data_dir)
    return relevance.compute_term_category_chi_square(
        data.assignments(), data.entries()
    )


def approx_term_category_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Jaccard scores of strongly related category-term pairs without scoring all pairs."""
    data = Dataset(spark, data_dir)
    return sketches.estimate_term_category_jaccard(data.assignments(), data.entries())
