"""Text mining queries over corpus categories and terms."""

from pyspark.sql import DataFrame, SparkSession

from tidelex.operators.corpus import (
    associations,
    categories,
    frequencies,
    keywords,
    rules,
)
from tidelex.sources.dataset import Dataset


def category_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assignments and documents per category."""
    data = Dataset(spark, data_dir)
    return frequencies.count_docs_per_category(data.assignments(), data.entries())


def term_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's document count, stem and inverse document frequency."""
    data = Dataset(spark, data_dir)
    return frequencies.count_docs_per_term(data.entries(), data.dictionary())


def top_terms_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most relevant terms per category."""
    data = Dataset(spark, data_dir)
    return keywords.get_top_terms_per_category(
        data.assignments(), data.entries(), data.dictionary()
    )


def best_category_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring category and the runner-up for each term."""
    data = Dataset(spark, data_dir)
    return keywords.get_best_category_per_term(data.assignments(), data.entries())


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three categories for each unlabelled document, based on term relevance."""
    data = Dataset(spark, data_dir)
    return keywords.suggest_categories(data.assignments(), data.entries())


def category_keyword_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an OR query of up to five terms per category to retrieve its documents."""
    data = Dataset(spark, data_dir)
    return keywords.build_category_keyword_cover(data.assignments(), data.entries())


def category_term_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine term pairs that reliably predict a document's category."""
    data = Dataset(spark, data_dir)
    return rules.mine_category_term_rules(data.assignments(), data.entries())


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents shared by each pair of categories."""
    return categories.compute_category_overlap(Dataset(spark, data_dir).assignments())


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the category hierarchy from containment between categories."""
    return categories.infer_category_hierarchy(Dataset(spark, data_dir).assignments())


def category_profile_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vocabulary similarity of each pair of categories."""
    data = Dataset(spark, data_dir)
    return categories.compute_category_profile_similarity(
        data.assignments(), data.entries()
    )


def term_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all term pairs that mostly occur in the same documents."""
    return associations.find_term_associations(Dataset(spark, data_dir).entries())


def term_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster terms connected by strong co-occurrence, such as names and collocations."""
    return associations.cluster_terms(Dataset(spark, data_dir).entries())
