"""Exact similarity join for co-occurring terms, without generating every term pair per document.

Two properties prune the search: a term can only match one of similar document frequency, and a
match must occur in most of the rarer term's documents, so it must also be frequent in a subset of
them. Each term is therefore probed only in its shortest documents, against terms in its frequency
band. The few candidate pairs that can still reach the threshold are then counted in the remaining
documents.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    size,
    zeroifnull,
)

from tidelex.functions.scores import jaccard
from tidelex.operators.common.graphs import connected_components
from tidelex.operators.corpus.documents import explode_terms, collect_term_sets
from tidelex.support.joins import broadcast_if_small, repartition_for_fanout
from tidelex.support.scratch import materialize

# Fraction of a pair's required co-occurrences that must be found in the probed documents. Any value
# above 0 gives exact results; higher values probe more documents and leave fewer pairs to verify.
PROBE_MARGIN = 0.25


def find_term_associations(
    entries: DataFrame, min_jaccard: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Return ``term_a < term_b, n_both, jaccard`` for all term pairs that meet both thresholds."""
    if not 0 < min_jaccard <= 1 or min_shared < 1:
        raise ValueError(
            "min_jaccard must be above 0 and at most 1, and min_shared at least 1"
        )

    def meets_thresholds(overlap_col: str) -> Column:
        similarity = jaccard(overlap_col, "n_docs", "n_partner")
        return (col(overlap_col) >= min_shared) & (similarity >= min_jaccard)

    postings = _build_postings(
        materialize(collect_term_sets(entries)), min_jaccard, min_shared
    )
    candidates = materialize(
        _count_probed(postings, min_jaccard)
        .withColumn("at_most", col("n_seen") + col("n_docs") - col("n_probed"))
        .filter(meets_thresholds("at_most"))
    )
    return (
        candidates.join(
            _count_unprobed(candidates, postings), ["term_id", "partner"], "left"
        )
        .withColumn("n_both", col("n_seen") + zeroifnull("n_unseen"))
        .filter(meets_thresholds("n_both"))
        .select(
            least("term_id", "partner").alias("term_a"),
            greatest("term_id", "partner").alias("term_b"),
            "n_both",
            jaccard("n_both", "n_docs", "n_partner").alias("jaccard"),
        )
    )


def _build_postings(
    documents: DataFrame, min_jaccard: float, min_shared: int
) -> DataFrame:
    """Build ``doc_id, term_id, is_probed`` postings with each term's ``n_docs`` and ``n_probed``.

    A term is probed in documents up to a length cutoff derived from a histogram of lengths.
    This avoids sorting all documents of a frequent term in a single partition.
    """
    doc_terms = explode_terms(documents.withColumn("length", size("term_ids")))
    term_window = Window.partitionBy("term_id")
    n_docs = col("n_docs")
    n_probed = col("n_probed")
    # Minimum number of documents a term must share with a partner that is at least as frequent.
    min_overlap = greatest(
        floor(n_docs * 2 * min_jaccard / (1 + min_jaccard)), lit(min_shared)
    )
    min_probed = n_docs - min_overlap + ceil(min_overlap * PROBE_MARGIN)
    probe_cutoffs = (
        doc_terms.groupBy("term_id", "length")
        .count()
        .withColumn("n_probed", F.sum("count").over(term_window.orderBy("length")))
        .withColumn("n_docs", F.sum("count").over(term_window))
        .filter(
            (n_docs >= min_shared)
            & (n_probed >= min_probed)
            & (n_probed - col("count") < min_probed)
        )
        .select("term_id", "n_docs", "n_probed", col("length").alias("max_length"))
    )
    return (
        doc_terms.join(broadcast_if_small(probe_cutoffs), "term_id")
        .withColumn("is_probed", col("length") <= col("max_length"))
        .drop("length", "max_length")
    )


def _count_probed(postings: DataFrame, min_jaccard: float) -> DataFrame:
    """Count each possible pair's co-occurrences (``n_seen``) in its rarer term's probed docs."""
    # Bands are slightly wider than the allowed ratio, so a partner is in the same band or the next.
    band = floor(ln("n_docs") / math.log(1.01 / min_jaccard))
    probed = postings.filter("is_probed").withColumn(
        "band", explode(array(band, band + 1))
    )
    partners = postings.select(
        "doc_id",
        band.alias("band"),
        col("term_id").alias("partner"),
        col("n_docs").alias("n_partner"),
    )
    n_docs = col("n_docs")
    n_partner = col("n_partner")
    tie_breaker = col("term_id") < col("partner")
    is_rarer = (n_docs < n_partner) | ((n_docs == n_partner) & tie_breaker)
    return (
        repartition_for_fanout(probed, "doc_id", "band")
        .join(partners.hint("merge"), ["doc_id", "band"])
        .filter(is_rarer & (n_docs / n_partner >= min_jaccard))
        .groupBy("term_id", "partner", "n_docs", "n_probed", "n_partner")
        .agg(count("*").alias("n_seen"))
    )


def _count_unprobed(candidates: DataFrame, postings: DataFrame) -> DataFrame:
    """Count each candidate pair's co-occurrences (``n_unseen``) in the term's unprobed docs."""
    pairs = broadcast_if_small(candidates.select("term_id", "partner"))
    partners = postings.select("doc_id", col("term_id").alias("partner"))
    return (
        postings.filter(~col("is_probed"))
        .select("doc_id", "term_id")
        .join(pairs, "term_id")
        .join(
            partners.join(pairs, "partner", "left_semi").hint("merge"),
            ["doc_id", "partner"],
        )
        .groupBy("term_id", "partner")
        .agg(count("*").alias("n_unseen"))
    )


def cluster_terms(
    entries: DataFrame, min_jaccard: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Cluster terms into the connected components of :func:`find_term_associations`.

    Returns one row per linked term: ``term_id, cluster_id, n_terms, n_links``. Each cluster is
    identified by its minimum term id.
    """
    pairs = find_term_associations(entries, min_jaccard, min_shared)
    edges = materialize(pairs.select("term_a", "term_b").toDF("source", "target"))
    endpoints = edges.select(explode(array("source", "target")).alias("node"))
    degrees = endpoints.groupBy("node").count()
    return (
        connected_components(edges)
        .join(degrees, "node")
        .toDF("term_id", "cluster_id", "n_terms", "n_links")
    )
