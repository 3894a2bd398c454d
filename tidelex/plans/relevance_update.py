"""Incrementally update stored Jaccard scores as new assignment and vector files arrive.

A document's lines may span multiple batches, so the store tracks each document's terms and
categories. A batch adds only new terms and categories, and the resulting category-term pairs.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    struct,
)

from tidelex.operators.corpus.audit import union_sources
from tidelex.operators.corpus.documents import (
    document_bucket,
    build_document_sets,
    explode_categories,
    explode_terms,
)
from tidelex.operators.corpus.relevance import (
    compute_category_totals,
    compute_term_totals,
    with_jaccard,
)
from tidelex.sources.corpus import parse_assignments, parse_entries
from tidelex.sources.lines import LINES_SCHEMA, list_files, read_lines
from tidelex.sources.store import Changes, Store, Table
from tidelex.support.frames import empty_frame, null_safe_isin, union_all
from tidelex.support.joins import broadcast_if_small, null_safe_join
from tidelex.support.scratch import materialize, materialize_with_metrics

ASSIGNMENTS, VECTORS = "assignments", "vectors"
FILE_KEY = ["source", "file_name"]
SET_COLUMNS = ("term_ids", "categories")
FILES_PER_BATCH = 10_000

APPLIED_FILES = Table("applied_files", "source string, file_name string")
DOCUMENTS = Table(
    "documents",
    "bucket int, doc_id string, term_ids array<string>, categories array<string>",
    keys=("bucket", "doc_id"),
    sort_by=("bucket",),
)
CATEGORY_TOTALS = Table("category_totals", "category string, n_category bigint")
TERM_TOTALS = Table("term_totals", "term_id string, n_term bigint")
SCORES = Table(
    "scores",
    "category string, term_id string, n_both bigint, n_category bigint, n_term bigint, "
    "jaccard double",
)


def update_relevance(
    assignment_lines: DataFrame,
    vector_lines: DataFrame,
    store: Store,
    min_batches: int = 1,
) -> int:
    """Apply the lines of all pending files and return the number of files applied.

    Files are processed in name order, in at least ``min_batches`` batches if there are enough.
    For already applied files, only the name is read. Each batch commits the state, the applied-file
    log and :data:`SCORES` atomically, so an interrupted run never loses or double-counts a batch.
    """
    sources = {ASSIGNMENTS: assignment_lines, VECTORS: vector_lines}

    def load_lines(source: str, files: list[Row]) -> DataFrame:
        return sources[source].filter(
            null_safe_isin("file_name", [file.file_name for file in files])
        )

    input_files = union_sources(sources).select(FILE_KEY).distinct()
    return _apply_pending(input_files, load_lines, store, min_batches)


def update_relevance_from_files(
    spark: SparkSession, assignments_path: str, vectors_path: str, store: Store
) -> int:
    """Like :func:`update_relevance`, but read text files from two paths, skipping applied files."""

    def load_lines(_: str, files: list[Row]) -> DataFrame:
        paths = [file.path for file in files]
        return read_lines(spark, paths) if paths else empty_frame(spark, LINES_SCHEMA)

    input_files = union_all(
        list_files(spark, path).withColumn("source", lit(source))
        for source, path in {
            ASSIGNMENTS: assignments_path,
            VECTORS: vectors_path,
        }.items()
    )
    return _apply_pending(input_files, load_lines, store, min_batches=1)


def _apply_pending(
    files: DataFrame,
    load_lines: Callable[[str, list[Row]], DataFrame],
    store: Store,
    min_batches: int,
) -> int:
    def exclude_applied(candidate_files: DataFrame) -> DataFrame:
        return null_safe_join(
            candidate_files, store.read(APPLIED_FILES), FILE_KEY, "left_anti"
        )

    pending, metrics = materialize_with_metrics(
        exclude_applied(files), n_files=count("*")
    )
    batch_size = min(math.ceil(metrics["n_files"] / min_batches), FILES_PER_BATCH)
    for _ in range(0, metrics["n_files"], max(batch_size, 1)):
        batch = (
            exclude_applied(pending).orderBy("file_name", "source").limit(batch_size)
        )
        batch_files = batch.collect()
        assignment_lines, vector_lines = (
            load_lines(source, [file for file in batch_files if file.source == source])
            for source in (ASSIGNMENTS, VECTORS)
        )
        incoming = build_document_sets(
            parse_assignments(assignment_lines), parse_entries(vector_lines)
        )
        with store.commit() as changes:
            changes.append(APPLIED_FILES, batch)
            _merge_batch(_merge_documents(incoming, store), store, changes)
    return metrics["n_files"]


def _merge_documents(incoming: DataFrame, store: Store) -> DataFrame:
    """Return each incoming document's stored (``known``) and ``new`` terms and categories."""
    incoming, metrics = materialize_with_metrics(
        incoming, buckets=collect_set(document_bucket())
    )
    existing = (
        store.read(DOCUMENTS, where=null_safe_isin("bucket", metrics["buckets"]))
        .join(broadcast_if_small(incoming.select("doc_id")), "doc_id", "left_semi")
        .select("doc_id", struct(*SET_COLUMNS).alias("stored"))
    )
    existing_sets = {
        name: coalesce(col("stored")[name], array()) for name in SET_COLUMNS
    }
    new_elements = {
        name: array_except(name, existing_sets[name]) for name in SET_COLUMNS
    }
    return materialize(
        incoming.join(existing, "doc_id", "left").select(
            "doc_id",
            struct(*(existing_sets[name].alias(name) for name in SET_COLUMNS)).alias(
                "known"
            ),
            struct(*(new_elements[name].alias(name) for name in SET_COLUMNS)).alias(
                "new"
            ),
        )
    )


def _merge_batch(documents: DataFrame, store: Store, changes: Changes) -> None:
    merged_sets = {
        name: concat(f"known.{name}", f"new.{name}").alias(name) for name in SET_COLUMNS
    }
    bucket = document_bucket().alias("bucket")
    changes.upsert(DOCUMENTS, documents.select(bucket, "doc_id", *merged_sets.values()))

    new_elements = documents.select("new.*")
    category_totals = _sum_counts(
        store.read(CATEGORY_TOTALS),
        compute_category_totals(explode_categories(new_elements)),
    )
    term_totals = _sum_counts(
        store.read(TERM_TOTALS), compute_term_totals(explode_terms(new_elements))
    )
    new_pairs = documents.select("new.categories", merged_sets["term_ids"]).unionByName(
        documents.select("known.categories", "new.term_ids")
    )
    counts = (
        _sum_counts(
            store.read(SCORES).select("category", "term_id", "n_both"),
            explode_terms(explode_categories(new_pairs)).withColumn("n_both", lit(1)),
        )
        .join(changes.replace(CATEGORY_TOTALS, category_totals), "category")
        .join(changes.replace(TERM_TOTALS, term_totals), "term_id")
    )
    changes.replace(SCORES, with_jaccard(counts))


def _sum_counts(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum the last column, grouping by the other columns."""
    *group_keys, count_column = dfs[0].columns
    return (
        union_all(dfs).groupBy(group_keys).agg(F.sum(count_column).alias(count_column))
    )
