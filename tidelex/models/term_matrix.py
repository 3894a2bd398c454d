"""Sum model values over each document's terms without exploding to a row per term and category."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, count, octet_length, struct

from tidelex.support.joins import get_broadcast_threshold
from tidelex.support.workers import register_pickle_by_value

register_pickle_by_value(__name__)

CELLS_PER_BLOCK = 2**17
SUMS_SCHEMA = (
    "doc_id string, category string, total double, best_total double, n_known bigint"
)

# Takes the document-by-category matrices ``totals`` and ``is_matched``, plus each document's
# ``n_known``, and returns a mask of the cells to keep.
Shortlist = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TermMatrix:
    """A broadcast sparse matrix with a row per term and a column per row of ``categories``."""

    categories: pa.Table
    cells: Broadcast

    @classmethod
    def if_small(
        cls, terms: DataFrame, value_col: str, categories: DataFrame
    ) -> "TermMatrix | None":
        """Build a ``term_id`` by ``category`` matrix of ``value_col`` if it can be broadcast.

        Return None if the model is empty or exceeds ``spark.tidelex.maxBroadcastBytes``, in which
        case the caller must fall back to a join.
        """
        spark = terms.sparkSession
        byte_sizes = (
            terms.groupBy("term_id")
            .agg((12 * count("*") + octet_length("term_id") + 12).alias("size"))
            .select("size")
            .union(
                categories.select(
                    octet_length("category") + 8 * len(categories.columns)
                )
            )
        )
        total_bytes = byte_sizes.agg(F.sum("size")).first()[0]
        if not total_bytes or total_bytes > get_broadcast_threshold(spark):
            return None
        category_table = categories.toArrow().sort_by("category")
        category_names = category_table["category"].combine_chunks()
        category_index = pa.table(
            {
                "category": category_names,
                "column": np.arange(len(category_names), dtype=np.int32),
            }
        )
        rows = (
            terms.join(broadcast(spark.createDataFrame(category_index)), "category")
            .repartition("term_id")
            .groupBy("term_id")
            .agg(collect_list(struct("column", value_col)).alias("cells"))
            .select("term_id", "cells.column", f"cells.{value_col}")
        )
        term_ids, columns, values = (
            column.combine_chunks() for column in rows.toArrow().columns
        )
        cells = term_ids, category_names, columns, values
        return cls(category_table, spark.sparkContext.broadcast(cells))

    def per_category(self, *names: str) -> list[np.ndarray]:
        """Return the named columns of ``categories`` as arrays in matrix column order."""
        return [self.categories[name].to_numpy() for name in names]

    def sums(self, documents: DataFrame, shortlist: Shortlist) -> DataFrame:
        """Return shortlisted ``doc_id, category, total`` with ``best_total`` and ``n_known`` terms.

        ``documents`` has one row per document, with ``term_ids`` and optional ``weights``.
        """
        cells = self.cells

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _compute_batch_sums(batch, shortlist, *cells.value)

        input_cols = [
            name
            for name in ("doc_id", "term_ids", "weights")
            if name in documents.columns
        ]
        return documents.select(input_cols).mapInArrow(score_batches, SUMS_SCHEMA)


def _compute_batch_sums(
    batch: pa.RecordBatch,
    shortlist: Shortlist,
    term_ids: pa.Array,
    category_names: pa.Array,
    columns: pa.ListArray,
    values: pa.ListArray,
) -> Iterator[pa.RecordBatch]:
    term_matches = pc.index_in(batch["term_ids"].flatten(), term_ids)
    is_known = term_matches.is_valid().to_numpy(zero_copy_only=False)
    term_indices = term_matches.drop_null().to_numpy()
    doc_lengths = batch["term_ids"].value_lengths().fill_null(0).to_numpy()
    doc_indices = np.repeat(np.arange(len(batch)), doc_lengths)[is_known]
    is_weighted = "weights" in batch.schema.names
    weights = batch["weights"].flatten().to_numpy()[is_known] if is_weighted else None
    n_known = np.bincount(doc_indices, minlength=len(batch))

    row_nnz = columns.value_lengths().to_numpy().astype(np.int64)
    term_nnz = row_nnz[term_indices]
    end_offsets = np.cumsum(row_nnz)[term_indices]
    flat_columns = columns.flatten().to_numpy()
    flat_values = values.flatten().to_numpy()
    cumulative_cells = np.cumsum(
        np.bincount(doc_indices, term_nnz, len(batch)) + len(category_names)
    )
    block_starts = np.unique(cumulative_cells // CELLS_PER_BLOCK, return_index=True)[1]
    for start, end in zip(block_starts, [*block_starts[1:], len(batch)]):
        block = slice(*np.searchsorted(doc_indices, [start, end]))
        nnz = term_nnz[block]
        shape = (end - start, len(category_names))
        value_indices = np.repeat(end_offsets[block] - np.cumsum(nnz), nnz) + np.arange(
            nnz.sum()
        )
        output_indices = (
            np.repeat((doc_indices[block] - start) * len(category_names), nnz)
            + flat_columns[value_indices]
        )
        contributions = flat_values[value_indices]
        if is_weighted:
            contributions *= np.repeat(weights[block], nnz)
        is_matched = np.zeros(shape, bool)
        is_matched.ravel()[output_indices] = True
        totals = (
            np.bincount(output_indices, contributions, is_matched.size)
            .astype(float)
            .reshape(shape)
        )
        rows, cols = np.nonzero(shortlist(totals, is_matched, n_known[start:end, None]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(start + rows),
                "category": category_names.take(cols),
                "total": totals[rows, cols],
                "best_total": totals.max(axis=1)[rows],
                "n_known": n_known[start + rows],
            }
        )
