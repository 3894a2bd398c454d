"""Mix sources to target weights, using subset sum to fit whole documents to a word budget.

Each source is first repeated for as many full epochs as its target allows. To fill the remaining
budget, its documents are counted by exact length. Most of that budget is allocated proportionally
across lengths, which preserves the source's length distribution, and a bounded knapsack fits the
rest as closely as possible. For each length, documents are then sampled in seeded hash order.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    explode,
    lit,
    pmod,
    regexp_count,
    row_number,
    xxhash64,
)

from tidelex.llm.frames import document_key_columns, unpack_row, pack_row, text_or_empty
from tidelex.support.joins import broadcast_if_small
from tidelex.support.scratch import materialize

KNAPSACK_WORDS = 2**16
CELLS_PER_LENGTH = 4096

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and ``n_copies`` to emit.

    ``weights`` maps ``source`` to a weight, or is a callable that builds that mapping from the
    sources sorted by code point. Null is treated as a source and sorts last. Sources without a
    weight are not sampled. ``budget`` defaults to the total word count and is allocated by
    :func:`compute_source_targets`. The distinct sources must fit on the driver.

    Null and empty texts have size 0 and are included once per full epoch. Duplicate rows are
    counted and sampled individually. The mix is deterministic for a given seed, regardless of input
    partitioning. Texts are never truncated. Existing columns with these four names are overwritten
    and all others are preserved. Empty input yields empty output.
    """
    sample_hash = xxhash64(*document_key_columns(), lit(seed))
    rows = docs.select(
        pack_row(),
        # Wrap the source in an array to make the join key null-safe.
        array(col("source").cast("string")).alias("origin"),
        regexp_count(text_or_empty(), lit(r"\S+")).cast("long").alias("size"),
        sample_hash.alias("draw"),
    ).withColumn("cell", pmod("draw", lit(CELLS_PER_LENGTH)))
    cell_counts = materialize(
        rows.groupBy("origin", "size", "cell").agg(count("*").alias("n_docs"))
    )
    budgets = broadcast_if_small(
        _compute_source_budgets(cell_counts, weights, budget, max_epochs)
    )
    quotas = materialize(_compute_cell_quotas(cell_counts, budgets, seed))
    rank_in_cell = row_number().over(
        Window.partitionBy("origin", "size", "cell").orderBy("draw")
    )
    planned = rows.join(quotas, ["origin", "size", "cell"], "left").withColumn(
        "place", rank_in_cell
    )
    n_copies = col("epochs") + (col("place") <= col("quota")).cast("long")
    return unpack_row(planned, "size", "source_size", "target", n_copies=n_copies)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Emit each row the number of times given by :func:`plan_mix`, keeping the input columns."""
    rows = docs.select("doc_id", "text", "source", pack_row())
    planned = plan_mix(rows, weights, budget, max_epochs, seed)
    copies = explode(array_repeat(lit(0), col("n_copies").cast("int")))
    return unpack_row(planned.select("row", copies))


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: int,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, capping each target at ``max_epochs`` times the source's size.

    Any excess is redistributed to the other sources by weight. If every source reaches its cap, the
    rest of the budget is left unallocated.
    """
    if budget < 0 or max_epochs < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "The budget and weights must not be negative, and max_epochs at least 1"
        )
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    budget_left = Fraction(budget)
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        limit = Fraction(max_epochs * sizes[source])
        targets[source] = min(budget_left * active_weights[source] / weight_left, limit)
        budget_left = budget_left - targets[source]
        weight_left = weight_left - active_weights[source]
    return targets


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents to select per length so the word total is closest to ``budget``."""
    rng = np.random.default_rng(seed)
    total_words = max(int(lengths @ counts), 1)
    reserve = KNAPSACK_WORDS + 2 * int(lengths[lengths <= budget].max(initial=0))
    # Carry fractional document counts over to the next length, so rare lengths are not always
    # rounded down to zero.
    eligible = np.where((lengths > 0) & (lengths <= budget), counts, 0)
    order = np.argsort(-lengths)
    cumulative = np.floor(
        eligible[order].cumsum() * (max(budget - reserve, 0) / total_words)
    )
    selected = np.zeros_like(counts)
    selected[order] = np.diff(cumulative, prepend=0)
    return selected + _solve_knapsack(
        lengths, counts - selected, budget - int(lengths @ selected), rng
    )


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose word total is closest to ``budget``; ties go to the smaller total.

    Uses binary splitting: the documents of each length are grouped into bundles of 1, 2, 4 and so
    on, which can be combined to form any count.
    """
    reachable = np.zeros(2 * budget + 1, dtype=bool)
    reachable[0] = True
    last_bundle = np.zeros(len(reachable), dtype=np.int32)
    bundles = []
    for index in rng.permutation(np.flatnonzero(lengths > 0)):
        length, n_docs = int(lengths[index]), 1
        docs_left = min(int(counts[index]), 2 * budget // length)
        while docs_left and not reachable[budget]:
            n_docs = min(n_docs, docs_left)
            n_words = n_docs * length
            new_sums = n_words + np.flatnonzero(
                reachable[:-n_words] & ~reachable[n_words:]
            )
            reachable[new_sums], last_bundle[new_sums] = True, len(bundles)
            bundles.append((index, n_docs))
            docs_left, n_docs = docs_left - n_docs, 2 * n_docs
    sums = np.flatnonzero(reachable)
    words_left = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while words_left:
        index, n_docs = bundles[last_bundle[words_left]]
        selected[index] += n_docs
        words_left -= n_docs * lengths[index]
    return selected


def _compute_source_budgets(
    cell_counts: DataFrame, weights: Weights, budget: int | None, max_epochs: int
) -> DataFrame:
    """Return ``origin, source_size, target, epochs, remainder`` for each source."""
    totals = (
        cell_counts.groupBy("origin").agg(F.sum(col("size") * col("n_docs"))).collect()
    )
    sizes = {source: size for (source,), size in totals}
    if callable(weights):
        weights = weights(sorted(sizes, key=lambda source: (source is None, source)))
    total_budget = sum(sizes.values()) if budget is None else budget
    rows = []
    for source, target in compute_source_targets(
        sizes, weights, total_budget, max_epochs
    ).items():
        epochs, remainder = divmod(round(target), max(sizes[source], 1))
        rows.append(([source], sizes[source], float(target), epochs, remainder))
    schema = "origin array<string>, source_size long, target double, epochs long, remainder long"
    return cell_counts.sparkSession.createDataFrame(rows, schema)


def _compute_cell_quotas(
    cell_counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return each cell's budget columns and its ``quota`` of documents that get an extra copy.

    To avoid skew, documents of the same length are hashed into buckets (cells) and selected cell by
    cell, so even a length that accounts for a third of all rows is never ranked in a single task.
    """

    def fit_source_budget(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        lengths = histogram["size"].to_numpy()
        counts = histogram["n_docs"].to_numpy()
        selected = fit_budget(lengths, counts, histogram["remainder"][0].as_py(), seed)
        return histogram.select(["origin", "size"]).append_column(
            "n_taken", pa.array(selected)
        )

    selected_counts = (
        cell_counts.groupBy("origin", "size")
        .agg(F.sum("n_docs").alias("n_docs"))
        .join(budgets, "origin")
        .groupBy("origin")
        .applyInArrow(
            fit_source_budget, "origin array<string>, size long, n_taken long"
        )
    )
    running_total = F.sum("n_docs").over(
        Window.partitionBy("origin", "size").orderBy("cell")
    )
    return (
        cell_counts.join(selected_counts, ["origin", "size"])
        .withColumn("quota", col("n_taken") - running_total + col("n_docs"))
        .join(budgets, "origin")
        .select("origin", "size", "cell", "quota", "source_size", "target", "epochs")
    )
