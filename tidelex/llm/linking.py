"""Cluster similar group members without materializing all pairs or collecting a large group.

A task compares the members of one *tile* (a comparison block) and emits only enough links to
connect the similar ones. A small group is a single tile. A large group is hash-partitioned into
slices, and its most central member, the hub, is replicated to each; this resolves a cluster of
near-duplicates in linear time. Members not connected to the hub are then compared with all others
in tiles of two slices, so no connection is missed. If the caller marks most members as *passive*
(known to be mutually dissimilar), only the few active members need this second pass.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BinaryType

from tidelex.llm.batches import flag_run_starts, rebatch_by_group
from tidelex.llm.frames import checkpoint_step
from tidelex.operators.common.graphs import connected_components
from tidelex.support.joins import broadcast_if_small, repartition_for_fanout
from tidelex.support.scratch import dropping_steps

SLICE_ROWS = 256
SLICE_BYTES = 2**23

# Takes members sorted by `group` and `tile`, and returns a vectorised predicate that tests the rows
# at two index arrays for pairwise similarity.
ComparatorFactory = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


@dropping_steps()
def connect_alike(
    members: DataFrame, comparer: ComparatorFactory, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return ``node, component`` for nodes similar to another member of any of their groups.

    ``members`` must have the long columns ``group`` and ``node``, a ``centrality`` score that is
    highest for likely hubs, and any columns ``comparer`` reads. Two members are never compared if
    both have the optional ``passive`` flag set. A component's id is its smallest node id. Neither
    centrality nor ``slice_rows`` affects the result.
    """
    if "passive" not in members.columns:
        members = members.withColumn("passive", lit(False))
    byte_sizes = [
        length(f.name) for f in members.schema if isinstance(f.dataType, BinaryType)
    ]
    load = greatest(sum(byte_sizes, lit(0)) / SLICE_BYTES, lit(1 / slice_rows))
    members = checkpoint_step(members.withColumn("load", load))
    large_groups = broadcast_if_small(
        members.groupBy("group")
        .agg(
            ceil(F.sum("load")).alias("n_slices"),
            max_by("node", "centrality").alias("hub"),
        )
        .filter(col("n_slices") > 1)
    )
    is_hub = col("node").eqNullSafe(col("hub"))
    assigned_slice = array(zeroifnull(_hash_bucket("n_slices")))
    slices = when(is_hub, _all_buckets(col("n_slices"))).otherwise(assigned_slice)
    sliced = members.join(large_groups, "group", "left").withColumn(
        "slice", explode(slices)
    )
    links = checkpoint_step(_link_tiles(sliced, col("slice"), is_hub, comparer))
    if not large_groups.isEmpty():
        links = links.unionByName(
            _link_across_slices(members, large_groups, links, comparer)
        )
    edges = links.filter(col("node") != col("root")).select("node", "root")
    return connected_components(edges.toDF("source", "target")).select(
        "node", "component"
    )


def _link_across_slices(
    members: DataFrame,
    large_groups: DataFrame,
    links: DataFrame,
    comparer: ComparatorFactory,
) -> DataFrame:
    """Compare the *probe* members of each large group with all its other members.

    The probes are either the members not connected to the hub or the non-passive members, whichever
    need fewer slices (``n_loose``). Any pair that could add a connection has a member in each set.
    """

    def count_slices_excluding(excluded: Column) -> Column:
        return ceil(F.sum(when(excluded, 0).otherwise(col("load"))))

    hub_connected = (
        links.filter("settled").select("group", "node", "settled").distinct()
    )
    flagged = checkpoint_step(
        members.join(large_groups, "group").join(
            hub_connected, ["group", "node"], "left"
        )
    )
    is_settled = col("settled").isNotNull()
    is_passive = col("passive")
    n_unsettled = count_slices_excluding(is_settled)
    n_active = count_slices_excluding(is_passive)
    probe_counts = (
        flagged.groupBy("group")
        .agg(
            least(n_unsettled, n_active).alias("n_loose"),
            (n_active < n_unsettled).alias("few_active"),
        )
        .filter(col("n_loose") > 0)
    )
    # Probe slices are numbered first and pair with every other slice; non-probe pairs are skipped.
    non_probe = when(col("few_active"), is_passive).otherwise(is_settled)
    n_total = col("n_loose") + col("n_slices")
    slice_id = when(non_probe, col("n_loose") + _hash_bucket("n_slices")).otherwise(
        _hash_bucket("n_loose")
    )
    other_slices = array_remove(
        _all_buckets(when(non_probe, col("n_loose")).otherwise(n_total)), slice_id
    )
    paired = flagged.join(broadcast_if_small(probe_counts), "group").withColumn(
        "other", explode(other_slices)
    )
    tile = least(slice_id, "other") * n_total + greatest(slice_id, "other")
    return _link_tiles(paired, tile, is_settled, comparer)


def _hash_bucket(n_buckets_col: str) -> Column:
    return pmod(xxhash64("group", "node"), col(n_buckets_col))


def _all_buckets(n_buckets: Column) -> Column:
    return sequence(lit(0), n_buckets - 1)


def _link_tiles(
    members: DataFrame, tile: Column, is_settled: Column, comparer: ComparatorFactory
) -> DataFrame:
    """Return ``group, node, root, settled`` for each member connected to another in its tile.

    ``is_settled`` marks members already connected to the hub. Members that link to them are also
    marked ``settled`` in the output.
    """
    tiled = members.withColumns({"tile": tile.cast("long"), "settled": is_settled})
    return (
        repartition_for_fanout(tiled, "group", "tile")
        .sortWithinPartitions("group", "tile", "passive", desc("centrality"))
        .mapInArrow(
            partial(_link_batches, comparer=comparer),
            "group long, node long, root long, settled boolean",
        )
    )


def _link_batches(
    rows: Iterator[pa.RecordBatch], comparer: ComparatorFactory
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(rows, "group", "tile"):
        groups = batch["group"].to_numpy()
        nodes = batch["node"].to_numpy()
        is_settled = batch["settled"].to_numpy(zero_copy_only=False)
        is_passive = batch["passive"].to_numpy(zero_copy_only=False)
        tile_ids = flag_run_starts(groups, batch["tile"].to_numpy()).cumsum()
        labels = _merge_similar_rows(tile_ids, is_settled, is_passive, comparer(batch))
        roots = nodes.copy()
        np.minimum.at(roots, labels, nodes)
        columns = {
            "group": groups,
            "node": nodes,
            "root": roots[labels],
            "settled": np.isin(labels, labels[is_settled]),
        }
        has_new_links = np.isin(labels, labels[~is_settled]) & (
            np.bincount(labels)[labels] > 1
        )
        yield pa.record_batch(columns).filter(has_new_links)


def _merge_similar_rows(
    tile_ids: np.ndarray,
    is_settled: np.ndarray,
    is_passive: np.ndarray,
    are_similar: Callable,
) -> np.ndarray:
    """Label each row with the root row of its connected component within its tile (union-find).

    All tiles are processed in lockstep. Each iteration takes a tile's next row as the pivot and
    compares it with the later rows, skipping those already in its component. A tile is done when
    its remaining rows share one label or are all passive. Passive rows must be sorted last.
    """

    def get_first_in_tile(rows: np.ndarray) -> np.ndarray:
        is_tile_start = flag_run_starts(tile_ids[rows])
        return rows[is_tile_start][is_tile_start.cumsum() - 1]

    parents = np.arange(len(tile_ids))
    parents[is_settled] = get_first_in_tile(np.flatnonzero(is_settled))
    labels = parents.copy()
    pending = np.arange(len(tile_ids))
    has_unmatched = np.zeros(len(tile_ids), dtype=bool)
    while len(pending):
        pivots = get_first_in_tile(pending)
        should_compare = (labels[pending] != labels[pivots]) & ~is_passive[pivots]
        left = pivots[should_compare]
        right = pending[should_compare]
        matched = are_similar(left, right)
        parents[labels[right[matched]]] = labels[left[matched]]
        has_unmatched[left[~matched]] = True
        pending = pending[has_unmatched[pivots] & (pending != pivots)]
        labels[pending] = parents[labels[pending]]
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents
