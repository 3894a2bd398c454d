"""Sea lane analysis on a graph of grid cells, with observed vessel transitions as edges."""

import heapq
import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tidelex.functions import geo
from tidelex.operators.common.graphs import compute_page_rank
from tidelex.operators.vessels.tracks import (
    build_track_points,
    trip_continues,
    sessionise_trips,
)
from tidelex.support.frames import all_not_null
from tidelex.support.scratch import (
    dropping_steps,
    materialize,
    materialize_with_metrics,
)
from tidelex.support.workers import register_pickle_by_value

register_pickle_by_value(__name__)

TILE_CELLS = 64
# Tiles overlap so that a lane running along a tile boundary does not cost an iteration per crossing.
TILE_OVERLAP_CELLS = 16


def count_cell_transitions(reports: DataFrame) -> DataFrame:
    """Count track points (``weight``) by ``source`` cell and the ``target`` cell they move to.

    A transition is a leg within a trip that ends in one of the eight neighbouring cells. For all
    other points the target is null.
    """
    source = geo.to_grid_cell(geo.current_position())
    target = geo.to_grid_cell(col("next"))
    cell_distance = greatest(
        F.abs(source.cell_y - target.cell_y), F.abs(source.cell_x - target.cell_x)
    )
    return (
        sessionise_trips(build_track_points(reports).drop("sog"))
        .groupBy(
            source.alias("source"),
            when(trip_continues() & (cell_distance == 1), target).alias("target"),
        )
        .agg(count("*").alias("weight"))
    )


def rank_sea_lanes(
    reports: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each cell's PageRank ``score`` from transitions. Hubs and choke points score high."""
    edges = materialize(count_cell_transitions(reports).where(all_not_null("target")))
    inbound_counts = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("n_moves_in")
    )
    return (
        compute_page_rank(edges, iterations, damping)
        .join(inbound_counts, "node", "left")
        .select("node.*", coalesce("n_moves_in", lit(0)).alias("n_moves_in"), "score")
    )


def compute_sea_route_distances(reports: DataFrame) -> DataFrame:
    """Compute the shortest-path ``distance_m`` from the graph's busiest cell to all of its cells.

    Transitions are undirected edges between cell centres. Unreachable cells have a null distance.
    """
    transitions = materialize(count_cell_transitions(reports))
    edges = transitions.where(all_not_null("target")).select("source", "target")
    undirected_edges = materialize(
        edges.union(edges.select("target", "source")).distinct()
    )
    cells = undirected_edges.select(col("source").alias("cell")).distinct()
    origin = (
        transitions.groupBy(col("source").alias("cell"))
        .agg(F.sum("weight").alias("n_points"))
        .join(cells, "cell", "left_semi")
        .orderBy(desc("n_points"), "cell")
        .limit(1)
    )
    distances = shortest_distances(undirected_edges, origin.select("cell.*"))
    return cells.select("cell.*").join(distances, ["cell_y", "cell_x"], "left")


@dropping_steps()
def shortest_distances(
    links: DataFrame,
    origins: DataFrame,
    tile_cells: int = TILE_CELLS,
    overlap_cells: int = TILE_OVERLAP_CELLS,
) -> DataFrame:
    """Return ``cell_y, cell_x, distance_m`` for the cells reachable via ``source, target`` edges.

    Relaxing one hop per Spark job would take as many jobs as the longest route has cells. Instead,
    the grid is partitioned into tiles of bounded size. Each iteration runs Dijkstra's algorithm
    locally in every tile where a distance has decreased, until the distances converge.
    """

    def assign_tiles(df: DataFrame) -> DataFrame:
        def explode_tile_indices(index_col: str) -> Column:
            first_tile = floor((col(index_col) - overlap_cells) / tile_cells)
            last_tile = floor((col(index_col) + overlap_cells) / tile_cells)
            return explode(sequence(first_tile, last_tile))

        return df.withColumn("tile_y", explode_tile_indices("cell_y")).withColumn(
            "tile_x", explode_tile_indices("cell_x")
        )

    tile_key = ["tile_y", "tile_x"]
    source, target = col("source"), col("target")
    tiled_links = assign_tiles(
        links.select(
            "source.*",
            target.cell_y.alias("to_y"),
            target.cell_x.alias("to_x"),
            geo.distance_m(geo.cell_centre(source), geo.cell_centre(target)).alias(
                "length_m"
            ),
        )
    )
    distances = materialize(
        origins.withColumns({"distance_m": lit(0.0), "fell": lit(True)})
    )
    while True:
        frontier = assign_tiles(distances.where("fell"))
        candidates = (
            tiled_links.join(frontier, tile_key, "left_semi")
            .groupBy(tile_key)
            .cogroup(frontier.groupBy(tile_key))
            .applyInPandas(_search_tile, "cell_y int, cell_x int, offer_m double")
        )
        candidate_m = F.min("offer_m")
        current_m = coalesce(F.min("distance_m"), lit(math.inf))
        distances, metrics = materialize_with_metrics(
            distances.unionByName(candidates, allowMissingColumns=True)
            .groupBy("cell_y", "cell_x")
            .agg(
                least(candidate_m, current_m).alias("distance_m"),
                (candidate_m < current_m).alias("fell"),
            ),
            n_fell=count_if("fell"),
        )
        if not metrics["n_fell"]:
            return distances.drop("fell")


def _search_tile(links: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm on one tile's edges, starting from cells with known distances."""
    adjacency = defaultdict(list)
    for link in links.itertuples() if len(starts) else ():
        adjacency[link.cell_y, link.cell_x].append(
            ((link.to_y, link.to_x), link.length_m)
        )
    queue = sorted(
        (row.distance_m, (row.cell_y, row.cell_x)) for row in starts.itertuples()
    )
    settled = {}
    while queue:
        distance, cell = heapq.heappop(queue)
        if cell not in settled:
            settled[cell] = distance
            for neighbour, length in adjacency[cell]:
                heapq.heappush(queue, (distance + length, neighbour))
    rows = [(*cell, distance) for cell, distance in settled.items()]
    return pd.DataFrame(rows, columns=["cell_y", "cell_x", "offer_m"])
