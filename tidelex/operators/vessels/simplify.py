"""Douglas-Peucker track simplification with an error bound for every dropped point.

A dropped point's error is its distance from the position interpolated between the retained points
on either side. Interpolation is linear in time, on unprojected latitude and longitude.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lag,
    lead,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tidelex.functions import geo
from tidelex.functions.geo import EARTH_RADIUS_M
from tidelex.operators.vessels.tracks import build_track_points, sessionise_trips
from tidelex.support.scratch import materialize
from tidelex.support.workers import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_POINTS = 50_000
TRIP_KEY = ["mmsi", "trip_no"]
CHUNK_KEY = [*TRIP_KEY, "chunk"]


def simplify_tracks(
    reports: DataFrame, max_error_m: float = 100.0, chunk_points: int = CHUNK_POINTS
) -> DataFrame:
    """Simplify each trip to within ``max_error_m``, always retaining its endpoints.

    A vessel that reports continuously has one unbounded trip, so trips are simplified in chunks of
    at most ``chunk_points``. Redundant points at chunk boundaries are dropped afterwards.
    """
    points = materialize(
        sessionise_trips(build_track_points(reports).drop("sog")).select(
            *TRIP_KEY,
            floor((col("row_no") - 1) / chunk_points).alias("chunk"),
            unix_micros("report_time").alias("time"),
            "latitude",
            "longitude",
        )
    )
    retained_points = materialize(
        points.repartition(*CHUNK_KEY)
        .sortWithinPartitions(*CHUNK_KEY, "time")
        .mapInPandas(partial(_simplify_chunks, max_error_m=max_error_m), points.schema)
    )
    redundant_points = _find_redundant_boundary_points(
        points, retained_points, max_error_m
    )
    return retained_points.join(redundant_points, ["mmsi", "time"], "left_anti").select(
        "mmsi",
        timestamp_micros("time").alias("report_time"),
        "trip_no",
        "latitude",
        "longitude",
    )


def _find_redundant_boundary_points(
    points: DataFrame, retained_points: DataFrame, max_error_m: float
) -> DataFrame:
    """Return ``mmsi, time`` of the chunk boundary points not needed to meet the error bound.

    Consecutive boundary points lie in a span between two other retained points. All of them are
    redundant if interpolating across the span leaves every point in it within ``max_error_m``.
    """
    boundary_points = materialize(_get_boundary_points(retained_points))
    spans = (
        boundary_points.select(*TRIP_KEY, "start", "end")
        .distinct()
        .withColumn("chunk", explode(sequence("start.chunk", "end.chunk")))
    )
    start, end = col("start"), col("end")
    fraction = (col("time") - start.time) / (end.time - start.time)
    interpolated = geo.position(
        start.latitude + (end.latitude - start.latitude) * fraction,
        start.longitude + (end.longitude - start.longitude) * fraction,
    )
    spans_within_tolerance = (
        points.join(spans, CHUNK_KEY)
        .where(col("time").between(start.time, end.time))
        .groupBy("mmsi", "start")
        .agg(
            F.max(geo.distance_m(geo.current_position(), interpolated)).alias("error_m")
        )
        .where(col("error_m") <= max_error_m)
    )
    return boundary_points.join(
        spans_within_tolerance, ["mmsi", "start"], "left_semi"
    ).select("mmsi", "time")


def _get_boundary_points(retained_points: DataFrame) -> DataFrame:
    """Return the retained points at boundaries between chunks.

    ``start`` and ``end`` are the nearest retained non-boundary points before and after each one.
    """
    point = struct("time", "chunk", "latitude", "longitude")
    chunk_window = Window.partitionBy(CHUNK_KEY).orderBy("time")
    trip_window = Window.partitionBy(TRIP_KEY).orderBy("time")

    def is_near_edge(window: Window, offset: int) -> Column:
        lag_time = lag("time", offset).over(window)
        lead_time = lead("time", offset).over(window)
        return lag_time.isNull() | lead_time.isNull()

    non_boundary_point = when(~col("is_cut"), point)
    return (
        retained_points.withColumns(
            {
                "ends_chunk": is_near_edge(chunk_window, 1),
                "is_outer": is_near_edge(chunk_window, 2),
            }
        )
        # Limit the input of the trip-level windows to at most four points per chunk.
        .where("is_outer")
        .withColumn("is_cut", col("ends_chunk") & ~is_near_edge(trip_window, 1))
        .withColumn("start", F.max(non_boundary_point).over(trip_window))
        .withColumn(
            "end", F.min(non_boundary_point).over(trip_window.orderBy(desc("time")))
        )
        .where("is_cut")
        .select(*TRIP_KEY, "time", "start", "end")
    )


def _simplify_chunks(
    batches: Iterator[pd.DataFrame], max_error_m: float
) -> Iterator[pd.DataFrame]:
    """Simplify sorted chunks, buffering each batch's last chunk as it may span the next batch."""
    pending = None
    for batch in batches:
        points = pd.concat([pending, batch], ignore_index=True)
        chunk_starts = np.flatnonzero(
            points[CHUNK_KEY].ne(points[CHUNK_KEY].shift()).any(axis=1)
        )
        complete = points[: chunk_starts[-1]]
        pending = points[chunk_starts[-1] :]
        if len(complete):
            yield complete[
                _run_douglas_peucker(complete, chunk_starts[:-1], max_error_m)
            ]
    if pending is not None:
        yield pending[_run_douglas_peucker(pending, np.array([0]), max_error_m)]


def _run_douglas_peucker(
    points: pd.DataFrame, chunk_starts: np.ndarray, max_error_m: float
) -> np.ndarray:
    """Run Douglas-Peucker on many chunks at once and return a mask of the points to retain.

    Each pass splits every span whose maximum error exceeds ``max_error_m``.
    """
    times = points["time"].to_numpy()
    coords = np.radians(points[["latitude", "longitude"]].to_numpy())
    is_retained = np.zeros(len(points), dtype=bool)
    is_retained[chunk_starts] = is_retained[chunk_starts - 1] = True
    candidates = np.flatnonzero(~is_retained)
    while len(candidates):
        anchors = np.flatnonzero(is_retained)
        span_ids = np.searchsorted(anchors, candidates)
        start = anchors[span_ids - 1]
        end = anchors[span_ids]
        fraction = (times[candidates] - times[start]) / (times[end] - times[start])
        interpolated = coords[start] + (coords[end] - coords[start]) * fraction[:, None]
        errors = _distance_m(coords[candidates], interpolated)

        span_max_errors = np.zeros(len(anchors))
        np.maximum.at(span_max_errors, span_ids, errors)
        needs_split = span_max_errors[span_ids] > max_error_m
        max_error_idx = np.flatnonzero(
            needs_split & (errors == span_max_errors[span_ids])
        )
        _, first_idx, tie_counts = np.unique(
            span_ids[max_error_idx], return_index=True, return_counts=True
        )
        is_retained[candidates[max_error_idx[first_idx + tie_counts // 2]]] = True
        candidates = candidates[needs_split & ~is_retained[candidates]]
    return is_retained


def _distance_m(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Compute great-circle distances between rows of latitude and longitude in radians."""
    lat_term, lon_term = (np.sin((end - start) / 2) ** 2).T
    haversine = lat_term + np.cos(start[:, 0]) * np.cos(end[:, 0]) * lon_term
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))
