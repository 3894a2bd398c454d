"""Tests for vessel models: holdout accuracy, data leakage, persistence and injected patterns."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    col,
    desc,
    isnull,
    lit,
    randn,
    spark_partition_id,
    when,
)

from tests.builders import make_report, make_reports_df, collect_rows, sorted_rows
from tests.compare import assert_same_rows, run_sql
from tests.geometry import distance_m
from tidelex.functions.times import MINUTE
from tidelex.models import position_forecast, status_classifier
from tidelex.models.behaviour_clusters import cluster_vessels
from tidelex.models.holdout import is_held_out
from tidelex.models.route_patterns import (
    N_WAYPOINTS,
    learn_routes,
    find_route_centres,
    compute_route_offsets,
)
from tidelex.models.unusual_trips import score_trips
from tidelex.operators.vessels.tracks import resample_tracks
from tidelex.queries.definitions import expand_dependencies
from tidelex.queries.vessels import learning, movement
from tidelex.sources.dataset import Dataset
from tidelex.support.scratch import materialize


def test_status_classifier_beats_majority_class_baseline(spark, large_data, tmp_path):
    predictions = collect_rows(
        learning.status_classifier(spark, large_data, str(tmp_path))
    )
    majority_label = statistics.mode(
        label for *_, label, role, _ in predictions if role == "train"
    )
    test_pairs = [
        (label, predicted)
        for *_, label, role, predicted in predictions
        if role == "test"
    ]
    accuracy = statistics.mean(label == predicted for label, predicted in test_pairs)
    assert (
        accuracy
        > statistics.mean(label == majority_label for label, _ in test_pairs) + 0.25
    )
    metrics_df = spark.read.parquet(str(tmp_path / "test_report")).filter(
        "label IS NULL"
    )
    assert collect_rows(metrics_df) == [
        (None, len(test_pairs), pytest.approx(accuracy))
    ]


def test_status_classifier_labels_hours_without_test_label_leakage(
    spark, dirty_data, tmp_path
):
    reports_df = Dataset(spark, dirty_data).reports()
    predictions_df = status_classifier.classify_statuses(
        reports_df, str(tmp_path / "true")
    )
    sql = """-- uses: reports
        SELECT mmsi, hour_start, first(known ORDER BY known IS NULL, n DESC, known) AS label,
            CASE WHEN label IS NULL THEN 'unlabelled' WHEN mmsi[-1] IN ('1', '6') THEN 'test'
                ELSE 'train' END AS role
        FROM (
            SELECT mmsi, date_trunc('hour', report_time) AS hour_start,
                CASE WHEN status IN ('0', '1', '5', '7', '8') THEN status END AS known,
                count(*) AS n
            FROM reports WHERE mmsi IS NOT NULL AND report_time IS NOT NULL AND sog IS NOT NULL
            GROUP BY ALL
        ) GROUP BY mmsi, hour_start"""
    assert_same_rows(
        predictions_df.drop("predicted"), run_sql(expand_dependencies(sql), dirty_data)
    )

    wrong_status = when(is_held_out("mmsi"), "7").otherwise(col("status"))
    mislabelled_df = reports_df.withColumn("status", wrong_status)
    status_classifier.classify_statuses(mislabelled_df, str(tmp_path / "garbled"))
    model = status_classifier.StatusClassifier.load(str(tmp_path / "garbled/model"))
    rescored_df = model.predict(
        status_classifier.build_hourly_features(
            reports_df.withColumn("status", lit("15"))
        )
    )
    columns = ["mmsi", "hour_start", "predicted"]
    assert sorted_rows(rescored_df.select(columns)) == sorted_rows(
        predictions_df.select(columns)
    )


def test_behaviour_clusters_are_compact_and_converged(spark, medium_data, tmp_path):
    clusters_df = learning.vessel_behaviour_clusters(
        spark, medium_data, str(tmp_path / "centres")
    )
    sql = """-- uses: reports
        SELECT mmsi, avg(sog) AS avg_sog, stddev_pop(sog) AS sd_sog,
            avg((sog < 1)::INT) AS idle_share
        FROM reports WHERE mmsi IS NOT NULL GROUP BY mmsi HAVING count(sog) >= 20"""
    assert_same_rows(
        clusters_df.drop("cluster_id"), run_sql(expand_dependencies(sql), medium_data)
    )
    matrix = np.array(collect_rows(clusters_df.drop("mmsi")))
    features = (matrix[:, :3] - matrix[:, :3].mean(0)) / matrix[:, :3].std(0)
    cluster_ids, labels = np.unique(matrix[:, 3], return_inverse=True)
    centroids = np.array(
        [features[labels == index].mean(0) for index in range(len(cluster_ids))]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.3 * (features**2).sum()
    )
    assert (
        spark.read.parquet(str(tmp_path / "centres")).count() == len(cluster_ids) == 5
    )


@pytest.mark.parametrize("speeds", [[0.1], [0.1, 0.1, 0.1], [5, 5, 20]])
def test_vessels_with_equal_speeds_share_a_cluster(spark, tmp_path, speeds):
    log = [
        make_report(mmsi=n, speedoverground=s)
        for n, s in enumerate(speeds)
        for _ in range(20 + n)
    ]
    assignments = collect_rows(
        cluster_vessels(make_reports_df(spark, log), str(tmp_path / "centres"))
    )
    assert len(assignments) == len(speeds)
    assert len({cluster_id for *_, cluster_id in assignments}) == len(set(speeds))


def test_forecasts_beat_last_position_baseline(spark, medium_data, tmp_path):
    resampled = collect_rows(movement.track_resample(spark, medium_data))
    positions = {(mmsi, time): position for mmsi, time, *position, _ in resampled}
    forecasts = collect_rows(
        learning.position_forecast(spark, medium_data, str(tmp_path))
    )
    expected_keys = [
        (mmsi, time)
        for mmsi, time in positions
        if (mmsi, time - 10 * MINUTE) in positions
    ]
    assert sorted(row[:2] for row in forecasts) == sorted(expected_keys)
    errors, baseline_errors = [], []
    for mmsi, time, role, *forecast in forecasts:
        current = positions[mmsi, time]
        target = positions.get((mmsi, time + 30 * MINUTE))
        if (
            role == "test"
            and target
            and distance_m(positions[mmsi, time - 10 * MINUTE], current) > 500
        ):
            errors.append(distance_m(forecast, target))
            baseline_errors.append(distance_m(current, target))
    assert statistics.median(errors) < statistics.median(baseline_errors) / 4
    assert spark.read.parquet(str(tmp_path / "test_report")).first().n_forecasts == len(
        errors
    )


def test_saved_forecaster_learns_turn_from_training_vessels_only(spark, tmp_path):
    def make_track(mmsi, minutes, turn_direction):
        """Build reports heading north along the meridian for an hour, then turning 90 degrees."""
        return [
            make_report(
                m,
                mmsi=mmsi,
                latitude=min(m, 60) / 100,
                longitude=turn_direction * max(m - 60, 0) / 100,
            )
            for m in range(0, minutes + 1, 10)
        ]

    train_rows = [row for n in range(10) for row in make_track(f"{n}0", 120, 1)]
    test_rows = [row for n in range(30) for row in make_track(f"{n}1", 120, -1)]
    position_forecast.forecast_positions(
        make_reports_df(spark, train_rows + test_rows), str(tmp_path)
    )
    model = position_forecast.PositionForecaster.load(spark, str(tmp_path / "model"))
    features_df = position_forecast.build_forecast_features(
        resample_tracks(make_reports_df(spark, make_track("new", 60, 0)))
    )
    _, *forecast = sorted_rows(
        model.predict(features_df).select("mark_time", "forecast.*")
    )[-1]
    assert distance_m(forecast, (0.6, 0.3)) < 100


def test_forecast_coordinates_are_in_valid_range(spark, dirty_data):
    forecasts = collect_rows(learning.position_forecast(spark, dirty_data))
    assert forecasts and all(abs(y) <= 90 and abs(x) <= 180 for *_, y, x in forecasts)


def generate_voyage_reports(mmsi, start, end, minutes=120, pause=0, knots=15):
    """Generate synthetic reports along a straight line, with jitter and an optional midway stop."""
    rng = random.Random(mmsi)
    log = []
    for minute in range(0, minutes + pause + 1, 2):
        paused_minutes = min(max(minute - minutes / 2, 0), pause)
        y, x = (
            a + (b - a) * (minute - paused_minutes) / minutes
            for a, b in zip(start, end)
        )
        position = {
            "latitude": y + rng.gauss(0, 1e-4),
            "longitude": (x + 180) % 360 - 180,
        }
        speed = 0 if 0 < paused_minutes < pause else knots + rng.random()
        log.append(make_report(minute, mmsi=mmsi, speedoverground=speed, **position))
    return log


def test_routes_cluster_by_shape_regardless_of_speed(spark, tmp_path):
    lanes = {
        "a": ((0, 0), (0, 0.5)),
        "b": ((0, 0.5), (0, 0)),
        "c": ((5, 179.8), (5, 180.3)),
    }
    log = [make_report(41, mmsi="a0", latitude=50), make_report(mmsi="glimpse")]
    for name, endpoints in lanes.items():
        for n in range(6):
            log += generate_voyage_reports(
                f"{name}{n}", *endpoints, minutes=60 + 30 * n, pause=14 * (n % 2)
            )
    log += generate_voyage_reports(
        "stray", (0, 0), (0.3, 0.5)
    ) + generate_voyage_reports("tug", (0, 0), (0, 0.04), minutes=10)
    members_path = str(tmp_path / "members")
    routes = learn_routes(make_reports_df(spark, log), members_path).collect()
    assert sorted((r.example_mmsi[0], r.n_trips) for r in routes) == [
        ("a", 6),
        ("b", 6),
        ("c", 6),
    ]
    for route in routes:
        start, end = lanes[route.example_mmsi[0]]
        assert len(route.path) == N_WAYPOINTS
        assert (
            distance_m(route.path[0], start) < 500
            and distance_m(route.path[-1], end) < 500
        )
    members = collect_rows(
        spark.read.parquet(members_path).select("mmsi", "route_id", "reason")
    )
    reasons = {mmsi: reason for mmsi, route_id, reason in members if route_id is None}
    assert reasons == {"stray": "rare", "glimpse": "motionless", "tug": "too_short"}
    assert len(members) == 21
    assert (
        len({(mmsi[0], route_id) for mmsi, route_id, reason in members if not reason})
        == 3
    )


def test_sparse_wide_routes_are_detected_regardless_of_location(spark, tmp_path):
    # Start and end offsets of each passage, in kilometres north of its lane.
    offsets_km = {
        "parallel": [(-3, -3), (0, 0), (3, 3)],
        "wide": [(-4.8, -4.8), (0, 0), (4.8, 4.8)],
        "crossing": [(4, 4), (-7.4, 3.4), (3.4, -7.4)],
        "apart": [(-6, -6), (0, 0), (6, 6)],
    }
    log = []
    for lane, scenario in enumerate([*offsets_km] * 4):
        for n, (start_km, end_km) in enumerate(offsets_km[scenario]):
            endpoints = (2 * lane + start_km / 111.2, 7 * lane), (
                2 * lane + end_km / 111.2,
                7 * lane + 0.5,
            )
            log += generate_voyage_reports(f"{scenario} {lane} {n}", *endpoints)
    members_path = str(tmp_path / "members")
    routes = learn_routes(make_reports_df(spark, log), members_path).collect()
    assert [route.n_trips for route in routes] == [3] * 12
    members = collect_rows(
        spark.read.parquet(members_path).select("mmsi", "route_id", "reason")
    )
    assert all(
        (reason == "rare") == mmsi.startswith("apart") for mmsi, _, reason in members
    )
    assert (
        len({(mmsi.split()[1], route_id) for mmsi, route_id, _ in members if route_id})
        == 12
    )


@pytest.mark.parametrize("n_passages", [2000, 16_000])
def test_dense_lane_comparisons_scale_linearly_with_bounded_partition_skew(
    spark, n_passages
):
    lane_waypoints = [
        [6_371_000, 6000 * waypoint, 0] for waypoint in range(N_WAYPOINTS)
    ]
    shape = [
        mean + 800 * randn(seed * 100)
        for seed, mean in enumerate(sum(lane_waypoints, []))
    ]
    shapes_df = materialize(
        spark.range(n_passages).select(
            col("id").alias("mmsi"),
            lit(0).alias("start_time"),
            array(*shape).alias("shape"),
        )
    )
    offsets_df = compute_route_offsets(
        shapes_df, find_route_centres(shapes_df, 5000, 3), 5000
    )
    partition_sizes = [
        count
        for _, count in collect_rows(offsets_df.groupBy(spark_partition_id()).count())
    ]
    assert n_passages <= sum(partition_sizes) <= 2 * n_passages
    assert max(partition_sizes) < 0.8 * sum(partition_sizes)


def test_ferry_crossings_produce_one_route_per_direction(spark, tmp_path):
    round_trip = [*range(30), *[30] * 10, *range(30, 0, -1), *[0] * 10]
    positions = round_trip * 3 + round_trip[:40]
    log = [
        make_report(
            2 * step,
            longitude=position / 100,
            speedoverground=18 if 0 < position < 30 else 0,
        )
        for step, position in enumerate(positions)
    ]
    routes = learn_routes(
        make_reports_df(spark, log), str(tmp_path / "members")
    ).collect()
    assert [(route.route_id, route.n_trips) for route in routes] == [(1, 4), (2, 3)]
    assert [route.path[-1].longitude for route in routes] == pytest.approx(
        [0.3, 0], abs=0.001
    )


def test_injected_anomalies_score_highest_with_expected_reasons(spark, tmp_path):
    lane = (0.03, 0), (0.03, 0.5)
    log = [
        row for n in range(40) for row in generate_voyage_reports(f"normal{n}", *lane)
    ]
    log += generate_voyage_reports("path", (0.4, 0), (0.4, 0.5))
    log += generate_voyage_reports("speed", *lane, minutes=50, knots=36)
    log += generate_voyage_reports("stop", *lane, pause=90)
    scored_df = score_trips(make_reports_df(spark, log), str(tmp_path / "normal"))
    ranked = collect_rows(
        scored_df.orderBy(desc("score")).select("mmsi", "reason", "score")
    )
    reasons = {mmsi: reason for mmsi, reason, _ in ranked[:3]}
    assert reasons == {"path": "path", "speed": "speed", "stop": "stop"}
    assert ranked[2][2] > 3 > ranked[3][2]


def test_every_trip_in_dirty_data_gets_a_finite_score(spark, dirty_data):
    trip_columns = ["mmsi", "trip_no", "start_time", "end_time"]
    scored_df = learning.unusual_trips(spark, dirty_data)
    trips_df = movement.vessel_trips(spark, dirty_data)
    assert sorted_rows(scored_df.select(trip_columns)) == sorted_rows(
        trips_df.select(trip_columns)
    )
    assert np.isfinite(collect_rows(scored_df.select("score"))).all()


def test_routes_from_dirty_data_have_complete_paths(spark, dirty_data, tmp_path):
    reports_df = Dataset(spark, dirty_data).reports()
    routes = learn_routes(reports_df, str(tmp_path / "members"), min_trips=1).collect()
    assert routes and all(
        np.isfinite(route.path).sum() == 2 * N_WAYPOINTS for route in routes
    )
    members_df = spark.read.parquet(str(tmp_path / "members"))
    trips_df = movement.vessel_trips(spark, dirty_data).select("mmsi", "trip_no")
    assert sorted_rows(members_df.select(trips_df.columns).distinct()) == sorted_rows(
        trips_df
    )
    assert members_df.filter(isnull("route_id") == isnull("reason")).isEmpty()


@pytest.mark.parametrize("mmsi, status", [(2, "0"), (2, "8"), (1, None)])
def test_status_classifier_handles_zero_or_one_training_example(
    spark, tmp_path, mmsi, status
):
    reports_df = make_reports_df(
        spark,
        [make_report(mmsi=mmsi, status=status or 0), make_report(mmsi=3, status=15)],
    )
    predictions_df = status_classifier.classify_statuses(reports_df, str(tmp_path))
    assert collect_rows(predictions_df.select("predicted")) == [(status,)] * 2
