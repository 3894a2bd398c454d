"""Score trips against a traffic baseline so analysts can review the most anomalous first.

The baseline holds trip counts and speed statistics per grid cell and motion type (a direction, or
stationary). Each trip counts once regardless of how often it reports, and is scored leave-one-out
so that it cannot bias its own baseline.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    ln,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tidelex.functions import geo
from tidelex.functions.navigation import STATIONARY_THRESHOLD_KNOTS
from tidelex.models.scaling import standardise_features
from tidelex.operators.vessels.tracks import (
    is_sailed_leg,
    leg_metres,
    leg_seconds,
    build_track_points,
    sessionise_trips,
)
from tidelex.support.frames import all_not_null, sum_if
from tidelex.support.scratch import materialize, materialize_with_metrics

N_DIRECTIONS = 8
STATIONARY = -1
# Minimum number of other trips needed to score speed, and a floor on its standard deviation.
MIN_OTHER_TRIPS, MIN_SPEED_SPREAD_KNOTS = 3, 1.0
# Weight, in hours, of the prior that shrinks a trip's averages towards the global averages, so a
# trip observed for only a few minutes cannot rank first.
PRIOR_HOURS = 0.25
# Pseudocount of passing trips added to each cell, so stops in empty waters are also anomalous.
PRIOR_PASSES = 20
SCORE_COMPONENTS = ("path", "speed", "stop")
CELL_MOTION_KEY = ["cell", "motion"]


def aggregate_trip_visits(reports: DataFrame) -> DataFrame:
    """Compute the ``hours`` spent and the mean speed per trip, cell and ``motion``.

    Points that end a trip or start an impossible jump have a null motion.
    """
    north, east = geo.offset_m(geo.current_position(), col("next"))
    speed = coalesce("sog", geo.speed_knots(leg_metres(), leg_seconds()))
    motion = when(col("sog") < STATIONARY_THRESHOLD_KNOTS, STATIONARY).otherwise(
        geo.compass_direction(north, east, N_DIRECTIONS)
    )
    return (
        sessionise_trips(build_track_points(reports))
        .withColumn("sog", speed)
        .withColumns(
            {
                "cell": geo.to_grid_cell(geo.current_position()),
                "motion": when(is_sailed_leg(), motion),
            }
        )
        .groupBy("mmsi", "trip_no", *CELL_MOTION_KEY)
        .agg(
            F.min("report_time").alias("start_time"),
            F.max("report_time").alias("end_time"),
            (sum_if(all_not_null("motion"), leg_seconds()) / 3600).alias("hours"),
            avg("sog").alias("sog"),
        )
    )


def build_traffic_baseline(visits: DataFrame) -> DataFrame:
    """Compute ``n_trips`` and the sums of speeds and squared speeds per cell and motion."""
    return (
        visits.filter(all_not_null("motion"))
        .groupBy(CELL_MOTION_KEY)
        .agg(
            count("*").alias("n_trips"),
            F.sum("sog").alias("sog_sum"),
            F.sum(col("sog") ** 2).alias("sog_squares"),
        )
        .withColumn("n_cell_visits", F.sum("n_trips").over(Window.partitionBy("cell")))
    )


def _score_visit_anomalies(visits: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``path``, ``speed`` and ``stop`` anomaly scores to each visit; null if not applicable."""
    n_other_trips = col("n_trips") - 1
    speed = col("sog")
    mean = try_divide(col("sog_sum") - speed, n_other_trips)
    variance = try_divide(col("sog_squares") - speed**2, n_other_trips) - mean**2
    abs_z_score = F.abs(speed - mean) / sqrt(
        F.abs(variance) + MIN_SPEED_SPREAD_KNOTS**2
    )
    stop_probability = (n_other_trips + 0.5) / (col("n_cell_visits") + PRIOR_PASSES)
    is_moving = col("motion") != STATIONARY
    return visits.join(baseline, CELL_MOTION_KEY, "left").select(
        *visits.columns,
        when(is_moving, -log1p(n_other_trips)).alias("path"),
        when(is_moving & (n_other_trips >= MIN_OTHER_TRIPS), log1p(abs_z_score)).alias(
            "speed"
        ),
        when(~is_moving, -ln(stop_probability)).alias("stop"),
    )


def score_trips(reports: DataFrame, baseline_path: str) -> DataFrame:
    """Return each trip's anomaly ``score``, its three components, and the largest as ``reason``.

    ``path_score`` is high for rarely used locations or directions, ``speed_score`` for speeds that
    differ from other trips, and ``stop_score`` for stopping where others pass through. Each is a
    z-score across trips, floored at 0, and ``score`` is their Euclidean norm. The result of
    :func:`build_traffic_baseline` is written to ``baseline_path``.
    """
    visits = materialize(aggregate_trip_visits(reports))
    build_traffic_baseline(visits).write.parquet(baseline_path)
    visit_scores, global_means = materialize_with_metrics(
        _score_visit_anomalies(
            visits, reports.sparkSession.read.parquet(baseline_path)
        ),
        path=avg("path"),
        speed=avg("speed"),
        stop=avg(zeroifnull("stop")),
    )

    def time_weighted_mean(component: str) -> Column:
        weighted_sum = sum_if(all_not_null(component), col(component) * col("hours"))
        hours = sum_if(all_not_null(component), "hours")
        prior = PRIOR_HOURS * (global_means[component] or 0)
        return ((weighted_sum + prior) / (hours + PRIOR_HOURS)).alias(component)

    trips, z_scores = standardise_features(
        visit_scores.groupBy("mmsi", "trip_no").agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *map(time_weighted_mean, SCORE_COMPONENTS),
        ),
        SCORE_COMPONENTS,
    )
    components = {
        name: greatest(z_scores.get(name, lit(0.0)), lit(0.0))
        for name in SCORE_COMPONENTS
    }
    score = sqrt(sum(value * value for value in components.values()))
    named_components = (
        struct(components[name].alias("part"), lit(name).alias("aspect"))
        for name in SCORE_COMPONENTS
    )
    return trips.select(
        "mmsi",
        "trip_no",
        "start_time",
        "end_time",
        *(value.alias(f"{name}_score") for name, value in components.items()),
        score.alias("score"),
        when(score > 0, greatest(*named_components).aspect).alias("reason"),
    )
