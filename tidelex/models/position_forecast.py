"""Forecast vessel positions 30 minutes ahead from other vessels' movements in similar conditions.

Future displacement is expressed in multiples of the last ten minutes' displacement, as along-track
(``ahead``) and cross-track (``abeam``, positive to the right) components. Constant course and speed
give 3 and 0. The model stores the median of each component per grid cell and direction, which
captures bends and harbour approaches, and per speed bucket as a fallback where traffic is sparse.
Medians are robust to outlier positions.
"""

import math
import posixpath
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log1p,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tidelex.functions import geo
from tidelex.functions.times import MINUTE, micros
from tidelex.models.holdout import is_held_out, assign_split_role
from tidelex.models.tables import TableModel
from tidelex.operators.vessels.tracks import RESAMPLE_INTERVAL, resample_tracks
from tidelex.support.frames import all_not_null
from tidelex.support.scratch import materialize

FORECAST_HORIZON = 30 * MINUTE
# A vessel is under way if it has moved further than this since the previous resampled position.
UNDER_WAY_METRES = 500.0
N_DIRECTIONS = 16
MIN_EXAMPLES = 8


def build_forecast_features(positions: DataFrame) -> DataFrame:
    """Return resampled positions with their latest displacement and, if known, the ``outcome``.

    The outcome is the position at the forecast horizon. Rows with no position one resampling
    interval earlier are dropped.
    """

    def shift_positions(offset: timedelta, alias: str) -> DataFrame:
        mark_time = timestamp_micros(unix_micros("mark_time") + micros(offset))
        return positions.select(
            "mmsi", mark_time.alias("mark_time"), geo.current_position().alias(alias)
        )

    join_keys = ["mmsi", "mark_time"]
    north, east = geo.offset_m(col("earlier"), col("now"))
    lane = struct(
        geo.to_grid_cell(col("now")).alias("cell"),
        geo.compass_direction(col("north"), col("east"), N_DIRECTIONS).alias(
            "direction"
        ),
    )
    return (
        positions.select(*join_keys, geo.current_position().alias("now"))
        .join(shift_positions(RESAMPLE_INTERVAL, "earlier"), join_keys)
        .join(shift_positions(-FORECAST_HORIZON, "outcome"), join_keys, "left")
        .withColumns({"north": north, "east": east})
        .withColumn("moved_m", geo.distance_m(col("earlier"), col("now")))
        .withColumn("pace", floor(log1p("moved_m") / math.log(2)))
        .withColumn("lane", when(col("moved_m") > UNDER_WAY_METRES, lane))
    )


@dataclass(frozen=True)
class PositionForecaster(TableModel):
    """Median relative displacement per ``lane`` (cell and direction) and ``pace`` (speed bucket)."""

    lanes: DataFrame
    paces: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "PositionForecaster":
        """Fit on the rows from :func:`build_forecast_features` that have a known outcome."""
        north, east = col("north"), col("east")
        future_north, future_east = geo.offset_m(col("now"), col("outcome"))
        squared_norm = north * north + east * east
        displacements = train_df.filter(
            all_not_null("outcome") & (squared_norm > 0)
        ).select(
            "lane",
            "pace",
            ((future_north * north + future_east * east) / squared_norm).alias("ahead"),
            ((future_east * north - future_north * east) / squared_norm).alias("abeam"),
        )

        def compute_medians(group_key: str) -> DataFrame:
            medians = (
                percentile_approx(name, 0.5).alias(name) for name in ("ahead", "abeam")
            )
            return (
                displacements.filter(all_not_null(group_key))
                .groupBy(group_key)
                .agg(
                    count("*").alias("n_examples"),
                    struct(*medians).alias(f"{group_key}_move"),
                )
                .filter(col("n_examples") >= MIN_EXAMPLES)
                .drop("n_examples")
            )

        return cls(compute_medians("lane"), compute_medians("pace"))

    def predict(self, features: DataFrame) -> DataFrame:
        """Add a ``forecast`` position to :func:`build_forecast_features` rows, ignoring the outcome."""
        constant_velocity = struct(
            lit(FORECAST_HORIZON / RESAMPLE_INTERVAL).alias("ahead"),
            lit(0.0).alias("abeam"),
        )
        displacement = coalesce("lane_move", "pace_move", constant_velocity)
        north, east = col("north"), col("east")
        forecast = geo.apply_offset(
            col("now"),
            north_m=displacement.ahead * north - displacement.abeam * east,
            east_m=displacement.ahead * east + displacement.abeam * north,
        )
        return (
            features.join(self.lanes, "lane", "left")
            .join(self.paces, "pace", "left")
            .select(*features.columns, forecast.alias("forecast"))
        )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row comparing model errors with a no-movement baseline for vessels under way."""

    def error_quantile(prediction_column: str, quantile: float) -> Column:
        return percentile_approx(
            geo.distance_m(col(prediction_column), col("outcome")), quantile
        )

    return forecasts.filter(
        all_not_null("outcome") & (col("moved_m") > UNDER_WAY_METRES)
    ).agg(
        count("*").alias("n_forecasts"),
        error_quantile("forecast", 0.5).alias("median_error_m"),
        error_quantile("forecast", 0.9).alias("p90_error_m"),
        error_quantile("now", 0.5).alias("median_standstill_error_m"),
    )


def forecast_positions(reports: DataFrame, output_dir: str) -> DataFrame:
    """Return ``mmsi, mark_time, role`` and the ``latitude, longitude`` forecast 30 minutes ahead.

    Fits the model on the training vessels, then writes it to ``output_dir/model`` and its errors on
    the test vessels to ``output_dir/test_report``.
    """
    features = materialize(
        build_forecast_features(materialize(resample_tracks(reports)))
    )
    model = PositionForecaster.fit(features.filter(~is_held_out("mmsi")))
    forecasts = model.save(posixpath.join(output_dir, "model")).predict(features)
    report = compute_forecast_errors(forecasts.filter(is_held_out("mmsi")))
    report.write.parquet(posixpath.join(output_dir, "test_report"))
    return forecasts.select(
        "mmsi", "mark_time", assign_split_role("mmsi", lit(True)), "forecast.*"
    )
