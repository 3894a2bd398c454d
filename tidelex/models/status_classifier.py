"""Predict navigational status from movement, for vessels whose status is undefined or missing."""

import posixpath
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    cos,
    count,
    count_if,
    element_at,
    get,
    hypot,
    lit,
    sin,
    stddev_pop,
    unix_micros,
    when,
)

from tidelex.functions.navigation import (
    STATIONARY_THRESHOLD_KNOTS,
    valid_angle,
    valid_speed,
)
from tidelex.functions.times import HOUR, floor_time, micros
from tidelex.models.holdout import TEST, TRAIN, assign_split_role
from tidelex.operators.vessels.statuses import (
    ANCHORED,
    FISHING,
    MOORED,
    SAILING,
    UNDER_WAY,
)
from tidelex.support.frames import keep, all_not_null
from tidelex.support.scratch import materialize_with_metrics

LABELS = (UNDER_WAY, ANCHORED, MOORED, FISHING, SAILING)
HOUR_FEATURES = (
    "avg_sog",
    "sd_sog",
    "min_sog",
    "max_sog",
    "idle_share",
    "course_steadiness",
    "heading_steadiness",
)
CONTEXT_FEATURES = ("recent_sog", "top_sog", "cruising_sog", "cruising_steadiness")
FEATURES = (*HOUR_FEATURES, *CONTEXT_FEATURES)
RECENT_WINDOW = 3 * HOUR
# All features are non-negative, so a negative sentinel lets the trees split on missing values.
MISSING_VALUE = -1.0
FEATURE_DECIMALS = 4


def _mean_resultant_length(angle_col: str) -> Column:
    radians = F.radians(valid_angle(col(angle_col)))
    return hypot(avg(sin(radians)), avg(cos(radians)))


def build_hourly_features(reports: DataFrame) -> DataFrame:
    """Compute the movement :data:`FEATURES` and ``label`` for each vessel and UTC hour.

    The label is the most frequent of :data:`LABELS`, with ties going to the first listed, or null
    if none was reported. Context features describe the vessel's movement across other hours; their
    windows contain one row per hour.
    """
    angle_cols = ["courseoverground", "heading"]
    valid_reports = keep(
        reports.select(
            "mmsi", "report_time", "status", *angle_cols, valid_speed().alias("sog")
        ),
        all_not_null("mmsi", "report_time", "sog"),
    )
    hourly_stats = valid_reports.groupBy(
        "mmsi", floor_time(col("report_time"), HOUR).alias("hour_start")
    ).agg(
        array(*(count_if(col("status") == label) for label in LABELS)).alias("votes"),
        avg("sog").alias("avg_sog"),
        stddev_pop("sog").alias("sd_sog"),
        F.min("sog").alias("min_sog"),
        F.max("sog").alias("max_sog"),
        avg((col("sog") < STATIONARY_THRESHOLD_KNOTS).cast("int")).alias("idle_share"),
        _mean_resultant_length("courseoverground").alias("course_steadiness"),
        _mean_resultant_length("heading").alias("heading_steadiness"),
    )
    max_votes = array_max("votes")
    top_label = element_at(
        lit(list(LABELS)), array_position("votes", max_votes).cast("int")
    )
    vessel_window = Window.partitionBy("mmsi")
    trailing_window = vessel_window.orderBy(unix_micros("hour_start")).rangeBetween(
        -micros(RECENT_WINDOW), -1
    )

    def avg_while_cruising(feature: str) -> Column:
        return avg(when(col("idle_share") == 0, col(feature))).over(vessel_window)

    return (
        hourly_stats.withColumns(
            {
                "label": when(max_votes > 0, top_label),
                "recent_sog": avg("avg_sog").over(trailing_window),
                "top_sog": F.max("avg_sog").over(vessel_window),
                "cruising_sog": avg_while_cruising("avg_sog"),
                "cruising_steadiness": avg_while_cruising("course_steadiness"),
            }
        )
        .withColumns({name: F.round(name, FEATURE_DECIMALS) for name in FEATURES})
        .select("mmsi", "hour_start", "label", *FEATURES)
        .fillna(MISSING_VALUE)
    )


@dataclass(frozen=True)
class StatusClassifier:
    """A random forest over :func:`build_hourly_features`. Status and vessel id are not features."""

    forest: PipelineModel

    @classmethod
    def fit(cls, labelled_hours: DataFrame, seed: int = 0) -> "StatusClassifier":
        """Train the classifier on labelled hourly features."""
        label_index = array_position(lit(list(LABELS)), col("label")) - 1
        train_df = labelled_hours.select(
            *FEATURES, label_index.cast("double").alias("target")
        )
        # Sampling depends on row position, so fix the partitioning and order for reproducibility.
        n_partitions = train_df.sparkSession.sparkContext.defaultParallelism
        train_df = train_df.repartition(n_partitions, *FEATURES).sortWithinPartitions(
            train_df.columns
        )
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            RandomForestClassifier(
                labelCol="target", numTrees=20, maxDepth=8, seed=seed
            ),
        ]
        return cls(Pipeline(stages=stages).fit(train_df))

    def predict(self, hourly_df: DataFrame) -> DataFrame:
        """Add the ``predicted`` status to each hour."""
        predicted = get(lit(list(LABELS)), col("prediction").cast("int"))
        return self.forest.transform(hourly_df).select(
            *hourly_df.columns, predicted.alias("predicted")
        )

    def save(self, path: str) -> "StatusClassifier":
        """Save the model to a new directory and return the reloaded model."""
        self.forest.save(path)
        return self.load(path)

    @classmethod
    def load(cls, path: str) -> "StatusClassifier":
        """Load a saved model."""
        return cls(PipelineModel.load(path))


def compute_accuracy_by_label(predictions: DataFrame) -> DataFrame:
    """Return ``label, n_hours, accuracy`` for labelled hours; the null-label row is the total."""
    is_correct = col("predicted").eqNullSafe(col("label")).cast("int")
    return (
        predictions.withColumn("is_right", is_correct)
        .rollup("label")
        .agg(count("*").alias("n_hours"), avg("is_right").alias("accuracy"))
    )


def classify_statuses(reports: DataFrame, output_dir: str) -> DataFrame:
    """Fit a model on the training vessels and return ``mmsi, hour_start, label, role, predicted``.

    The model is written to ``output_dir/model`` and its accuracy on the test vessels to
    ``output_dir/test_report``. With no training data, no model is saved and predictions are null.
    """
    is_training = col("role") == TRAIN
    hourly_df, metrics = materialize_with_metrics(
        build_hourly_features(reports).select(
            "*", assign_split_role("mmsi", all_not_null("label"))
        ),
        n_training=count_if(is_training),
    )
    if metrics["n_training"]:
        model = StatusClassifier.fit(hourly_df.filter(is_training)).save(
            posixpath.join(output_dir, "model")
        )
        hourly_df = model.predict(hourly_df)
    else:
        hourly_df = hourly_df.withColumn("predicted", lit(None).cast("string"))
    predictions = hourly_df.select("mmsi", "hour_start", "label", "role", "predicted")
    test_report = compute_accuracy_by_label(predictions.filter(col("role") == TEST))
    test_report.write.parquet(posixpath.join(output_dir, "test_report"))
    return predictions
