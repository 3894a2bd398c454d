"""Build the standard vessel report from a CSV position log, with one directory per question.

1. How many positions did each station track on each day?
2. Which vessel was tracked most?
3. What was the average speed of vessels tracked by both of two stations on the same day?
4. What is the average difference between heading and course at each station?
5. Which three statuses are the most frequent?
"""

import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tidelex.operators.common.ranking import with_row_number
from tidelex.operators.vessels.headings import heading_course_gap_by_station
from tidelex.operators.vessels.speeds import (
    STATION_A,
    STATION_B,
    cross_station_avg_speed,
)
from tidelex.operators.vessels.statuses import top_statuses
from tidelex.operators.vessels.tallies import aggregate_measures
from tidelex.operators.vessels.traffic import (
    most_tracked_vessel,
    positions_per_station_day,
)
from tidelex.sources.positions import parse_reports, read_csv_log
from tidelex.sources.sinks import write_bracket_rows
from tidelex.support.files import Location
from tidelex.support.frames import union_all
from tidelex.support.scratch import materialize
from tidelex.support.session import run_concurrently

LINES_SCHEMA = "question int, line_no bigint, label string, date date, n_positions bigint, average double"
# Maps the columns of the five results to the shared output schema.
LINE_COLUMNS = {
    "station": "label",
    "mmsi": "label",
    "status": "label",
    "avg_sog": "average",
    "avg_abs_gap": "average",
}


def run_vessel_report(
    spark: SparkSession,
    log_path: str,
    output_root: str,
    station_a: int = STATION_A,
    station_b: int = STATION_B,
) -> DataFrame:
    """Write the results as bracketed lines to ``Question1`` to ``Question5`` under ``output_root``.

    The log is a CSV file, a directory or a glob. None of the five output directories may exist. The
    log is parsed once and pre-aggregated at a grain that supports all five questions.

    Returns one row per output line with its typed values. The written lines are not escaped, so
    they cannot always be parsed back.
    """
    queries = {
        1: positions_per_station_day,
        2: most_tracked_vessel,
        3: partial(cross_station_avg_speed, station_a=station_a, station_b=station_b),
        4: heading_course_gap_by_station,
        5: top_statuses,
    }
    output_dirs = {
        question_no: posixpath.join(output_root, f"Question{question_no}")
        for question_no in queries
    }
    for output_dir in output_dirs.values():
        Location(spark, output_dir).require_absent()

    reports = parse_reports(read_csv_log(spark, log_path))
    aggregates = materialize(
        aggregate_measures(
            reports, "station", "station_number", "date", "mmsi", "status"
        )
    )

    def write_result(question_no: int) -> DataFrame:
        lines = with_row_number(queries[question_no](aggregates), "line_no")
        write_bracket_rows(
            lines.orderBy("line_no").drop("line_no"), output_dirs[question_no]
        )
        labelled = lines.withColumnsRenamed(LINE_COLUMNS).withColumn(
            "question", lit(question_no)
        )
        return labelled.to(StructType.fromDDL(LINES_SCHEMA))

    return union_all(run_concurrently(spark, write_result, queries))
