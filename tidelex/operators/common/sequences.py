"""Skew-tolerant lag, lead, row numbering and run numbering over each key's time series."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from tidelex.functions.times import HOUR, SECOND, floor_time
from tidelex.support.frames import keep

RunStartPredicate = Callable[[Column, Column], Column]

# Larger slices are split into one-second slices, which hold at most a million distinct timestamps.
SKEW_THRESHOLD_ROWS = 100_000
# Skewed slices are detected from a sample that contains roughly this many rows of each, or more.
SAMPLED_ROWS = 20
# Cap on the broadcast list of skewed slices. Any beyond the cap are slower but still exact.
MAX_SKEWED_SLICES = 100_000
# A key with at most this many sampled rows is far from skewed and gets a single sentinel slice.
QUIET_KEY_SAMPLES, WHOLE_KEY = 2, -(2**63)


def _with_slices(
    df: DataFrame, key: str, time: str, width: timedelta, skew_threshold: int
) -> DataFrame:
    """Add ``_slice``, which splits each key's rows into ordered time slices of bounded size."""
    bucketed = df.withColumn("_slice", floor_time(col(time), width))
    stride = max(1, skew_threshold // SAMPLED_ROWS)
    estimated_sizes = (
        keep(bucketed, pmod(xxhash64(key, time), lit(stride)) == 0)
        .groupBy(key, "_slice")
        .agg((count("*") * stride).alias("_size"))
    )
    skewed_slices = (
        estimated_sizes.filter(col("_size") > skew_threshold)
        .orderBy(desc("_size"), key, "_slice")
        .limit(MAX_SKEWED_SLICES)
    )
    hot_keys = (
        estimated_sizes.groupBy(key)
        .agg(F.sum("_size").alias("_key_size"))
        .filter(col("_key_size") > min(skew_threshold, QUIET_KEY_SAMPLES * stride))
        .orderBy(desc("_key_size"), key)
        .limit(MAX_SKEWED_SLICES)
    )
    subslice_start = when(col("_size").isNotNull(), floor_time(col(time), SECOND))
    slice_start = when(
        col("_key_size").isNotNull(), unix_micros(greatest(subslice_start, "_slice"))
    )
    return (
        bucketed.join(broadcast(skewed_slices), [key, "_slice"], "left")
        .join(broadcast(hot_keys), key, "left")
        .select(*df.columns, coalesce(slice_start, lit(WHOLE_KEY)).alias("_slice"))
    )


def with_sequence_columns(
    df: DataFrame,
    key: str,
    time: str,
    starts_run: RunStartPredicate | None = None,
    slice_width: timedelta = HOUR,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add window columns partitioned by ``key`` and ordered by ``time``.

    Keys and timestamps must not be null, and timestamps must be unique within a key. Adds:

    - ``previous`` and ``next``: the lag and lead rows as structs, null at either end;
    - ``row_no``: the 1-based row number;
    - ``run_no``: the 1-based run number, incremented where ``starts_run(previous, row)`` is true.

    The result is equivalent to a window over the whole key, but rows are sorted only within time
    slices. One summary row per slice propagates adjacent rows and counts across slice boundaries,
    skipping any empty slices, so a hot key is distributed over as many tasks as it has slices.
    A key with few rows is not split, so its rows need no summary and are sorted only once.
    """
    row = struct(*(name for name in df.columns if name != key))

    def run_start_flag(previous: Column, current: Column) -> Column:
        if starts_run is None:
            return lit(0)
        return when(previous.isNotNull() & starts_run(previous, current), 1).otherwise(
            0
        )

    slice_window = Window.partitionBy(key, "_slice").orderBy(time)
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sliced = (
        _with_slices(df, key, time, slice_width, crowded_rows)
        .withColumns(
            {
                "previous": lag(row).over(slice_window),
                "next": lead(row).over(slice_window),
                "row_no": row_number().over(slice_window),
            }
        )
        .withColumn(
            "run_no",
            F.sum(run_start_flag(col("previous"), row)).over(cumulative_window),
        )
    )

    key_window = Window.partitionBy(key).orderBy("_slice")
    runs_started = col("_breaks") + run_start_flag(col("_previous"), col("_first"))
    slice_summaries = (
        sliced.filter(col("_slice") != WHOLE_KEY)
        .filter(isnull("previous") | isnull("next"))
        .groupBy(key, "_slice")
        .agg(
            min_by(row, time).alias("_first"),
            max_by(row, time).alias("_last"),
            F.max("row_no").cast("long").alias("_rows"),
            F.max("run_no").alias("_breaks"),
        )
        .withColumn("_previous", lag("_last").over(key_window))
        .select(
            key,
            "_slice",
            "_previous",
            lead("_first").over(key_window).alias("_next"),
            (F.sum("_rows").over(key_window) - col("_rows")).alias("_rows_before"),
            (F.sum(runs_started).over(key_window) - col("_breaks") + 1).alias(
                "_first_run"
            ),
        )
    )
    # The rows are already partitioned and sorted for a merge join, so only summaries are shuffled.
    return sliced.join(slice_summaries.hint("merge"), [key, "_slice"], "left").select(
        *df.columns,
        coalesce("previous", "_previous").alias("previous"),
        coalesce("next", "_next").alias("next"),
        (col("row_no") + zeroifnull("_rows_before")).alias("row_no"),
        (col("run_no") + coalesce("_first_run", lit(1))).alias("run_no"),
    )
