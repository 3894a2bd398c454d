"""Incrementally refresh the stored summary per station and day.

A load consists of all reports delivered on one UTC day. Late-arriving reports update earlier dates.
"""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, sort_array, when, zeroifnull

from tidelex.functions.navigation import heading_course_abs_diff
from tidelex.functions.times import utc_date
from tidelex.operators.vessels.tallies import average_gap
from tidelex.sources.deliveries import (
    commit_deliveries,
    max_delivery_time,
    filter_since_last_delivery,
    get_unapplied_rows,
)
from tidelex.sources.store import Store, Table
from tidelex.support.frames import null_safe_isin, all_not_null, union_all
from tidelex.support.joins import broadcast_if_small, null_safe_join
from tidelex.support.scratch import materialize_with_metrics

STATION_DAY_KEY = ("station", "date")
SUM_COLUMNS = ("n_positions", "n_gaps", "gap_sum")

SUMMARY = Table(
    "station_days",
    "station string, date date, n_positions bigint, n_vessels bigint, n_gaps bigint, "
    "gap_sum double, last_load date",
    keys=STATION_DAY_KEY,
)
# Distinct counts are not additive, so track which vessels have already been counted.
COUNTED_VESSELS = Table(
    "counted_vessels", "station string, mmsi string, date date", partition_by=("date",)
)


def list_applied_loads(store: Store) -> list[date]:
    """Return the loads applied to the summary. The last one may be only partially applied."""
    return [date.fromisoformat(day) for day in store.progress.get("applied_loads", [])]


def list_pending_loads(reports: DataFrame, store: Store) -> list[date]:
    """Return unapplied or possibly incomplete loads. Collects one row per day to the driver."""
    loads = (
        filter_since_last_delivery(reports, store)
        .select(utc_date(col("delivered_at")))
        .distinct()
    )
    return sorted(load for (load,) in loads.collect())


def refresh_summary(
    reports: DataFrame, store: Store, through: date | None = None
) -> list[date]:
    """Apply pending reports up to and including the load ``through`` and return their load dates.

    An incomplete load is partially applied, and the next run picks up the remainder. Only new
    deliveries and the dates they affect are read. Changed rows and progress are committed
    atomically, so an interrupted run is safe to retry.
    """
    if through:
        cutoff = datetime.combine(through, time.max, timezone.utc)
        reports = reports.filter(col("delivered_at") <= cutoff)
    projected = reports.select(
        *STATION_DAY_KEY, "mmsi", heading_course_abs_diff().alias("gap"), "delivered_at"
    )
    incoming, metrics = materialize_with_metrics(
        get_unapplied_rows(projected, store),
        loads=sort_array(collect_set(utc_date(col("delivered_at")))),
        dates=collect_set("date"),
        newest=max_delivery_time(),
    )
    if not metrics["loads"]:
        return []
    affected_keys = broadcast_if_small(incoming.select(*STATION_DAY_KEY).distinct())

    def read_affected_rows(table: Table) -> DataFrame:
        date_filtered = store.read(
            table, where=null_safe_isin("date", [*metrics["dates"], None])
        )
        return null_safe_join(
            date_filtered, affected_keys, STATION_DAY_KEY, "left_semi"
        )

    incoming_vessels = (
        incoming.filter(all_not_null("mmsi"))
        .select(*STATION_DAY_KEY, "mmsi")
        .distinct()
    )
    uncounted_vessels = null_safe_join(
        incoming_vessels,
        read_affected_rows(COUNTED_VESSELS),
        incoming_vessels.columns,
        "left_anti",
    )
    applied_loads = sorted(
        {load.isoformat() for load in list_applied_loads(store) + metrics["loads"]}
    )
    with commit_deliveries(
        store, incoming, metrics["newest"], applied_loads=applied_loads
    ) as changes:
        new_vessels = changes.append(COUNTED_VESSELS, uncounted_vessels).withColumn(
            "n_vessels", lit(1)
        )
        changes.upsert(
            SUMMARY,
            union_all(
                map(
                    SUMMARY.conform,
                    (read_affected_rows(SUMMARY), _compute_sums(incoming), new_vessels),
                )
            )
            .groupBy(*STATION_DAY_KEY)
            .agg(
                *(
                    zeroifnull(F.sum(name)).alias(name)
                    for name in (*SUM_COLUMNS, "n_vessels")
                ),
                F.max("last_load").alias("last_load"),
            ),
        )
    return metrics["loads"]


def _compute_sums(incoming: DataFrame) -> DataFrame:
    return incoming.withColumns(
        {
            "n_positions": col("n_copies"),
            "n_gaps": when(all_not_null("gap"), col("n_copies")),
            "gap_sum": col("gap") * col("n_copies"),
            "last_load": utc_date(col("delivered_at")),
        }
    )


def read_station_day_summary(store: Store) -> DataFrame:
    """Read the summary as ``station, date, n_positions, n_vessels, avg_abs_gap, last_load``."""
    return store.read(SUMMARY).select(
        *STATION_DAY_KEY, "n_positions", "n_vessels", average_gap(), "last_load"
    )
