"""Validate the raw position log and split it into a typed table and a quarantine table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from tidelex.functions.navigation import has_valid_position
from tidelex.functions.times import written_date
from tidelex.sources.deliveries import (
    commit_deliveries,
    compute_net_rows,
    max_delivery_time,
    build_signed_rows,
)
from tidelex.sources.positions import (
    LOG_COLUMNS,
    LOG_SCHEMA,
    empty_as_null,
    parse_reports,
)
from tidelex.sources.store import Store, Table
from tidelex.support.frames import null_safe_isin, all_not_null, repeat_rows
from tidelex.support.scratch import materialize
from tidelex.support.session import run_concurrently
from tidelex.support.sieves import split_duplicate_candidates

STORED, REPEAT = "stored", "repeat"
RAW_COLUMNS = (*LOG_COLUMNS, "delivered_at")
# Casting loses the original formatting, so a hash of all nine raw fields distinguishes reports with
# the same vessel, timestamp and station.
DEDUP_KEY = ["text_hash", "timestamp", "station", "mmsi"]

POSITIONS = Table(
    "positions",
    "timestamp string, report_time timestamp, station string, station_number int, mmsi string, "
    "longitude double, latitude double, speedoverground double, courseoverground double, "
    "heading double, status string, delivered_at timestamp, text_hash bigint, date date",
    partition_by=("date",),
)
QUARANTINE = Table("quarantine", f"{LOG_SCHEMA}, outcome string")


def ingest_positions(log: DataFrame, store: Store) -> int:
    """Append new, valid, deduplicated reports to :data:`POSITIONS` and quarantine the rest.

    A quarantined report keeps its raw text and gets the first matching ``outcome``: ``no_time``,
    ``no_station``, ``bad_mmsi`` (not nine digits), ``no_position``, or ``repeat`` for duplicates
    (one copy from the earliest delivery is kept). Invalid speeds, angles and statuses do not cause
    rejection.

    Only unapplied deliveries are read, in a single pass, and only their date partitions are checked
    for existing duplicates. Both tables are updated in one commit. Returns the number of log rows
    processed. The stored table can be passed to the vessel operators as ``reports``.
    """
    incoming = _flag_first_occurrences(
        materialize(_validate_rows(build_signed_rows(log.select(*RAW_COLUMNS), store)))
    )
    metrics = incoming.agg(
        F.sum("n_copies").alias("n_rows"),
        max_delivery_time().alias("newest"),
        collect_set("date").alias("dates"),
    ).first()
    if not metrics["n_rows"]:
        return 0
    existing = store.read(POSITIONS, where=null_safe_isin("date", metrics["dates"]))
    flagged = incoming.join(
        existing.select(*DEDUP_KEY, lit(True).alias("known")), DEDUP_KEY, "left"
    )
    is_accepted = col("is_first") & ~all_not_null("outcome") & ~all_not_null("known")
    rejected = flagged.select(
        *RAW_COLUMNS,
        coalesce("outcome", lit(REPEAT)).alias("outcome"),
        (col("n_copies") - is_accepted.cast("int")).alias("n_copies"),
    )
    rows_by_table = {
        POSITIONS: parse_reports(flagged.filter(is_accepted)),
        QUARANTINE: repeat_rows(rejected, "n_copies"),
    }
    processed = incoming.select(*RAW_COLUMNS, "n_copies")
    with commit_deliveries(store, processed, metrics["newest"]) as changes:
        run_concurrently(
            store.spark,
            lambda table: changes.append(table, rows_by_table[table]),
            rows_by_table,
        )
    return metrics["n_rows"]


def _flag_first_occurrences(validated: DataFrame) -> DataFrame:
    """Return unapplied rows with their counts; ``is_first`` flags each report's first occurrence.

    Expects materialized input. Only duplicate candidates are shuffled. Duplicates are aggregated
    before the window sort to limit skew: a report with millions of copies sends only one row per
    delivery to its task.
    """
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        validated, col("text_hash")
    )
    dedup_window = Window.partitionBy(DEDUP_KEY).orderBy("delivered_at", *LOG_COLUMNS)
    flagged_candidates = compute_net_rows(duplicate_candidates).withColumn(
        "is_first", row_number().over(dedup_window) == 1
    )
    flagged_unique = unique_rows.filter(col("n_copies") > 0).withColumn(
        "is_first", lit(True)
    )
    return flagged_unique.unionByName(materialize(flagged_candidates))


def _validate_rows(signed_rows: DataFrame) -> DataFrame:
    """Add ``date``, ``text_hash`` and any rejection reason (``outcome``) to signed raw rows."""
    rejection_reason = (
        when(~all_not_null("report_time"), "no_time")
        .when(~all_not_null("station"), "no_station")
        .when(~all_not_null("mmsi") | ~col("mmsi").rlike(r"\A\d{9}\z"), "bad_mmsi")
        .when(~has_valid_position(), "no_position")
    )
    return (
        parse_reports(signed_rows.withColumn("raw", struct(*signed_rows.columns)))
        .select("raw.*", "date", rejection_reason.alias("outcome"))
        .withColumn("text_hash", _text_hash())
    )


def _text_hash() -> Column:
    return xxhash64(*(coalesce(name, lit("")) for name in LOG_COLUMNS))


def summarise_ingest(store: Store) -> DataFrame:
    """Return ``date, outcome, n_rows, n_vessels`` across the position and quarantine tables."""
    stored = store.read(POSITIONS).select("date", lit(STORED).alias("outcome"), "mmsi")
    quarantined = store.read(QUARANTINE).withColumn(
        "date", written_date(col("timestamp"))
    )
    return (
        stored.unionByName(empty_as_null(quarantined).select(stored.columns))
        .groupBy("date", "outcome")
        .agg(count("*").alias("n_rows"), count_distinct("mmsi").alias("n_vessels"))
    )
