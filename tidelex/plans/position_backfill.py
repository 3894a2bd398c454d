"""Merge the position log and station backfill files into a deduplicated position table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from tidelex.functions.times import utc_date
from tidelex.sources.deliveries import max_delivery_time, filter_since_last_delivery
from tidelex.sources.store import Store, Table
from tidelex.support.frames import null_safe_isin, keep, all_not_null
from tidelex.support.scratch import materialize
from tidelex.support.sieves import split_match_candidates, split_duplicate_candidates

MERGE_KEY = ("station", "mmsi", "report_time")
VALUE_COLUMNS = (
    "latitude",
    "longitude",
    "speedoverground",
    "courseoverground",
    "heading",
    "status",
)
LINEAGE_COLUMNS = ("file_name", "line_no")
# For each key, keep the report that sorts highest on these columns. Log reports have null lineage.
PRECEDENCE_COLUMNS = (*LINEAGE_COLUMNS, "delivered_at", *VALUE_COLUMNS)
KEPT = "kept"
INSERTED = "inserted"
REPLACED = "replaced"

MERGED_POSITIONS = Table(
    "merged_positions",
    "station string, mmsi string, report_time timestamp, latitude double, longitude double, "
    "speedoverground double, courseoverground double, heading double, status string, "
    "file_name string, line_no bigint, delivered_at timestamp, in_log boolean, utc_date date",
    keys=(*MERGE_KEY, "utc_date"),
    partition_by=("utc_date",),
    mostly_unchanged=True,
)


def merge_log(reports: DataFrame, store: Store) -> int:
    """Upsert new log deliveries into :data:`MERGED_POSITIONS` and return the changed row count.

    The latest delivery per key is kept, but it never overwrites a backfill report. Log and backfill
    merges can therefore be interleaved, and both are idempotent.
    """
    return _upsert(
        filter_since_last_delivery(reports, store).drop(*LINEAGE_COLUMNS),
        store,
        from_log=True,
    )


def merge_backfill(backfill: DataFrame, store: Store) -> int:
    """Upsert reports that have a ``file_name`` and ``line_no`` and return the changed row count.

    A backfill report overwrites one from the log or from an earlier file or line, so the merge is
    idempotent and files can be applied in any order.
    """
    return _upsert(backfill.drop("delivered_at"), store, from_log=False)


def read_merged_positions(store: Store) -> DataFrame:
    """Read merged positions; ``action`` shows whether a key is in the log, the backfill or both."""
    action = (
        when(~all_not_null("file_name"), KEPT)
        .when(col("in_log"), REPLACED)
        .otherwise(INSERTED)
    )
    return store.read(MERGED_POSITIONS).select(
        *MERGE_KEY, *VALUE_COLUMNS, action.alias("action")
    )


def _upsert(reports: DataFrame, store: Store, from_log: bool) -> int:
    """Upsert reports, reading only the affected date partitions and writing only changed rows."""
    incoming = _deduplicate_reports(reports)
    dates, watermark = incoming.agg(
        collect_set("utc_date"), max_delivery_time()
    ).first()
    existing = store.read(MERGED_POSITIONS, where=null_safe_isin("utc_date", dates))
    is_first_load = not store.holds(MERGED_POSITIONS)
    if not is_first_load:
        _, existing = split_match_candidates(existing, incoming, xxhash64(*MERGE_KEY))
    existing = existing.select(
        *MERGE_KEY, _version(struct(*PRECEDENCE_COLUMNS), col("in_log")).alias("stored")
    )
    preferred_report = greatest(struct(*PRECEDENCE_COLUMNS), "stored.report")
    changed = (
        incoming.join(existing, list(MERGE_KEY), "left")
        .withColumn(
            "merged",
            _version(preferred_report, greatest(lit(from_log), "stored.in_log")),
        )
        .filter(~col("merged").eqNullSafe(col("stored")))
        .select(*MERGE_KEY, "utc_date", "merged.report.*", "merged.in_log")
    )
    if not is_first_load:
        changed = materialize(changed)
    n_changed = (incoming if is_first_load else changed).count()
    if n_changed:
        progress = {"delivered_through": watermark} if from_log else {}
        with store.commit(**progress) as changes:
            write = changes.replace if is_first_load else changes.upsert
            write(MERGED_POSITIONS, changed)
    return n_changed


def _version(report: Column, in_log: Column) -> Column:
    return struct(report.alias("report"), in_log.alias("in_log"))


def _deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Return the highest-precedence report per fully non-null key, conformed to the table schema.

    Reports are parsed once, and only duplicate candidates are shuffled.
    """
    order_columns = [name for name in PRECEDENCE_COLUMNS if name in reports.columns]
    valid_reports = materialize(
        keep(reports.select(*MERGE_KEY, *order_columns), all_not_null(*MERGE_KEY))
    )
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        valid_reports, xxhash64(*MERGE_KEY)
    )
    top_per_key = duplicate_candidates.groupBy(*MERGE_KEY).agg(
        F.max(struct(*order_columns)).alias("winner")
    )
    deduplicated = unique_rows.unionByName(
        materialize(top_per_key.select(*MERGE_KEY, "winner.*"))
    )
    return MERGED_POSITIONS.conform(
        deduplicated.withColumn("utc_date", utc_date(col("report_time")))
    )
