"""Data quality checks for the position log and maintenance of its derived tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from tidelex.operators.vessels import audit
from tidelex.plans import position_backfill, position_ingest, summary_refresh
from tidelex.sources.dataset import Dataset
from tidelex.sources.positions import LOG_COLUMNS
from tidelex.sources.store import Store
from tidelex.support.scratch import create_scratch_path


def position_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and out-of-range values per station and field."""
    return audit.audit_position_fields(Dataset(spark, data_dir).table("position_log"))


def load_positions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load station CSV files with differing headers into a single typed DataFrame."""
    return (
        Dataset(spark, data_dir)
        .backfill_reports()
        .select("file_name", "line_no", *LOG_COLUMNS)
    )


def position_log_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest valid reports, quarantine the rest, and return counts per day and outcome."""
    store = Store(spark, output or create_scratch_path(spark, "ingest"))
    position_ingest.ingest_positions(
        Dataset(spark, data_dir).table("position_log"), store
    )
    return position_ingest.summarise_ingest(store)


def position_backfill_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the log and station backfill files into the stored position table and return it."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output or create_scratch_path(spark, "positions"))
    position_backfill.merge_log(dataset.reports(), store)
    position_backfill.merge_backfill(dataset.backfill_reports(), store)
    return position_backfill.read_merged_positions(store)


def station_day_summary_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None, n_runs: int = 2
) -> DataFrame:
    """Apply pending loads in up to ``n_runs`` batches and return the daily station summary."""
    reports = Dataset(spark, data_dir).reports()
    store = Store(spark, output or create_scratch_path(spark, "summary"))
    pending = summary_refresh.list_pending_loads(reports, store)
    loads_per_run = math.ceil(len(pending) / n_runs)
    while pending:
        loads = pending[:loads_per_run]
        pending = pending[loads_per_run:]
        summary_refresh.refresh_summary(reports, store, through=loads[-1])
    return summary_refresh.read_station_day_summary(store)
