"""Incremental processing of an append-only log using a high watermark.

A store tracks the latest applied ``delivered_at`` as its high watermark, so a run skips files from
earlier deliveries and accepts either the full log or only new data. It also records the rows of the
latest delivery, which may have been incomplete. The log must be appended to in delivery order.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tidelex.sources.store import Changes, Store, Table


def max_delivery_time() -> Column:
    """Return an aggregate for the maximum ``delivered_at`` in microseconds, the watermark unit."""
    return unix_micros(F.max("delivered_at"))


def get_high_watermark(store: Store) -> int | None:
    """Return the latest ``delivered_at`` applied to the store, in epoch microseconds."""
    return store.progress.get("delivered_through")


def filter_since_last_delivery(log: DataFrame, store: Store) -> DataFrame:
    """Return rows delivered at or after the store's high watermark, or all rows if it has none."""
    watermark = get_high_watermark(store)
    return (
        log
        if watermark is None
        else log.filter(col("delivered_at") >= _timestamp_from_micros(watermark))
    )


def get_unapplied_rows(log: DataFrame, store: Store) -> DataFrame:
    """Return distinct rows not yet recorded by :func:`commit_deliveries`, with ``n_copies``."""
    return compute_net_rows(build_signed_rows(log, store))


def build_signed_rows(log: DataFrame, store: Store) -> DataFrame:
    """Union rows since the watermark (``n_copies`` of 1) with applied rows (negated counts)."""
    recent = filter_since_last_delivery(log, store).withColumn(
        "n_copies", lit(1).cast("long")
    )
    applied = store.read(_last_delivery_table(recent)).withColumn(
        "n_copies", -col("n_copies")
    )
    return recent.unionByName(applied)


def compute_net_rows(signed_rows: DataFrame) -> DataFrame:
    """Sum ``n_copies`` per distinct row from :func:`build_signed_rows`, keeping positive totals."""
    return (
        signed_rows.groupBy(signed_rows.drop("n_copies").columns)
        .agg(F.sum("n_copies").alias("n_copies"))
        .filter(col("n_copies") > 0)
    )


@contextmanager
def commit_deliveries(
    store: Store, rows: DataFrame, newest: int, **progress
) -> Iterator[Changes]:
    """Open a commit that marks rows from :func:`get_unapplied_rows` applied through ``newest``."""
    table = _last_delivery_table(rows)
    last_delivery = rows.unionByName(store.read(table)).filter(
        col("delivered_at") == _timestamp_from_micros(newest)
    )
    with store.commit(delivered_through=newest, **progress) as changes:
        changes.replace(table, last_delivery)
        yield changes


def _last_delivery_table(rows: DataFrame) -> Table:
    return Table(
        "last_delivery", ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)
    )


def _timestamp_from_micros(micros: int) -> Column:
    return timestamp_micros(lit(micros))
