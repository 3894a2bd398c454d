"""Exactly-once sinks for streaming queries."""

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tidelex.sources.store import Changes, Store, Table
from tidelex.support.scratch import dropping_steps

ApplyBatch = Callable[[DataFrame, Store, Changes], None]
POLL_SECONDS = 1


def start_batch_commits(
    df: DataFrame, root: str, apply_batch: ApplyBatch, interval: str | None
) -> StreamingQuery:
    """Write each micro-batch of new or updated rows to the store at ``root`` in a single commit.

    Each commit records its batch ID, which makes writes idempotent. If the job stops after the
    commit but before Spark's checkpoint, the replayed batch is detected and not committed again.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, root)
        last_batch_id = store.progress.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint under {root} is older than the tables there"
            )
        if batch_id == last_batch_id:
            # A replayed batch must still be executed to rebuild the streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        with dropping_steps(keep_last=False), store.commit(
            batch_id=batch_id
        ) as changes:
            apply_batch(batch_df, store, changes)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        df.writeStream.option(
            "checkpointLocation", posixpath.join(root, "checkpoints", "store")
        )
        .trigger(**trigger)
        .outputMode("update")
        .foreachBatch(commit_batch)
        .start()
    )


def start_upserts(
    df: DataFrame, root: str, table: Table, interval: str | None
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregate into a table in the store at ``root``."""

    def upsert_batch(batch_df: DataFrame, _: Store, changes: Changes) -> None:
        changes.upsert(table, batch_df)

    return start_batch_commits(df, root, upsert_batch, interval)


def add_stored_totals(
    batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add stored totals to a batch's totals by ``keys``, returning only the keys in the batch."""
    sums = [F.sum(name).alias(name) for name in batch_df.columns if name not in keys]
    return (
        batch_df.withColumn("_arrived", lit(True))
        .unionByName(stored_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*sums, F.max("_arrived").alias("_arrived"))
        .filter("_arrived")
        .drop("_arrived")
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
