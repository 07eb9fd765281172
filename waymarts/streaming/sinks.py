"""Streaming sinks for the tables in a store. Each micro-batch is applied exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from waymarts.sources.scratch import materialize_with_metrics, short_lived
from waymarts.sources.store import Store, Table, StoreUpdate
from waymarts.streaming.job import StreamJob


def build_upsert_job(
    agg_df: DataFrame, root: str, table: Table, key: Sequence[str]
) -> StreamJob:
    """Build a job that upserts a streaming aggregate, rewriting only the affected partitions."""
    store = Store(agg_df.sparkSession, root)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived(store.spark):
            # Compute the batch even if it was already applied, so Spark saves its aggregation state.
            rows, metrics = materialize_with_metrics(
                batch_df.select(*table.schema.names), n=count("*")
            )
            if metrics["n"]:
                store.apply(
                    f"batch-{batch_id}", lambda update: update.upsert(table, rows, key)
                )

    writer = agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(writer, root, lambda: store.read(table))


def build_incremental_job(
    log: DataFrame,
    root: str,
    table: Table,
    update_fn: Callable[[StoreUpdate, DataFrame], None],
) -> StreamJob:
    """Build a job that applies each micro-batch of log rows as one incremental update.

    Use this for tables where a late duplicate of a message can retract a row, which a streaming
    aggregate cannot do.
    """
    store = Store(log.sparkSession, root)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.apply(f"batch-{batch_id}", lambda update: update_fn(update, batch_df))

    return StreamJob(
        log.writeStream.foreachBatch(apply_batch), root, lambda: store.read(table)
    )
