"""Land the raw log as a flat table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waymarts.concurrency import run_concurrently
from waymarts.operators.events import flatten, is_known_type
from waymarts.sources.sinks import publish_table, replace_table


def publish_flat_events(
    log: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write the flattened events partitioned by date and return the written table.

    Rows with an unknown event type are written unchanged to ``quarantine_path`` to avoid data loss.
    """
    flat_events = flatten(log)
    published, _ = run_concurrently(
        log.sparkSession,
        lambda: publish_table(flat_events, output_path, partition_by="date"),
        lambda: replace_table(log.filter(~is_known_type()), quarantine_path),
    )
    return published
