"""Streams whose results depend on event order and are finalized as the watermark advances.

Spark's keyed state would hold all pending events of a high-volume user in one task, and would emit
no result until the watermark passed it. Here the pending state is a Parquet table. Each micro-batch
runs the skew-safe batch operators over that state and the new rows, and then writes::

    <name>/part=<batch id>/   final results, which no on-time event can change; append-only
    <name>/part=open/         provisional results; overwritten by every batch
    _pending/<0 or 1>/        state rows that later batches still need
    _dormant/                 a store for state rows that are not needed until a user's next event

Batches alternate between the two pending folders, so a retried batch finds its input intact.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from waymarts.concurrency import run_concurrently
from waymarts.errors import InputError
from waymarts.functions.clock import utc_literal
from waymarts.sources.files import FilePath
from waymarts.sources.sinks import (
    empty_dataframe,
    overwrite_table,
    read_table,
    replace_partitions,
)
from waymarts.sources.store import Store
from waymarts.streaming.job import StreamJob
from waymarts.streaming.lateness import (
    MAX_DAYS_LATE,
    compute_watermark,
    filter_on_time_events,
)

_NEWEST_DATE = "_newest_date"
_INITIAL_LOG_DATE = date.min + timedelta(days=MAX_DAYS_LATE)


class WatermarkedStream(ABC):
    """Base class for order-dependent streams. ``name`` is the output table's folder name."""

    name: str

    @abstractmethod
    def rows(self, log: DataFrame) -> DataFrame:
        """Extract input rows, with their log ``date``, from on-time events. Must be stateless."""

    @abstractmethod
    def results(self, rows: DataFrame) -> DataFrame:
        """Compute the results, treating ``rows`` as the complete input."""

    @abstractmethod
    def open_until(self) -> Column:
        """Return the latest event time that can change a row of :meth:`results`."""

    @abstractmethod
    def pending(self, rows: DataFrame, watermark: Column) -> DataFrame:
        """Return state rows that reproduce exactly the results still open at ``watermark``."""

    def resume(
        self,
        new_df: DataFrame,
        pending_df: DataFrame,
        watermark: Column,
        store: Store,
        update_id: str,
    ) -> DataFrame:
        """Combine a batch's new rows with the state left :meth:`pending` at ``watermark``."""
        return new_df.unionByName(pending_df)

    def job(self, log: DataFrame, root: str) -> StreamJob:
        """Build the job that maintains ``<root>/<name>`` from a date-ordered streaming log."""
        spark = log.sparkSession
        rows = self.rows(filter_on_time_events(log))

        def read_results() -> DataFrame:
            schema = self.results(
                empty_dataframe(spark, rows.drop("date").schema)
            ).schema
            return read_table(spark, f"{root}/{self.name}", schema)

        writer = rows.writeStream.foreachBatch(partial(self._step, root=root))
        return StreamJob(writer, root, read_results)

    def _step(self, batch_df: DataFrame, batch_id: int, root: str) -> None:
        spark, rows, prev_max_date = (
            batch_df.sparkSession,
            batch_df.drop("date"),
            _INITIAL_LOG_DATE,
        )
        prev_dir, next_dir = (
            FilePath(spark, f"{root}/_pending/{(batch_id - n) % 2}") for n in (1, 0)
        )
        if batch_id > 0:
            prev_max_date = date.fromisoformat((prev_dir / _NEWEST_DATE).read_text())
            rows = self.resume(
                rows,
                read_table(spark, str(prev_dir), rows.schema),
                utc_literal(compute_watermark(prev_max_date)),
                Store(spark, f"{root}/_dormant"),
                f"batch-{batch_id}",
            )
        min_date, max_date = (
            day or prev_max_date
            for day in batch_df.agg(F.min("date"), F.max("date")).first()
        )
        if min_date < prev_max_date:
            raise InputError(
                f"the log is out of date order: {min_date} arrived after {prev_max_date}"
            )

        watermark = utc_literal(compute_watermark(max_date))
        partition = when(self.open_until() < watermark, str(batch_id)).otherwise("open")
        results = self.results(rows).withColumn("part", partition)
        run_concurrently(
            spark,
            lambda: replace_partitions(
                results, f"{root}/{self.name}", "part", ["open"]
            ),
            lambda: overwrite_table(self.pending(rows, watermark), str(next_dir)),
        )
        (next_dir / _NEWEST_DATE).create(max_date.isoformat())
