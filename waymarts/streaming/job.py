"""Run a streaming job continuously, on a schedule, or as a backfill from a stored log."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, floor, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waymarts.operators.events import LOG_FIELDS
from waymarts.sources.events import STREAM_SCHEMA, stream_log
from waymarts.sources.files import FilePath
from waymarts.sources.schema import require_columns
from waymarts.sources.scratch import new_temporary_path


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer, its root folder, and a function that reads its output table."""

    writer: DataStreamWriter
    root: str
    read: Callable[[], DataFrame]

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self.writer.option("checkpointLocation", f"{self.root}/_checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available files, and stop."""
        self.start(availableNow=True).awaitTermination()


def replay(
    log: DataFrame, build_job: Callable[[DataFrame], StreamJob], num_batches: int = 3
) -> DataFrame:
    """Backfill a job's table from a stored log, and return the table.

    The log is replayed in date order as ``num_batches`` batches of any number of files. The job
    stops after each batch and resumes from its checkpoint for the next.
    """
    require_columns(log, LOG_FIELDS, "the event log")
    spark = log.sparkSession
    log = log.to(STREAM_SCHEMA)
    staging_dir, input_dir = (
        FilePath(spark, new_temporary_path(spark)) for _ in range(2)
    )
    start, end = log.agg(F.min("date"), F.max("date")).first()
    if start is None:
        log.write.parquet(f"{staging_dir}/delivery=0")
    else:
        batch_col = floor(
            datediff("date", lit(start)) * num_batches / ((end - start).days + 1)
        )
        log.withColumn("delivery", batch_col).write.parquet(
            str(staging_dir), partitionBy="delivery"
        )

    job = None
    for batch_index in range(num_batches):
        batch_dir = staging_dir / f"delivery={batch_index}"
        if batch_dir.exists():
            batch_dir.move_to(input_dir / str(batch_index))
            job = job or build_job(stream_log(spark, f"{input_dir}/*"))
            job.catch_up()
    return job.read()
