"""Read and write the event log: nested Parquet records, usually partitioned by date."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from waymarts.errors import InputError
from waymarts.functions.clock import from_instant
from waymarts.sources.files import FilePath
from waymarts.sources.schema import get_field_type, require_columns
from waymarts.sources.sinks import empty_dataframe, replace_table

PAYLOAD_SCHEMA = StructType(
    [
        StructField("message_from", LongType()),
        StructField("message_to", LongType()),
        StructField("message_id", LongType()),
        StructField("message", StringType()),
        StructField("datetime", TimestampNTZType()),
        StructField("message_ts", TimestampNTZType()),
        StructField("subscription_channel", LongType()),
        StructField("subscription_user", LongType()),
    ]
)
LOG_SCHEMA = StructType(
    [
        StructField("event", PAYLOAD_SCHEMA),
        StructField("event_type", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("date", DateType()),
    ]
)
# Omit message bodies from the streaming schema, because a micro-batch cannot prune that column.
_STREAM_PAYLOAD = StructType(
    [field for field in PAYLOAD_SCHEMA if field.name != "message"]
)
STREAM_SCHEMA = StructType(
    [StructField("event", _STREAM_PAYLOAD), *LOG_SCHEMA.fields[1:]]
)


def read_log(
    spark: SparkSession,
    paths: str | Sequence[str],
    first_day: date | None = None,
    last_day: date | None = None,
    time_field: str = "datetime",
) -> DataFrame:
    """Read and union one or more log paths, optionally filtered to an inclusive date range.

    Each path is a table root or a single ``date=YYYY-MM-DD`` partition. Other dates' partitions are
    pruned before file listing, and a missing partition yields no rows. ``time_field`` names the
    payload field to use as ``event.datetime``, for logs that only populate ``message_ts``.
    """
    locations = [paths] if isinstance(paths, str) else paths
    scans = [
        _scan_date_partitions(spark, path, first_day, last_day) for path in locations
    ]
    conformed_logs = [conform_to_log_schema(scan) for scan in scans if scan is not None]
    log = reduce(
        DataFrame.unionByName, conformed_logs or [empty_dataframe(spark, LOG_SCHEMA)]
    )
    if first_day is not None:
        log = log.filter(col("date") >= first_day)
    if last_day is not None:
        log = log.filter(col("date") <= last_day)
    if time_field != "datetime":
        require_columns(log, [f"event.{time_field}"], "the event log")
        payload = col("event")
        log = log.withColumn(
            "event", payload.withField("datetime", payload[time_field])
        )
    return log


def before(log: DataFrame, day: date) -> DataFrame:
    """Filter the log to dates strictly before ``day``."""
    return log.filter(col("date") < day)


def parse_partition_date(folder: str) -> date:
    """Parse the date from a ``date=YYYY-MM-DD`` partition path."""
    day = _try_parse_partition_date(folder)
    if day is None:
        raise InputError(f"not a date folder: {folder}")
    return day


def write_log(log: DataFrame, root: str) -> None:
    """Write a log with one ``date=YYYY-MM-DD`` partition per day."""
    replace_table(log, root, partition_by="date")


def stream_log(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the log as a streaming file source. ``path`` may contain glob patterns."""
    # With the default maxFileAge, Spark would skip a file moved in a week after it was written.
    reader = spark.readStream.schema(STREAM_SCHEMA).option("maxFileAge", "3650d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def conform_to_log_schema(log: DataFrame) -> DataFrame:
    """Cast the log's existing fields to the types in :data:`LOG_SCHEMA`.

    Types vary by producer: IDs may be strings, and times may be strings or zoned timestamps. Values
    that cannot be cast become null. A log that already has the right types is returned unchanged.
    """
    for field in LOG_SCHEMA.fields[1:]:
        converted = _cast_field(log, field.name, field.dataType)
        if converted is not None:
            log = log.withColumn(field.name, converted)
    for field in PAYLOAD_SCHEMA:
        converted = _cast_field(log, f"event.{field.name}", field.dataType)
        if converted is not None:
            log = log.withColumn("event", col("event").withField(field.name, converted))
    return log


def _cast_field(log: DataFrame, path: str, target_type: DataType) -> Column | None:
    source_type = get_field_type(log.schema, path)
    if source_type is None or source_type == target_type:
        return None
    value = from_instant(path) if isinstance(source_type, TimestampType) else col(path)
    return value.try_cast(target_type)


def _scan_date_partitions(
    spark: SparkSession, location: str, start: date | None, end: date | None
) -> DataFrame | None:
    """Scan a location's date partitions within the range, or return None if none match."""
    root, day = location, _try_parse_partition_date(location)
    if day is not None:
        root, start, end = location.rstrip("/").rpartition("/")[0] or ".", day, day
    if (
        start is not None
        and start == end
        and FilePath(spark, f"{root}/date={start}").exists()
    ):
        return spark.read.option("basePath", root).parquet(f"{root}/date={start}")
    if (start, end) == (None, None) or not FilePath(spark, root).exists():
        return spark.read.parquet(root)
    # Skip hidden entries, such as a writer's temporary files, as Spark does.
    names = [
        name
        for name in FilePath(spark, root).names()
        if not name.startswith(("_", "."))
    ]
    days = [
        parsed for parsed in map(_try_parse_partition_date, names) if parsed is not None
    ]
    if names and not days:
        table = spark.read.parquet(root)
        return table if day is None else table.filter(col("date") == day)
    partition_paths = [
        f"{root}/date={day}" for day in days if (start or day) <= day <= (end or day)
    ]
    return (
        spark.read.option("basePath", root).parquet(*partition_paths)
        if partition_paths
        else None
    )


def _try_parse_partition_date(folder: str) -> date | None:
    match = re.search(r"(?:^|/)date=(\d{4}-\d\d-\d\d)/*$", folder)
    return date.fromisoformat(match[1]) if match else None
