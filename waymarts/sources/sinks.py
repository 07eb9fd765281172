"""Idempotent Parquet sinks. Each overwrites its output, so reruns do not create duplicates."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.types import StructType

from waymarts.sources.files import FilePath
from waymarts.sources.scratch import materialize, short_lived

logger = logging.getLogger(__name__)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(0).select().to(schema.toNullable()).limit(0)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a possibly empty table with ``schema``, restoring the partition column's position."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def publish_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Replace the entire table at ``path`` and read it back."""
    replace_table(rows, path, partition_by)
    return read_table(rows.sparkSession, path, rows.schema)


def replace_table(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the entire table at ``path``, leaving it unchanged if computing ``rows`` fails.

    Spark clears the target directory before computing the output. If the target already exists,
    the rows are therefore staged in scratch storage and copied over only once staging succeeds.
    """
    if not FilePath(rows.sparkSession, path).exists():
        overwrite_table(rows, path, partition_by)
        return
    with short_lived(rows.sparkSession):
        overwrite_table(materialize(rows), path, partition_by)


def overwrite_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Overwrite a table without staging and log the row count. A failure may lose existing data."""
    observation = Observation()
    partition_columns = [partition_by] if partition_by else []
    # Rebalancing writes a small partition as one file and splits a large one across many tasks.
    rebalanced = rows.hint("rebalance", partition_by) if partition_by else rows
    (
        rebalanced.observe(observation, count("*").alias("rows"))
        .write.option("partitionOverwriteMode", "static")
        .parquet(path, mode="overwrite", partitionBy=partition_columns)
    )
    logger.info("wrote %d rows to %s", observation.get["rows"], path)


def replace_partitions(
    rows: DataFrame, path: str, column: str, values: Iterable[str]
) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite.

    Any partition listed in ``values`` that has no incoming rows is also truncated.
    """
    observation = Observation()
    (
        rows.hint("rebalance", column)
        .observe(observation, collect_set(col(column).cast("string")).alias("values"))
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite", partitionBy=column)
    )
    for value in set(values) - set(observation.get["values"]):
        rows.drop(column).limit(0).write.parquet(
            f"{path}/{column}={value}", mode="overwrite"
        )
