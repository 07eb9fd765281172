"""Run a pipeline of stages so that an interrupted job resumes after its last completed stage.

Each stage attempt writes Parquet to a new directory under ``<output>/<stage>/``. A manifest,
``<output>/<stage>.json``, then records that directory, its input path and its row count.
No table is renamed or overwritten, so this is also safe on object stores. The directory of a
failed attempt has no manifest and is never read.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waymarts.errors import InputError
from waymarts.plans.tables import Tables
from waymarts.sources.files import FilePath, require_disjoint_paths
from waymarts.sources.scratch import short_lived

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def resume_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    tables_dir: str,
    output: str,
) -> DataFrame:
    """Run ``documents`` from ``tables_dir`` through the stages not yet completed in ``output``.

    Returns the last stage's table. Rejects an output built from a different input or stage order.
    Only paths are compared, so changed documents require a new output directory. Concurrent jobs
    must not share an output directory.
    """
    source = str(FilePath(spark, Tables(spark, tables_dir).path("documents")))
    require_disjoint_paths(spark, output, [source])
    root = FilePath(spark, output)
    df = spark.read.parquet(source)
    for name, stage in stages:
        manifest_path = root / f"{name}.json"
        if not manifest_path.exists():
            attempt_dir = f"{name}/{uuid.uuid4().hex}"
            with short_lived(spark):
                count = _write_and_count(
                    stage(spark, df, tables_dir), root / attempt_dir
                )
            manifest_path.create(
                json.dumps({"input": source, "folder": attempt_dir, "rows": count})
            )
        manifest = json.loads(manifest_path.read_text())
        if manifest["input"] != source:
            raise InputError(
                f"{name} in {output} was made from {manifest['input']}, not {source}"
            )
        source = manifest["folder"]
        df = spark.read.parquet(str(root / source))
        logger.info("%s has %d rows in %s", name, manifest["rows"], root / source)
    return df


def _write_and_count(rows: DataFrame, path: FilePath) -> int:
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.parquet(str(path))
    return observation.get["rows"]
