"""Test that a pipeline resumes after its last completed stage, and only with its original input."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import raise_error

from tests.llm.corpus import to_multiset, generate_documents, table
from waymarts.errors import InputError
from waymarts.llm.stages import resume_stages


def keeping(condition: str):
    return lambda spark, docs, folder: docs.filter(condition)


def failing(spark, docs, folder):
    return docs.withColumn("text", raise_error("stopped midway").cast("string"))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    table(spark, generate_documents(10)).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_resume_skips_completed_stages(spark, tables, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(Exception, match="stopped midway"):
        resume_stages(
            spark,
            [("odd", keeping("doc_id % 2 = 1")), ("low", failing)],
            tables,
            output_dir,
        )
    assert [path.name for path in tmp_path.glob("*.json")] == ["odd.json"]

    result_df = resume_stages(
        spark, [("odd", failing), ("low", keeping("doc_id < 5"))], tables, output_dir
    )
    assert to_multiset(result_df.select("doc_id")) == to_multiset([(1,), (3,)])
    row_counts = {
        path.stem: json.loads(path.read_text())["rows"]
        for path in tmp_path.glob("*.json")
    }
    assert row_counts == {"odd": 5, "low": 2}


def test_rejects_checkpoint_from_different_input(spark, tables, tmp_path):
    stages = [("none", keeping("false")), ("all", keeping("true"))]
    assert resume_stages(spark, stages, tables, str(tmp_path)).isEmpty()
    with pytest.raises(InputError, match="was made from"):
        resume_stages(spark, stages[::-1], tables, str(tmp_path))


def test_rejects_output_path_overlapping_input(spark, tables):
    with pytest.raises(InputError, match="overlaps"):
        resume_stages(spark, [("all", keeping("true"))], tables, tables)
