"""Test recovery from lost shuffle output and from task failures during writes."""

from __future__ import annotations

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.llm.corpus import (
    Document,
    to_multiset,
    generate_documents,
    generate_text,
    table,
)
from tests.llm.test_token_files import TOKENIZER, reference_token_ids
from waymarts.llm import storage
from waymarts.llm.packing import pack_documents
from waymarts.llm.token_files import read_token_files, write_token_files
from waymarts.llm.warc import restore_pages, write_archive
from waymarts.session import session_builder

CORPUS = [*generate_documents(200), *[Document(7, generate_text(7, 30))] * 600]


def drop_shuffle_output(spark) -> int:
    """Unregister every other map output to simulate executor loss and return the number dropped."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    shuffles = tracker.shuffleStatuses().values().iterator()
    num_dropped = 0
    while shuffles.hasNext():
        shuffle = shuffles.next()
        for map_index, status in list(enumerate(shuffle.mapStatuses()))[::2]:
            if status is not None:
                shuffle.removeMapOutput(map_index, status.location())
                num_dropped += 1
    tracker.incrementEpoch()
    return num_dropped


def test_packing_is_deterministic_after_partial_shuffle_recomputation(spark):
    documents_df = table(spark, CORPUS).repartition(6)
    packed_df = pack_documents(documents_df, TOKENIZER, end_id=1, task_bytes=100_000)
    baseline = to_multiset(packed_df)
    assert drop_shuffle_output(spark) >= 3
    assert to_multiset(packed_df) == baseline


def write_with_failures(folder: str) -> tuple:
    """Write token files and an archive with injected task failures, then read both back.

    Must run in a separate process because the shared session does not retry failed tasks.
    """
    original_create = storage.create

    @contextmanager
    def create_with_failures(uri: str):
        task_context = TaskContext.get()
        with original_create(uri) as file:
            yield file
            if task_context and task_context.attemptNumber() == 0:
                raise InterruptedError("lost before the file is in place")
        if task_context and task_context.attemptNumber() == 1:
            Path(folder, f"failed-{Path(uri).name}").touch()
            raise InterruptedError("lost after the file is in place")

    storage.create = create_with_failures
    spark_conf = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4"}
    builder = session_builder("failures").master("local[4,3]").config(map=spark_conf)
    with builder.getOrCreate() as spark:
        documents_df = table(spark, CORPUS)
        write_token_files(
            documents_df, f"{folder}/ids", TOKENIZER, end_id=1, file_text_bytes=150_000
        )
        pages_df = documents_df.selectExpr(
            "doc_id AS page_id", "source AS url", "text AS html"
        )
        write_archive(pages_df, f"{folder}/archive")
        tokens_df = read_token_files(spark, f"{folder}/ids").select("doc_id", "ids")
        return to_multiset(tokens_df), to_multiset(
            restore_pages(spark, f"{folder}/archive")
        )


@pytest.fixture(scope="module")
def after_failures(tmp_path_factory) -> tuple:
    folder = tmp_path_factory.mktemp("failures")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return folder, *pool.submit(write_with_failures, str(folder)).result()


def test_token_files_are_complete_after_task_retries(after_failures):
    folder, token_rows, _ = after_failures
    assert list(folder.glob("failed-*.tokens")) and token_rows == to_multiset(
        reference_token_ids(CORPUS)
    )


def test_archive_is_complete_after_task_retries(after_failures):
    folder, _, pages = after_failures
    assert list(folder.glob("failed-*.warc.zst"))
    assert pages == to_multiset((d.doc_id, d.source, d.text) for d in CORPUS)
