"""Predefined queries that run each operator on a folder's ``documents`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, crc32, format_string, lit

from waymarts.llm import secret_scan, sharding, spans, token_files, warc
from waymarts.llm.mixing import Mixture
from waymarts.llm.packing import pack_documents
from waymarts.llm.quality import QualityRules
from waymarts.llm.simhash import SimHash
from waymarts.llm.tokens import get_tokenizer_path
from waymarts.plans.tables import Tables
from waymarts.sources.scratch import new_temporary_path

# Source weights cycle through 5, 2, 1. The mixture targets the corpus size, capped at three epochs.
MIXTURE = Mixture(weights=(5, 2, 1))
SHARDS = 8
PACKING_TOKENIZER = "byte_bpe_50k.json"
STORAGE_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    components = SimHash().components(Tables(spark, folder).read("documents"))
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return components.select("doc_id", fingerprint, "component_id")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the locations of the credentials detected in each document."""
    findings = secret_scan.SecretScanner().find(Tables(spark, folder).read("documents"))
    return spans.summarise_findings(findings, secret_scan.FORMAT_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a slot in one of eight shards of similar documents.

    ``law`` is the balancing criterion: shards are roughly equal in bytes. ``grown_shard`` is null
    because adding a shard would move the split points, so the new assignment is not known upfront.
    """
    assigned = sharding.assign_shards(
        Tables(spark, folder).read("documents"), shards=SHARDS
    )
    criterion = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", criterion, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail flags and outlier signals."""
    results = QualityRules().judge(Tables(spark, folder).read("documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    outliers = array_join("outliers", ",").alias("outliers")
    return results.select("doc_id", *metric_cols, "base_failed", "kept", outliers)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the default mixture samples from each document."""
    plan = MIXTURE.plan(Tables(spark, folder).read("documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    documents = Tables(spark, folder).read("documents")
    chunks = pack_documents(documents, get_tokenizer_path(PACKING_TOKENIZER), END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "score",
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids, read them back and summarise each one."""
    documents = Tables(spark, folder).read("documents")
    path = new_temporary_path(spark)
    token_files.write_token_files(
        documents, path, get_tokenizer_path(STORAGE_TOKENIZER), END_ID
    )
    tokens = token_files.read_token_files(spark, path)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC bundles, read them back and return each record's metadata."""
    path = new_temporary_path(spark)
    warc.write_archive(Tables(spark, folder).read("pages"), path)
    records = warc.read_archive(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
