"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output, and the input
table directory. All stages but the last preserve their input columns, regardless of column names.
Every stage processes texts of any length without truncation and maps empty input to empty output.

When run from the command line, each stage's result is saved under ``--output``. Rerunning the
command after a failure resumes from the first incomplete stage.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from waymarts.llm.packing import pack_documents
from waymarts.llm.quality import QualityRules
from waymarts.llm.queries import END_ID, MIXTURE, PACKING_TOKENIZER
from waymarts.llm.secret_scan import SecretScanner
from waymarts.llm.simhash import SimHash
from waymarts.llm.stages import resume_stages
from waymarts.llm.tokens import get_tokenizer_path
from waymarts.plans.tables import Tables
from waymarts.session import session_builder
from waymarts.sources.scratch import RollingCheckpoint, materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the base quality rules and outlier bounds per language and source.

    Null and empty texts are dropped. A null language or source forms its own group, and bounds are
    inclusive. Duplicate rows and rows with null ids are evaluated like any other row.
    """
    return QualityRules().filter(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null and empty texts form one group, as do duplicate rows. Null ids sort last, and ties on id
    are broken by row hash.
    """
    return SimHash(shingle_words=3, max_distance=2).deduplicate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a redaction marker and update ``n_chars``, keeping all rows.

    Overlapping matches share one marker. Nulls, empty texts and duplicate rows pass through.
    """
    return SecretScanner().redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source meets its target share of words.

    Null and empty texts are dropped. A null source sorts last, and apportionment ties go to the
    earlier source. Duplicate rows and rows with null ids count as separate documents. Upsampled
    copies keep the original document id.
    """
    return MIXTURE.apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including duplicates, into 2,048-token sequences, one row per segment.

    ``occurrence`` distinguishes duplicates and rows with null ids. A null or empty text yields only
    the end token. Score ties are broken by order within the shard, and other columns are dropped.
    """
    segments_df = pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER), END_ID)
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    A stage's checkpoint is released once the next stage completes. The final result is only valid
    for the lifetime of the session, so write it to durable storage to keep it.
    """
    docs = Tables(spark, sf_dir).read("documents")
    checkpoint = RollingCheckpoint(spark)
    for _, stage in STAGES:
        with checkpoint.step():
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run any incomplete stages in a dedicated Spark session."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--tables", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the result of each stage"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("waymarts").setLevel(logging.INFO)
    with session_builder("corpus pipeline").getOrCreate() as spark:
        resume_stages(spark, STAGES, args.tables, args.output)


if __name__ == "__main__":
    main()
