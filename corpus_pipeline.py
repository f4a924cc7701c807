"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
`sf_dir` is the directory containing `documents.parquet` and `labels.parquet`.
The quality filter drops null or empty text, and deduplication keeps one copy of duplicate rows. Other
nulls and extra columns are passed through, and every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.llm.jaccard import drop_near_duplicates
from playtally.llm.mixing import damped_weights, mix_sources
from playtally.llm.packing import pack_documents
from playtally.llm.quality import filter_by_quality
from playtally.llm.queries import (
    PACKING_TOKENIZER,
    piece_layout,
    read_table,
    resolve_tokenizer_path,
)
from playtally.llm.secrets import SecretLedger
from playtally.storage.scratch import ScratchSpace, scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds calibrated on the labels."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return SecretLedger(spark, scratch_folder(spark, "secret-ledger")).redact(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, downweighting the largest, and drop the remainder once sources are exhausted."""
    return mix_sources(docs, damped_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each segment of the mixture into 2,048-token sequences and return each piece with its IDs."""
    return piece_layout(pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER)))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace() as scratch:
        for name, stage in STAGES:
            previous, docs = docs, scratch.materialize(stage(spark, docs, sf_dir), name)
            scratch.release(previous)
        return scratch.keep(docs)
