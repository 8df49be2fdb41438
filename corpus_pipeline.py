"""Pipeline from raw documents to training tokens: filter by quality, deduplicate, decontaminate, redact and tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables.
All stages but the last preserve the ``documents`` schema. Null text is treated as empty, and an empty input produces
an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortvalue.llm import bpe, simhash
from cohortvalue.llm.corpus import DOC_ID, TEXT
from cohortvalue.llm.decontamination import Benchmark
from cohortvalue.llm.inputs import quality_classifier, table
from cohortvalue.llm.secret_scan import REDACTION_MARKER, BlobLedger
from cohortvalue.sources.workspace import create_scratch_dir

LENGTH_COL = "n_chars"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which is trained on the labelled documents in ``sf_dir``."""
    return quality_classifier(spark, sf_dir).keep(docs, predicted=1)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the document with the smallest id in each group of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak an item from the benchmark table in ``sf_dir``."""
    return Benchmark(table(spark, sf_dir, "benchmark")).decontaminate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a marker and recompute ``n_chars`` for texts that contain one. No rows are dropped."""
    redacted = BlobLedger(spark, create_scratch_dir(spark, "ledger")).redact(docs)
    if LENGTH_COL not in docs.columns:
        return redacted
    new_length = F.length(TEXT).cast(docs.schema[LENGTH_COL].dataType)
    return redacted.withColumn(
        LENGTH_COL,
        F.when(F.col(TEXT).contains(REDACTION_MARKER), new_length).otherwise(
            F.col(LENGTH_COL)
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and SHA-256 of the decoded tokens, which equals that of its text."""
    encoded = bpe.encode(docs, bpe.load_vocabulary(), decoded=True)
    token_count = F.size(bpe.TOKEN_IDS).cast("long")
    digest = F.sha2(bpe.DECODED, 256)
    return encoded.select(
        DOC_ID,
        bpe.TOKEN_IDS,
        token_count.alias("n_tokens"),
        digest.alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output under its stage name and reading it back for the next.

    If ``folder`` is omitted, outputs go to a shared scratch directory that lasts for the lifetime of the application.
    The run fails if ``folder`` already contains output from an earlier run.
    """
    docs = table(spark, sf_dir, "documents")
    folder = folder or create_scratch_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
