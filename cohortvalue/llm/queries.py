"""Queries that run each corpus operator, with its production settings, over a full table in a data directory.

The directory holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortvalue.llm import bpe, simhash, warc
from cohortvalue.llm.classifiers import PREDICTED, SCORE, TextClassifier
from cohortvalue.llm.corpus import DOC_ID, TEXT, in_fold
from cohortvalue.llm.decontamination import ITEM_ID, LEAKS, Benchmark
from cohortvalue.llm.inputs import (
    QUALITY_FOLD,
    TOXICITY_FOLD,
    quality_classifier,
    table,
    fit_toxicity_classifier,
)
from cohortvalue.llm.neighbours import VECTOR_ID, ForestIndex
from cohortvalue.llm.secret_scan import BASE_RULES, SPANS, BlobLedger
from cohortvalue.llm.sharding import SHARD, SLOT, ShardTable
from cohortvalue.llm.suffix_tree import SuffixTreeModel
from cohortvalue.sources.workspace import create_scratch_dir

SHARDS = 64
# Every hundredth vector is a query.
QUERY_SAMPLE_INTERVAL = 100
HELD_OUT = "held_out"


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive and read back each record's metadata. ``folder`` defaults to a scratch path."""
    folder = folder or create_scratch_dir(spark, "warc")
    warc.write_archive(table(spark, data_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select(
        "page_id",
        F.coalesce(F.length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVE_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS html, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
)
SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
    CASE WHEN strlen(html) >= 1000 AND page_id < last_id THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN strlen(html) >= 1000 AND page_id < last_id THEN last_id END AS refers_to
FROM payloads
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its packed token ids and decoded bytes."""
    encoded = bpe.encode(
        table(spark, data_dir, "documents"),
        bpe.load_vocabulary(),
        packed=True,
        decoded=True,
    )
    return encoded.select(
        DOC_ID,
        (F.length(bpe.TOKEN_IDS) / bpe.ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2(bpe.TOKEN_IDS, 256).alias("ids_sha256"),
        F.sha2(bpe.DECODED, 256).alias("decoded_sha256"),
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under suffix tree and unigram models trained on a 90% split."""
    docs = table(spark, data_dir, "documents")
    is_held_out = in_fold(0, 10)
    model = SuffixTreeModel.fit(docs.filter(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        DOC_ID,
        is_held_out.alias(HELD_OUT),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def secret_spans(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Return each document's secret count per base rule, a digest of the base rules' spans, and the spans of all rules.

    A span covers the whole match. ``base_values_sha256`` is the same digest with each assignment narrowed to its value.
    Later runs with the same ``ledger_path`` scan only new texts. If it is omitted, the scan uses an empty ledger.
    """
    scanned = BlobLedger(
        spark, ledger_path or create_scratch_dir(spark, "ledger")
    ).scan(table(spark, data_dir, "documents"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter(SPANS, lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def to_value_span(span: Column) -> Column:
        return F.struct(
            span.value_start.alias("start"),
            F.array_position(F.lit(base_kinds), span.kind),
            span.kind,
            span.end,
        )

    return scanned.select(
        DOC_ID,
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col(SPANS)).alias(SPANS),
        F.sha2(
            format_spans(
                F.sort_array(F.transform(filter_spans(*base_kinds), to_value_span))
            ),
            256,
        ).alias("base_values_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items, and maximum score and overlaps (0 if none)."""
    leaks = Benchmark(table(spark, data_dir, "benchmark")).find_leaks(
        table(spark, data_dir, "documents")
    )
    metrics = ("bm25", "question_overlap", "answer_overlap")
    return leaks.select(
        DOC_ID,
        (F.size(LEAKS) > 0).alias("contaminated"),
        F.array_join(F.col(LEAKS)[ITEM_ID].cast("array<string>"), ",").alias("items"),
        *(
            F.zeroifnull(F.array_max(F.col(LEAKS)[name])).alias(name)
            for name in metrics
        ),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its connected component of near duplicates."""
    components = simhash.find_near_duplicates(table(spark, data_dir, "documents"))
    return components.withColumn(
        simhash.FINGERPRINT, F.lower(F.lpad(F.hex(simhash.FINGERPRINT), 16, "0"))
    )


def shard_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents to 64 shards and return each one's slot and shard. ``folder`` defaults to a scratch path."""
    folder = folder or f"{create_scratch_dir(spark, 'shards')}/documents"
    sharded = ShardTable.fill(range(SHARDS)).write(
        table(spark, data_dir, "documents"), folder
    )
    return sharded.select(
        DOC_ID,
        SLOT,
        SHARD,
        F.zeroifnull(F.octet_length(TEXT)).cast("long").alias("text_bytes"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, from a classifier trained with 25% of the labels held out."""
    return _score_documents(
        spark, data_dir, fit_toxicity_classifier(spark, data_dir), TOXICITY_FOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, from a classifier trained with 20% of the labels held out."""
    return _score_documents(
        spark, data_dir, quality_classifier(spark, data_dir), QUALITY_FOLD
    )


def _score_documents(
    spark: SparkSession,
    data_dir: str,
    classifier: TextClassifier,
    fold: tuple[int, int],
) -> DataFrame:
    scored = classifier.score(table(spark, data_dir, "documents"))
    return scored.select(DOC_ID, in_fold(*fold).alias(HELD_OUT), SCORE, PREDICTED)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours of every hundredth vector, excluding itself, with exact distances."""
    embeddings = table(spark, data_dir, "embeddings")
    return ForestIndex.build(embeddings).search(
        embeddings.filter(F.col(VECTOR_ID) % QUERY_SAMPLE_INTERVAL == 0)
    )


EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.v, c.v) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)::INT AS rank, vec_id, score
FROM distances QUALIFY rank <= 10
"""
