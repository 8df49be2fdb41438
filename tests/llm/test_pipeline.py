"""End-to-end tests of each pipeline stage, using cases injected among clean documents. The credential is fake."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cohortvalue.llm import bpe
from tests.llm.samples import generate_text

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 300) for doc_id in range(40)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 100).upper().replace(" ", "!!! ")
    for doc_id in range(40, 60)
}
INJECTED_DOCS = {
    100: CLEAN_DOCS[1],
    101: CLEAN_DOCS[2].replace(" ", "\n").capitalize() + " end",
    102: f"{generate_text(102, 200)} {BENCHMARK_ITEM}",
    103: f"{generate_text(103, 200)} password = 'notarealpassword'",
    104: None,
    105: "",
}


def write_corpus(folder, docs):
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "n_chars": pa.int64(),
            "score": pa.string(),
        }
    )
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or 0}
        for doc_id, text in docs
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in CLEAN_DOCS)}
        for doc_id in (*CLEAN_DOCS, *LOW_QUALITY_DOCS)
    ]
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), folder / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        [*(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(), (3, CLEAN_DOCS[3])],
    )


def test_each_stage_affects_only_its_target_documents(spark, corpus_dir, tmp_path):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = []
    schema = docs.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        stage(spark, docs, corpus_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(docs.orderBy("doc_id").collect())
    quality_filtered, deduplicated, decontaminated, redacted, tokenized = results

    assert [row.doc_id for row in quality_filtered] == sorted(
        [*CLEAN_DOCS, 3, *INJECTED_DOCS]
    )
    assert [row.doc_id for row in deduplicated] == [*CLEAN_DOCS, 102, 103, 104]
    assert [row.doc_id for row in decontaminated] == [*CLEAN_DOCS, 103, 104]
    (changed_row,) = set(redacted) - set(decontaminated)
    assert (
        changed_row.text == f"{generate_text(103, 200)} password = '[REDACTED]'"
        and changed_row.n_chars == len(changed_row.text)
    )

    vocabulary = bpe.load_vocabulary().tokens.to_pylist()
    for doc, encoded in zip(redacted, tokenized, strict=True):
        text = (doc.text or "").encode()
        assert b"".join(
            vocabulary[token_id] for token_id in encoded.ids
        ) == text and encoded.n_tokens == len(encoded.ids)
        assert encoded.decoded_sha256 == hashlib.sha256(text).hexdigest()


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "ids",
        "n_tokens",
        "decoded_sha256",
    ]
