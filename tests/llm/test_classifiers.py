"""Tests for subword features and for classifier quality on held-out documents. All toxic terms are made up."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortvalue.llm import inputs, queries
from cohortvalue.llm.classifiers import (
    QUALITY_SETTINGS,
    TOXICITY_SETTINGS,
    TextClassifier,
    sample_training_data,
)
from cohortvalue.llm.subwords import FeatureBags, SubwordModel
from tests.compare import get_physical_plan, reference_roc_auc
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    documents,
    sorted_rows,
    generate_text,
)
from tests.llm.statements import assign_fold

ROWS = [
    (
        doc_id,
        f"{generate_text(doc_id, 30)} {'blorfwaggler' * (doc_id % 3 == 0)} {generate_text(-doc_id, 9)}",
    )
    for doc_id in range(150)
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, rude int").withColumn(
        "text", F.lit("extra")
    )


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id, _ in ROWS[10:]] + [
        (1, 0),
        (2, None),
        (None, 1),
        (6, 7),
        (999, 1),
    ]
    docs = documents(spark, [*ROWS[10:], *EDGE_CASE_DOCS], clashing=True)
    return TextClassifier.fit(
        docs, make_labels_df(spark, labels), "rude", TOXICITY_SETTINGS
    )


def test_features_include_word_and_boundary_padded_char_ngrams():
    def get_buckets(text):
        return FeatureBags(
            pa.array([text]), replace(TOXICITY_SETTINGS, min_chars=3, max_chars=4)
        ).buckets.tolist()

    # Expected features: " né", "néo", "éon", "on ", " néo", "néon", "éon " and the word itself.
    assert len(set(get_buckets("néon"))) == len(
        get_buckets("néon")
    ) == 8 and get_buckets("NÉON!") == get_buckets("néon")
    assert len(set(get_buckets("néon")) & set(get_buckets("néos"))) == 3
    assert sorted(get_buckets("néon néos")) == sorted(
        get_buckets("néon") + get_buckets("néos")
    )


def test_gradient_is_transpose_of_average():
    rng = np.random.default_rng(0)
    bags = FeatureBags(
        pa.array(["a b a", "", generate_text(0, 50)]),
        replace(QUALITY_SETTINGS, padding=0),
    )
    values = rng.random(len(bags.buckets))
    errors = rng.random(3)
    assert bags.average(values) @ errors == pytest.approx(values @ bags.spread(errors))
    assert bags.average(np.ones(len(values))).tolist() == pytest.approx([1, 0, 1])


def test_training_is_deterministic_and_updates_embeddings_and_softmax():
    texts = pa.array([text for _, text in ROWS[:30]])
    labels = np.arange(30) % 3 == 0
    settings = replace(TOXICITY_SETTINGS, min_steps=20, bucket_bits=14)
    first, second = (SubwordModel.train(texts, labels, settings) for _ in range(2))
    untrained = SubwordModel.train(
        texts, labels, replace(settings, min_steps=0, epochs=0)
    )
    assert np.array_equal(first.probabilities(texts), second.probabilities(texts))
    assert first.embeddings.any() and not np.allclose(first.output, untrained.output)
    assert first.projected().probabilities(texts) == pytest.approx(
        first.probabilities(texts)
    )


def test_detects_unseen_misspellings_via_shared_char_ngrams(classifier):
    words = ["blorfwagler", "BLORFWAGGLERRR", "bl0rfwaggler", "harmless"]
    scores = classifier.model.probabilities(
        pa.array([f"{generate_text('new', 30)} {word}" for word in words])
    )
    assert (scores >= 0.3).tolist() == [True, True, True, False]


def test_edge_case_scores_depend_only_on_text_after_save_and_load(
    spark, classifier, tmp_path
):
    classifier.save(spark, f"{tmp_path}/model.npz")
    rows = [*EDGE_CASE_DOCS, *ROWS[20:26]]
    docs = documents(spark, rows, clashing=True)
    scored = TextClassifier.load(spark, f"{tmp_path}/model.npz").score(docs).collect()
    assert len(scored) == len(rows)
    for row in scored:
        (expected_score,) = classifier.model.probabilities(pa.array([row.text or ""]))
        assert 0 <= row.score == pytest.approx(expected_score) and row.predicted == (
            row.score >= 0.3
        )
    filtered_df = classifier.keep(docs, predicted=1)
    assert filtered_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ] and sorted_rows(filtered_df.select("doc_id")) == [(21,), (24,)]
    assert classifier.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("labels, rate", [([], 0.5), ([(1, 0), (1, 1), (6, 1)], 0.75)])
def test_falls_back_to_smoothed_base_rate_when_a_class_is_missing(spark, labels, rate):
    docs = documents(spark, EDGE_CASE_DOCS[:7])
    scores = (
        TextClassifier.fit(
            docs, make_labels_df(spark, labels), "rude", QUALITY_SETTINGS
        )
        .score(docs)
        .select("score")
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx([rate] * 7)


def test_training_sample_respects_limits_and_is_independent_of_partitioning(spark):
    labels, settings = make_labels_df(
        spark, [(doc_id, 0) for doc_id, _ in ROWS]
    ), replace(TOXICITY_SETTINGS, max_rows=20)
    first, second = (
        sample_training_data(
            documents(spark, ROWS, partitions=n), labels, "rude", settings
        )
        for n in (1, 5)
    )
    assert len(first) == 20 and first.to_pylist() == second.to_pylist()
    settings = replace(settings, max_bytes=1000)
    sampled_texts = sample_training_data(
        documents(spark, ROWS), labels, "rude", settings
    )["text"].to_pylist()
    assert 700 < len("".join(sampled_texts).encode()) <= 1000 and set(
        sampled_texts
    ) <= {text for _, text in ROWS}


@pytest.mark.parametrize(
    "query, label, fold, folds",
    [
        (queries.toxicity_scores, "toxic", 2, 4),
        (queries.quality_scores, "quality", 0, 5),
    ],
)
def test_queries_classify_held_out_documents_without_label_leakage(
    spark, medium_dir, monkeypatch, query, label, fold, folds
):
    training_ids = []
    original_fit = TextClassifier.fit

    def spy_fit(docs, labels, *args):
        training_ids.extend(row.doc_id for row in labels.collect())
        return original_fit(docs, labels, *args)

    monkeypatch.setattr(inputs.TextClassifier, "fit", spy_fit)
    result = query(spark, medium_dir)
    scores = result.toArrow().to_pandas()
    assert len(scores) == 1000 and "Exchange" not in get_physical_plan(result)
    assert scores.held_out.tolist() == [
        assign_fold(doc_id, folds) == fold for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    assert training_ids and not set(training_ids) & set(held_out.doc_id)
    assert reference_roc_auc(held_out.score, held_out[label] == 1) > 0.85
    assert (held_out.predicted == held_out[label]).mean() > 0.9
