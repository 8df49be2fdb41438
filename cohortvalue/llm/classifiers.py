"""Toxicity and quality classifiers, trained on a bounded sample of labelled documents and applied to the corpus."""

from __future__ import annotations

import io
import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortvalue.llm.corpus import (
    DOC_ID,
    TEXT,
    bounded_sample,
    draw,
    share,
    sanitize_text,
)
from cohortvalue.llm.subwords import SubwordModel, SubwordSettings
from cohortvalue.sources import files
from cohortvalue.sources.workspace import stage_table

# Toxic terms are a small part of a text and vary in spelling, so use long character n-grams of normalized words.
TOXICITY_SETTINGS = SubwordSettings(folded=True, min_chars=3, max_chars=6, padding=1000)
# Casing, punctuation and repetition signal low quality, so use raw words, word bigrams and short character n-grams.
QUALITY_SETTINGS = SubwordSettings(
    folded=False, min_chars=2, max_chars=4, word_pairs=True
)

DEFAULT_THRESHOLD = 0.3
SCORE = "score"
PREDICTED = "predicted"

_LABEL = "label"
_SAMPLE_KEY = "draw"
_MODEL_ARRAY_NAMES = ("embeddings", "output", "bias")


@dataclass(frozen=True)
class TextClassifier:
    """A fitted subword classifier. Its size is fixed by its settings, so it is broadcast and scoring needs no shuffle."""

    model: SubwordModel

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        label_col: str,
        settings: SubwordSettings,
    ) -> TextClassifier:
        """Train a classifier to predict ``label_col`` from document text, joining the inputs on ``doc_id``.

        Labels other than 0 and 1, and labels without a matching document, are ignored. Conflicting labels resolve to 1.
        Without examples of both classes, every text scores the smoothed positive rate, or 0.5 if there are no examples.
        """
        sample = sample_training_data(docs_df, labels_df, label_col, settings)
        return cls(
            SubwordModel.train(
                sample[TEXT].combine_chunks(), sample[_LABEL].to_numpy(), settings
            )
        )

    def score(
        self, docs_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= threshold``.

        The score depends only on the text. Null, empty or blank text is scored from the model's bias alone, and long
        text is averaged without truncation. Duplicate rows are kept, existing columns with these names are
        overwritten, and empty input returns no rows.
        """
        scored_df = docs_df.withColumn(SCORE, self._probability(docs_df.sparkSession))
        return scored_df.withColumn(PREDICTED, (F.col(SCORE) >= threshold).cast("int"))

    def keep(
        self, docs_df: DataFrame, predicted: int, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Filter to documents whose predicted label equals ``predicted``, leaving the schema unchanged."""
        return docs_df.filter(
            (self._probability(docs_df.sparkSession) >= threshold) == bool(predicted)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new NumPy archive."""
        buffer = io.BytesIO()
        arrays = {name: getattr(self.model, name) for name in _MODEL_ARRAY_NAMES}
        np.savez_compressed(
            buffer, settings=json.dumps(asdict(self.model.settings)), **arrays
        )
        files.write_bytes(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        archive = np.load(io.BytesIO(files.read_bytes(spark, path)))
        settings = SubwordSettings(**json.loads(str(archive["settings"])))
        return cls(
            SubwordModel(settings, *(archive[name] for name in _MODEL_ARRAY_NAMES))
        )

    def _probability(self, spark: SparkSession) -> Column:
        broadcast_model = share(spark, self.model.projected())

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            return pa.array(broadcast_model.value.probabilities(texts))

        return probability(sanitize_text())


def sample_training_data(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, settings: SubwordSettings
) -> pa.Table:
    """Collect a uniform sample of untruncated labelled texts within ``max_rows`` and ``max_bytes``.

    The row order is deterministic.
    """
    valid_labels_df = labels_df.filter(F.col(label_col).cast("int").isin(0, 1)).join(
        docs_df.select(DOC_ID).distinct(), DOC_ID, "left_semi"
    )
    deduped_labels_df = stage_table(
        valid_labels_df.groupBy(DOC_ID).agg(
            F.max(F.col(label_col).cast("int")).alias(_LABEL)
        ),
        "labels",
    )
    sampled_labels_df = F.broadcast(
        bounded_sample(deduped_labels_df, settings.max_rows, DOC_ID)
    )
    texts_df = (
        docs_df.select(DOC_ID, TEXT)
        .join(sampled_labels_df, DOC_ID)
        .select(draw(DOC_ID).alias(_SAMPLE_KEY), _LABEL, sanitize_text())
    )
    within_limit_df = texts_df.filter(F.octet_length(TEXT) <= settings.max_bytes)
    staged_df = stage_table(
        within_limit_df.groupBy(_SAMPLE_KEY, _LABEL).agg(F.min(TEXT).alias(TEXT)),
        "labelled-texts",
    )

    remaining_bytes = settings.max_bytes
    selected_keys = []
    for sample_key, num_bytes in sorted(
        staged_df.select(_SAMPLE_KEY, F.octet_length(TEXT)).collect()
    ):
        if num_bytes <= remaining_bytes:
            remaining_bytes -= num_bytes
            selected_keys.append(sample_key)
    selected_keys_df = docs_df.sparkSession.createDataFrame(
        pa.table({_SAMPLE_KEY: pa.array(selected_keys, pa.int64())})
    )
    return (
        staged_df.join(F.broadcast(selected_keys_df), _SAMPLE_KEY)
        .toArrow()
        .sort_by(_SAMPLE_KEY)
    )
