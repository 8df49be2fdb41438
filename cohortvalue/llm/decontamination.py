"""Benchmark decontamination: detect documents that leak benchmark items.

The items are indexed with BM25. Each document passage is run as a query, and every item that scores above the
threshold is verified by the verbatim overlap of its question and answer with the document. Case, punctuation and
whitespace are ignored. The index is broadcast and the documents are not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cohortvalue.llm.arrays import (
    extend_hashes,
    lengths_to_offsets,
    owners,
    pack_lists,
    concat_ranges,
    run_offsets,
    iter_text_slices,
)
from cohortvalue.llm.bm25 import Bm25Index, CollectionStats
from cohortvalue.llm.corpus import (
    DOC_ID,
    TEXT,
    map_batches,
    share,
    temp_column_name,
    sanitize_text,
)
from cohortvalue.llm.words import WordBuffer
from cohortvalue.sources.workspace import stage_table

ITEM_ID = "item_id"
LEAKS = "leaks"

_METRIC_COLUMNS = ("bm25", "question_overlap", "answer_overlap")
_BYTES_PER_ITEM = 32
_PART_ID = "part"
_COUNTS_SCHEMA = f"{_PART_ID} long, segments long, words long, terms array<struct<term: binary, holders: long>>"


@dataclass(frozen=True)
class LeakSettings:
    """Retrieval, verification and index size settings for leak detection.

    Items are indexed in segments of up to ``segment_words`` words. Passages are twice as long and overlap by half, so
    any copied segment falls within one passage. A passage retrieves a segment if it reaches at least ``min_bm25`` of
    the maximum possible score.

    An item's word overlaps if it is part of an n-gram of ``gram_words`` words that also occurs in the document. An item
    has leaked if ``min_overlap`` of all its words overlap, or if that fraction, and at least ``min_part_words`` words,
    of its question or answer do. Items shorter than ``gram_words`` words could match by chance and are never flagged.

    A benchmark larger than ``index_bytes`` is partitioned into several indexes. These are broadcast one at a time, with
    one pass over the documents each. The leaks are joined back on id and text, which spreads duplicate texts across
    tasks. Every index uses the term statistics of the whole benchmark, so partitioning does not affect scores.
    """

    segment_words: int = 64
    min_bm25: float = 0.4
    gram_words: int = 5
    min_overlap: float = 0.6
    min_part_words: int = 11
    index_bytes: int = 16 * 2**20


DEFAULT_SETTINGS = LeakSettings()


@dataclass(frozen=True)
class Benchmark:
    """A table of test items with an ``item_id``, and the names of its question and answer columns.

    Without an answer column, the second half of an item's words is used as its answer. Null texts are treated as
    empty, and duplicate items count once.
    """

    items: DataFrame
    question: str = TEXT
    answer: str | None = None
    settings: LeakSettings = DEFAULT_SETTINGS

    def find_leaks(self, docs: DataFrame) -> DataFrame:
        """Add a ``leaks`` column listing the verified items in id order, each with its BM25 score and both overlaps.

        Clean, null and empty texts get an empty list, and long texts are searched in full. Tied items are all listed.
        Duplicate rows are preserved, an existing ``leaks`` column is replaced, and empty input gives empty output.
        """
        return self._with_leaks(docs, LEAKS)

    def decontaminate(self, docs: DataFrame) -> DataFrame:
        """Return the documents that leak no item, including null and empty texts, with their columns unchanged."""
        leaks_col = temp_column_name()
        return (
            self._with_leaks(docs, leaks_col)
            .where(F.size(leaks_col) == 0)
            .drop(leaks_col)
        )

    def _with_leaks(self, docs: DataFrame, output_col: str) -> DataFrame:
        answer = (
            sanitize_text(self.answer) if self.answer else F.lit(None).cast("string")
        )
        items = self.items.select(
            ITEM_ID,
            sanitize_text(self.question).alias("question"),
            answer.alias("answer"),
        ).distinct()
        item_bytes = (
            F.octet_length(F.concat_ws("", "question", "answer")) + _BYTES_PER_ITEM
        )
        num_partitions = math.ceil(
            (items.agg(F.sum(item_bytes)).first()[0] or 1) / self.settings.index_bytes
        )
        if num_partitions == 1:
            return docs.withColumn(output_col, _find_leaks(self._index(items)))

        join_key = F.concat_ws(":", F.xxhash64(DOC_ID), F.sha2(sanitize_text(), 256))
        key_col = temp_column_name()
        leaks_col = temp_column_name()
        leak_dfs = []
        for index in self._indexes(items, num_partitions):
            leaks = docs.select(
                join_key.alias(key_col), F.posexplode(_find_leaks(index))
            ).dropDuplicates([key_col, "pos"])
            leak_dfs.append(stage_table(leaks.select(key_col, "col.*"), "leaks"))
            index.destroy()
        sorted_leaks = F.sort_array(
            F.collect_list(F.struct(ITEM_ID, *_METRIC_COLUMNS))
        ).alias(leaks_col)
        leaks_by_key = stage_table(
            reduce(DataFrame.union, leak_dfs).groupBy(key_col).agg(sorted_leaks),
            "leaks",
        )
        joined_df = docs.join(leaks_by_key, join_key == F.col(key_col), "left")
        return joined_df.withColumn(output_col, F.coalesce(leaks_col, F.array())).drop(
            key_col, leaks_col
        )

    def _index(self, items: DataFrame) -> Broadcast:
        return share(
            items.sparkSession, ItemIndex(self._segments(items), self.settings)
        )

    def _indexes(self, items: DataFrame, num_partitions: int) -> Iterator[Broadcast]:
        """Yield an index per item partition. Terms are counted on the cluster; each partition collects only its own."""
        items = stage_table(
            items.withColumn(_PART_ID, F.pmod(F.xxhash64("*"), F.lit(num_partitions))),
            "benchmark-items",
        )
        count_terms = partial(_count_terms, segment_words=self.settings.segment_words)
        counts = stage_table(
            map_batches(items, count_terms, _COUNTS_SCHEMA), "benchmark-counts"
        )
        totals = counts.agg(F.sum("segments"), F.sum("words")).first()
        terms = counts.select(_PART_ID, F.inline("terms")).groupBy("term")
        terms = stage_table(
            terms.agg(
                F.sum("holders").alias("holders"),
                F.collect_set(_PART_ID).alias("parts"),
            ),
            "terms",
        )
        for partition_id in range(num_partitions):
            segments = self._segments(items.where(F.col(_PART_ID) == partition_id))
            term_stats = (
                terms.where(F.array_contains("parts", partition_id))
                .select("term", "holders")
                .toArrow()
            )
            doc_freqs = (
                term_stats["holders"]
                .take(
                    pc.index_in(
                        segments.vocabulary, term_stats["term"].combine_chunks()
                    )
                )
                .to_numpy()
            )
            yield share(
                items.sparkSession,
                ItemIndex(segments, self.settings, CollectionStats(*totals, doc_freqs)),
            )

    def _segments(self, items: DataFrame) -> ItemSegments:
        return ItemSegments(
            items.toArrow().sort_by(ITEM_ID), self.settings.segment_words
        )


def _count_terms(
    batches: Iterator[pa.RecordBatch], segment_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for partition_id in batch[_PART_ID].unique().to_pylist():
            segments = ItemSegments(
                pa.table(batch).filter(pc.field(_PART_ID) == partition_id),
                segment_words,
            )
            num_segments, num_words, doc_freqs = CollectionStats.of(
                segments.terms, segments.offsets
            )
            terms = pa.StructArray.from_arrays(
                [segments.vocabulary, doc_freqs], ["term", "holders"]
            )
            term_list = pack_lists(terms, np.array([0, len(terms)]))
            yield pa.record_batch(
                {
                    _PART_ID: [partition_id],
                    "segments": [num_segments],
                    "words": [num_words],
                    "terms": term_list,
                }
            )


def _find_leaks(index: Broadcast) -> Column:
    @F.arrow_udf(from_arrow_type(pa.list_(index.value.leak_type)))
    def leaks(texts: pa.Array) -> pa.Array:
        chunks = [index.value.leaks(texts[rows]) for rows in iter_text_slices(texts)]
        return pa.chunked_array(
            chunks, pa.list_(index.value.leak_type)
        ).combine_chunks()

    return leaks(sanitize_text())


class ItemSegments:
    """Benchmark items (``item_id``, ``question``, ``answer``) encoded as term ids and split into segments."""

    def __init__(self, items: pa.Table, segment_words: int) -> None:
        self.ids = items[ITEM_ID].combine_chunks()
        texts = [
            item[column] or ""
            for item in items.to_pylist()
            for column in ("question", "answer")
        ]
        words = WordBuffer.folded(pa.array(texts, pa.string()))
        self.vocabulary, self.terms = words.vocabulary()
        self.item_offsets = words.offsets[::2]
        lengths = np.diff(self.item_offsets)
        answer_is_null = items["answer"].is_null().to_numpy()
        self.question_words = np.where(
            answer_is_null, (lengths + 1) // 2, np.diff(words.offsets)[::2]
        )

        # Split each item evenly to avoid a very short trailing segment.
        segment_counts = -(-lengths // segment_words)
        self.items = item_idx = owners(lengths_to_offsets(segment_counts))
        starts = (
            self.item_offsets[item_idx]
            + concat_ranges(0, segment_counts)
            * lengths[item_idx]
            // segment_counts[item_idx]
        )
        self.offsets = np.append(starts, len(self.terms))


class ItemIndex:
    """A BM25 index of item segments. For one partition of a benchmark, ``global_stats`` covers the whole benchmark."""

    def __init__(
        self,
        segments: ItemSegments,
        settings: LeakSettings,
        global_stats: CollectionStats | None = None,
    ) -> None:
        self.segments = segments
        self.settings = settings
        self.ids = segments.ids
        self.leak_type = pa.struct(
            {ITEM_ID: self.ids.type} | dict.fromkeys(_METRIC_COLUMNS, pa.float64())
        )
        self.bm25 = (
            Bm25Index(segments.terms, segments.offsets, collection=global_stats)
            if len(segments.terms)
            else None
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of verified leaked items for each text."""
        words = WordBuffer.folded(texts)
        terms = (
            pc.index_in(words.to_arrow(), self.segments.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        text_indices, items, scores = self._retrieve(terms, words.offsets)
        overlaps = np.zeros((len(items), 2))
        is_leak = np.zeros(len(items), bool)
        group_offsets = run_offsets(text_indices)
        for start, end in zip(group_offsets[:-1], group_offsets[1:]):
            text_idx = text_indices[start]
            text_ngrams = np.sort(
                self._grams(
                    terms[words.offsets[text_idx] : words.offsets[text_idx + 1]]
                )
            )
            for i in range(start, end):
                overlaps[i], is_leak[i] = self._verify(items[i], text_ngrams)
        fields = [self.ids.take(items[is_leak]), scores[is_leak], *overlaps[is_leak].T]
        leaks = pa.StructArray.from_arrays(fields, type=self.leak_type)
        return pack_lists(
            leaks, np.searchsorted(text_indices[is_leak], np.arange(len(texts) + 1))
        )

    def _retrieve(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted (text, item) pairs where any passage retrieves any segment, with each pair's best score."""
        if self.bm25 is None:
            return offsets[:0], offsets[:0], np.empty(0)
        # Passage p of a text spans strides p and p + 1, so a word in stride s belongs to passages s and s - 1.
        passage_counts = np.maximum(
            -(-np.diff(offsets) // self.settings.segment_words) - 1, 1
        )
        passage_offsets = lengths_to_offsets(passage_counts)
        positions = np.flatnonzero(terms >= 0)
        text_indices = owners(np.searchsorted(positions, offsets))
        strides = (positions - offsets[text_indices]) // self.settings.segment_words
        local_passages = [
            np.minimum(strides, passage_counts[text_indices] - 1),
            np.maximum(strides - 1, 0),
        ]
        passages = (passage_offsets[text_indices] + local_passages).ravel()
        hits = self.bm25.search(
            passages, np.tile(terms[positions], 2), self.settings.min_bm25
        )

        pairs = (
            owners(passage_offsets)[hits.queries] * len(self.ids)
            + self.segments.items[hits.entries]
        )
        order = np.lexsort((-hits.scores, pairs))
        best = order[run_offsets(pairs[order])[:-1]]
        return *np.divmod(pairs[best], len(self.ids)), np.minimum(
            hits.scores[best], 1.0
        )

    def _verify(self, item: int, text_ngrams: np.ndarray) -> tuple[np.ndarray, bool]:
        """Return an item's question and answer overlap with a text's sorted n-grams, and whether that is a leak."""
        settings = self.settings
        segments = self.segments
        answer_start = self.segments.question_words[item]
        item_ngrams = self._grams(
            segments.terms[
                segments.item_offsets[item] : segments.item_offsets[item + 1]
            ]
        )
        if not len(item_ngrams) or not len(text_ngrams):
            return np.zeros(2), False
        matched = (
            text_ngrams.take(np.searchsorted(text_ngrams, item_ngrams), mode="clip")
            == item_ngrams
        )
        covered = np.convolve(matched, np.ones(settings.gram_words, bool))
        counts = np.array(
            [
                np.count_nonzero(covered[:answer_start]),
                np.count_nonzero(covered[answer_start:]),
            ]
        )
        overlaps = counts / np.maximum([answer_start, len(covered) - answer_start], 1)
        part_leaked = (overlaps >= settings.min_overlap) & (
            counts >= settings.min_part_words
        )
        return (
            overlaps,
            part_leaked.any() or counts.sum() >= settings.min_overlap * len(covered),
        )

    def _grams(self, terms: np.ndarray) -> np.ndarray:
        term_ids = terms.astype(np.uint64)
        hashes = np.zeros(max(len(terms) - self.settings.gram_words + 1, 0), np.uint64)
        for shift in range(self.settings.gram_words):
            hashes = extend_hashes(hashes, term_ids[shift : shift + len(hashes)])
        return hashes
