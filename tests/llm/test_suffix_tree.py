"""Test the sharded suffix tree against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortvalue.llm import queries
from cohortvalue.llm.contexts import sum_pair_counts
from cohortvalue.llm.suffix_tree import DEFAULT_SETTINGS, SuffixTreeModel
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_DOCS, documents, generate_text
from tests.llm.statements import assign_fold

END_TOKEN = None


class ReferenceSuffixTree:
    def __init__(self, texts, settings):
        self.depth = settings.max_depth
        self.next = defaultdict(Counter)
        for text in texts:
            for context, token in self.positions(text):
                for length in range(len(context) + 1):
                    self.next[context[:length]][token] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.next.items()}
        )
        min_count = max(settings.min_count, settings.min_share * self.totals[()])
        frequent_contexts = [
            context
            for context, total in self.totals.items()
            if context and total >= min_count
        ]
        gain_thresholds = (
            max(settings.min_gain, settings.min_divergence * self.totals[context])
            for context in frequent_contexts
        )
        self.states = {
            context
            for context, threshold in zip(frequent_contexts, gain_thresholds)
            if self.gain(context) >= threshold
        }

    def positions(self, text):
        tokens = [END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN]
        return [
            (tuple(tokens[max(i - self.depth, 0) : i][::-1]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def base(self, token, left_out=0):
        return (self.next[()][token] - left_out + 0.1) / (
            self.totals[()] - left_out + 0.1 * (len(self.next[()]) + 1)
        )

    def without_one(self, context, token):
        if not context:
            return self.base(token, left_out=1)
        count = self.next[context][token]
        escape = max(len(self.next[context]) - (count == 1), 1)
        return (count - 1 + escape * self.without_one(context[:-1], token)) / (
            self.totals[context] - 1 + escape
        )

    def gain(self, context):
        ratios = {
            t: self.without_one(context, t) / self.without_one(context[:-1], t)
            for t in self.next[context]
        }
        return sum(
            count * math.log(ratios[token])
            for token, count in self.next[context].items()
        )

    def probability(self, context, token):
        probability = self.base(token)
        for state in filter(
            self.states.__contains__,
            (context[:length] for length in range(1, len(context) + 1)),
        ):
            counts = self.next[state]
            probability = (counts[token] + len(counts) * probability) / (
                self.totals[state] + len(counts)
            )
        return probability

    def scores(self, text):
        positions = self.positions(text)
        return (
            len(positions),
            sum(token in self.next[()] for _, token in positions),
            sum(math.log10(self.base(token)) for _, token in positions),
            sum(math.log10(self.probability(*position)) for position in positions),
        )


def generate_patterned_text(seed):
    """Generate random text mixed with phrases whose last word is predictable only from a three-word context."""
    rng = random.Random(seed)
    phrases = [
        "Red and then APPLE",
        "green and then pear",
        "the the the the the the the the",
    ]
    return " ".join(
        f"{generate_text(rng.random(), 5, 300)} {rng.choice(phrases)}"
        for _ in range(12)
    )


@pytest.fixture(scope="module")
def corpus():
    return [(100 + i, generate_patterned_text(i)) for i in range(60)]


@pytest.fixture(scope="module")
def model(spark, corpus):
    settings = replace(
        DEFAULT_SETTINGS, min_share=0.004, block_bytes=3000, shard_pairs=300
    )
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    return SuffixTreeModel.fit(documents(small_batch_session, corpus), settings)


def test_scores_match_reference_across_multiple_blocks_and_shards(spark, corpus, model):
    reference = ReferenceSuffixTree([text for _, text in corpus], model.settings)
    scoring_rows = [*corpus[:5], (0, generate_patterned_text(-1)), *EDGE_CASE_DOCS]
    assert model.states.tree.shards > 5 and len(model.states.tree.keys) <= 2 * 4 / 0.004
    assert Counter(dict(enumerate(model.states_by_depth))) == Counter(
        map(len, [(), *reference.states])
    )
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in scoring_rows]
    assert_same_rows(
        model.score(documents(spark, scoring_rows, clashing=True)), expected
    )


def test_sum_pair_counts_aggregates_by_pair():
    actual = sum_pair_counts(
        np.array([2, 0, 2, 2]),
        np.array([2**63, 2**63, 5, 2**63], np.uint64),
        np.array([1, 2, 3, 4]),
    )
    assert sorted(zip(*actual)) == [(0, 2**63, 2), (2, 5, 3), (2, 2**63, 5)]


def test_retains_informative_long_contexts(spark, model):
    scores_df = model.score(
        documents(spark, [(1, "red and then apple"), (2, "red and then pear")])
    ).orderBy("doc_id")
    seen_phrase, unseen_phrase = scores_df.collect()
    assert (
        abs(seen_phrase.base_score - unseen_phrase.base_score)
        < 0.2
        < 1.5
        < seen_phrase.score - unseen_phrase.score
    )


def test_save_and_load_preserves_scores(spark, corpus, model, tmp_path):
    model.save(str(tmp_path))
    docs_df = documents(spark, corpus[:5])
    assert_same_rows(
        SuffixTreeModel.load(spark, str(tmp_path)).score(docs_df), model.score(docs_df)
    )


def test_fit_on_edge_case_rows_matches_reference(spark):
    rows = [row for row in EDGE_CASE_DOCS if row[0] != 8]
    docs_df = documents(spark, rows, clashing=True)
    reference = ReferenceSuffixTree([text for _, text in rows], DEFAULT_SETTINGS)
    assert_same_rows(
        SuffixTreeModel.fit(docs_df).score(docs_df),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )


def test_fit_and_score_handle_empty_input(spark, model):
    assert model.score(documents(spark, [])).isEmpty()
    empty_model = SuffixTreeModel.fit(documents(spark, []))
    assert empty_model.train_tokens == 0
    assert_same_rows(
        empty_model.score(documents(spark, [(1, "two words")])), [(1, 3, 0, 0.0, 0.0)]
    )


def test_query_fits_on_training_folds_and_beats_unigram_baseline_on_holdout(
    spark, small_dir
):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    reference = ReferenceSuffixTree(
        [doc["text"] for doc in docs if assign_fold(doc["doc_id"], 10)],
        DEFAULT_SETTINGS,
    )
    scores = {doc["doc_id"]: reference.scores(doc["text"]) for doc in docs}
    rows = queries.suffix_tree_scores(spark, small_dir).collect()
    assert_same_rows(
        rows,
        [
            (doc_id, not assign_fold(doc_id, 10), *s[:2], reference.totals[()], *s[2:])
            for doc_id, s in scores.items()
        ],
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0

    longest_context = max(reference.states, key=len)
    assert sum(
        reference.probability(longest_context, token)
        for token in [*reference.next[()], b"unseen"]
    ) == pytest.approx(1)
