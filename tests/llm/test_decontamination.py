"""Tests for block-max WAND against exhaustive scoring, and for detecting injected synthetic benchmark items."""

import math
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortvalue.llm import bm25, queries
from cohortvalue.llm.arrays import lengths_to_offsets
from cohortvalue.llm.decontamination import DEFAULT_SETTINGS, Benchmark
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    documents,
    sorted_rows,
    generate_text,
)

BENCHMARK_ITEMS = [
    (
        item_id,
        generate_text(f"question {item_id}", 24),
        generate_text(f"answer {item_id}", 6),
    )
    for item_id in range(40)
]
BENCHMARK_ITEMS += [
    (40, generate_text("essay", 700), "yes"),
    (41, "too short", None),
    (42, None, None),
    BENCHMARK_ITEMS[0],
]


def reference_bm25_scores(entries, query):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean(list(map(len, entries)))
    for entry in entries:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / avg_length)
        idf = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in entry
        }
        weights = {
            term: idf[term] * term_freq / (term_freq + length_norm)
            for term, term_freq in Counter(entry).items()
        }
        yield sum(weights.get(term, 0) for term in set(query)) / sum(weights.values())


@pytest.mark.parametrize(
    "threshold, block_entries", [(0.05, 8), (0.3, 1), (0.3, 8), (0.55, 32), (1.0, 200)]
)
def test_wand_retrieves_exactly_the_entries_above_the_threshold(
    threshold, block_entries, monkeypatch
):
    monkeypatch.setattr(bm25, "_WORK_AT_ONCE", 2000)
    rng = np.random.default_rng(block_entries)
    offsets = lengths_to_offsets(rng.integers(1, 15, 90))
    _, terms = np.unique(
        (150 ** rng.random(offsets[-1])).astype(int), return_inverse=True
    )
    entries = [entry.tolist() for entry in np.split(terms, offsets[1:-1])]
    query_terms = [
        rng.choice(terms, rng.integers(40)).tolist() for _ in range(60)
    ] + entries[:5]
    query_ids = np.repeat(np.arange(len(query_terms)), list(map(len, query_terms)))

    hits = bm25.Bm25Index(terms, offsets, block_entries).search(
        query_ids, np.array(sum(query_terms, [])), threshold
    )
    scores = {
        (q, e): score
        for q, query in enumerate(query_terms)
        for e, score in enumerate(reference_bm25_scores(entries, query))
    }
    expected = {
        pair: score for pair, score in scores.items() if score >= threshold - 1e-9
    }
    assert len(hits.scores) == len(expected) >= 5
    assert dict(zip(zip(hits.queries, hits.entries), hits.scores)) == pytest.approx(
        expected
    )


def benchmark(spark, items=BENCHMARK_ITEMS, settings=DEFAULT_SETTINGS):
    return Benchmark(
        spark.createDataFrame(items, "item_id long, asked string, told string"),
        "asked",
        "told",
        settings,
    )


def whole(item_id):
    return f"{BENCHMARK_ITEMS[item_id][1]} {BENCHMARK_ITEMS[item_id][2]}"


@pytest.fixture(scope="module")
def planted():
    """Map each document id to its text and the ids of the benchmark items it leaks."""
    edited_words = whole(3).split()
    edited_words[12] = "replaced"
    cases = [
        (whole(0), [0]),
        (
            f"{generate_text(1, 300)} «{whole(1).upper().replace(' ', ',\n')}» {generate_text(2, 50)}",
            [1],
        ),
        (f"{generate_text(3, 90)} {BENCHMARK_ITEMS[2][1]}", [2]),
        (f"{' '.join(edited_words)} {generate_text(4, 90)} {whole(4)}", [3, 4]),
        (f"{generate_text(5, 30)} {whole(40)}", [40]),
        (f"{generate_text(6, 200_000)} {whole(5)}", [5]),
        (" ".join(sorted(whole(6).split())), []),
        (f"{generate_text(7, 40)} {BENCHMARK_ITEMS[7][2]} too short", []),
        *(
            (
                f"{generate_text(prefix_length, prefix_length)} {whole(8)} {generate_text(8, 99)}",
                [8],
            )
            for prefix_length in range(0, 140, 7)
        ),
    ]
    return dict(enumerate(cases, 100))


@pytest.mark.parametrize("index_bytes", [DEFAULT_SETTINGS.index_bytes, 6000])
def test_finds_injected_items_regardless_of_position_and_formatting(
    spark, planted, index_bytes
):
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in planted.items()])
    result = benchmark(
        spark, settings=replace(DEFAULT_SETTINGS, index_bytes=index_bytes)
    ).find_leaks(docs)
    leaks = dict(result.select("doc_id", "leaks").collect())
    assert {doc_id: [leak.item_id for leak in leaks[doc_id]] for doc_id in leaks} == {
        k: v for k, (_, v) in planted.items()
    }
    assert tuple(leaks[100][0]) == (0, pytest.approx(1), 1, 1) and tuple(leaks[102][0])[
        2:
    ] == (1, 0)
    assert leaks[103][0].question_overlap == pytest.approx(23 / 24)


@pytest.mark.parametrize(
    "items, index_bytes",
    [
        (
            [
                *BENCHMARK_ITEMS,
                (0, *BENCHMARK_ITEMS[1][1:]),
                (None, *BENCHMARK_ITEMS[3][1:]),
            ],
            6000,
        ),
        ([BENCHMARK_ITEMS[2], BENCHMARK_ITEMS[42]], 80),
    ],
)
def test_sharding_benchmark_index_does_not_change_scores(
    spark, planted, items, index_bytes
):
    docs = documents(
        spark,
        [
            (doc_id, planted[doc_id][0])
            for doc_id in (100, 101, 102, 103, 103, 104, 106)
        ],
    )
    unsharded, sharded = (
        benchmark(spark, items, settings)
        .find_leaks(docs)
        .selectExpr("doc_id", "inline(leaks)")
        .collect()
        for settings in (
            DEFAULT_SETTINGS,
            replace(DEFAULT_SETTINGS, index_bytes=index_bytes),
        )
    )
    assert any(leak.bm25 < 0.99 for leak in unsharded)
    assert_same_rows(sharded, unsharded)


def test_decontaminate_preserves_clean_edge_case_rows(spark):
    clean_df = benchmark(spark).decontaminate(
        documents(
            spark, [*EDGE_CASE_DOCS, (7, whole(9)), (None, whole(9))], clashing=True
        )
    )
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted_rows(clean_df.select("doc_id", "text")) == sorted_rows(EDGE_CASE_DOCS)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert (
        benchmark(spark, []).decontaminate(documents(spark, [(1, whole(0))])).count()
        == 1
    )
    assert benchmark(spark).find_leaks(documents(spark, [])).isEmpty()


def test_query_flags_contaminated_documents_without_shuffle(spark, medium_dir):
    def read_normalized_texts(table):
        rows = pq.read_table(f"{medium_dir}/{table}.parquet").to_pylist()
        return {
            next(iter(row.values())): " ".join(
                re.findall(r"\w+", row["text"].casefold())
            )
            for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    result = queries.benchmark_leaks(spark, medium_dir)
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in read_normalized_texts("documents").items()
    }
    assert dict(result.select("doc_id", "contaminated").collect()) == expected and any(
        expected.values()
    )
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("leaks(") == 1
    )
