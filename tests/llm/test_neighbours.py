"""Tests for approximate nearest-neighbour search with a projection forest, checked against brute-force search."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortvalue.llm import queries
from cohortvalue.llm.forest import ProjectionForest
from cohortvalue.llm.neighbours import DEFAULT_SETTINGS, ForestIndex
from tests.compare import assert_same_rows
from tests.llm.statements import run_corpus_sql

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def embeddings(spark, rows):
    df = spark.createDataFrame(
        pa.table(list(zip(*rows)) or [[], []], schema=EMBEDDING_SCHEMA)
    )
    return df.withColumns(
        dict.fromkeys(["leaves", "score", "query_id", "rank"], F.lit("extra"))
    )


def test_traversal_starts_at_query_leaves_and_visits_every_leaf():
    vectors = np.random.default_rng(0).standard_normal((500, 6))
    vectors[:200] = vectors[0]
    forest = ProjectionForest.of(
        [
            ProjectionForest.grow_tree(vectors, leaf_size=16, seed=[seed])
            for seed in range(5)
        ]
    )
    leaf_ids = forest.leaves_of(vectors)
    visit_order = list(forest.visit(vectors[300]))
    assert set(visit_order[:5]) == set(leaf_ids[300]) and sorted(visit_order) == list(
        range(len(forest.leaf_sizes))
    )
    assert np.bincount(leaf_ids.ravel()).tolist() == forest.leaf_sizes.tolist()
    assert (
        np.isin(leaf_ids, forest.probe(vectors[300], probes=1, wanted=100))
        .any(axis=1)
        .sum()
        >= 100
    )


def test_forest_built_from_small_sample_has_high_recall_across_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((40, 12))[
        rng.integers(40, size=3000)
    ] * 4 + rng.standard_normal((3000, 12))
    vectors = vectors.astype(np.float32).astype(float)
    vectors[::3] = vectors[0]
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = ForestIndex.build(
        df,
        replace(
            DEFAULT_SETTINGS,
            trees=8,
            leaf_size=16,
            sample_values=12_000,
            block_values=9000,
        ),
    )
    assert (
        index.rows.count() == 3000
        and index.probes < len(index.forest.value.leaf_sizes) / 10
    )

    query_df = df.where("vec_id % 10 = 0")
    results = index.search(query_df).toArrow().to_pandas().sort_values("rank")
    hits = 0
    for query_id, rows in results.groupby("query_id"):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        exact_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        assert (
            rows["rank"].tolist() == list(range(1, 11))
            and rows.score.is_monotonic_increasing
        )
        assert rows.score.tolist() == pytest.approx(distances[rows.vec_id], rel=1e-12)
        assert query_id % 3 or rows.vec_id.tolist() == exact_ids
        hits += len(set(exact_ids) & set(rows.vec_id))
    assert (
        len(results) == 3000
        and index.recall(query_df) == pytest.approx(hits / 3000)
        and hits / 3000 > 0.93
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1, 1]),
        (9, [1, 2]),
        (9, [1, 2]),
        (9, [1, 9]),
        (3, [2, 1]),
        (-4, [4, 5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [math.nan, 1],
        [1, -math.inf],
        [1, 1, 1],
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 100), (None, [1, 1])]
    )
    results = ForestIndex.build(df).search(
        df.where("vec_id = 0 OR vec_id >= 100 OR vec_id IS NULL")
    )
    assert_same_rows(results, [(0, 1, 3, 1.0), (0, 2, 9, 1.0), (0, 3, -4, 5.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_is_empty_without_other_vectors(spark, rows):
    df = embeddings(spark, rows)
    assert ForestIndex.build(df).search(df).isEmpty()


@pytest.mark.parametrize("size", [400, 0])
def test_index_returns_same_results_after_save_and_load(spark, tmp_path, size):
    df = embeddings(
        spark,
        list(enumerate(np.random.default_rng(2).standard_normal((size, 8)).tolist())),
    )
    original = ForestIndex.build(df, replace(DEFAULT_SETTINGS, trees=4, leaf_size=8))
    query_df = df.where("vec_id % 20 = 0")
    original.save(f"{tmp_path}/index")
    loaded = ForestIndex.load(spark, f"{tmp_path}/index")
    results = loaded.search(query_df).collect()
    assert (loaded.settings, loaded.probes, len(results)) == (
        original.settings,
        original.probes,
        size // 2,
    )
    assert_same_rows(results, original.search(query_df))


def test_query_has_high_recall_against_exact_neighbours(spark, medium_dir):
    exact = run_corpus_sql(queries.EXACT_NEIGHBOURS_SQL, medium_dir).to_pandas()
    approximate = queries.nearest_neighbours(spark, medium_dir).toArrow().to_pandas()
    matched = exact.merge(approximate, on=["query_id", "vec_id"])
    assert (
        list(approximate.columns) == list(exact.columns)
        and len(approximate) == len(exact)
        and len(matched) >= 0.9 * len(exact)
    )
    assert matched.score_x.tolist() == pytest.approx(
        matched.score_y.tolist(), rel=1e-12
    )
