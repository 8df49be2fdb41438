"""Approximate nearest neighbour search by Euclidean distance, using a forest of random-projection trees.

The trees are built in parallel on a bounded sample and broadcast, and each row is stored with its leaf ids. Each query
traverses the forest once. Query blocks are then cogrouped with row blocks, and the rows in a query's leaves are
reranked by exact distance. Rows are assigned to blocks by a hash of their storage position, so large leaves and
duplicate rows do not cause task skew.
"""

from __future__ import annotations

import io
import json
import math
import pickle
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortvalue.llm.arrays import (
    distinct,
    lengths_to_offsets,
    pack_lists,
    concat_ranges,
    unpack_lists,
)
from cohortvalue.llm.corpus import bounded_sample, share, get_shuffle_partitions
from cohortvalue.llm.forest import ProjectionForest
from cohortvalue.llm.salting import row_position_hash
from cohortvalue.sources import files
from cohortvalue.sources.workspace import stage_table

VECTOR_ID = "vec_id"
VECTOR = "embedding"
QUERY_ID = "query_id"

_LEAVES = "leaves"
_RESULT_SCHEMA = f"{QUERY_ID} long, {VECTOR_ID} long, score double"
_MIN_BLOCK_ROWS = 4096
_ROWS_TABLE, _FOREST_FILE = "rows", "forest.npz"


@dataclass(frozen=True)
class ForestSettings:
    """Settings for a forest of ``trees`` trees with up to ``leaf_size`` vectors per leaf, built on a sample of at most
    ``sample_values`` vector components.

    The number of leaves to probe per query depends on the data, so it is calibrated until ``calibration_rows`` sampled
    rows reach ``target_recall`` on their true ``neighbours`` nearest neighbours. Each task holds about
    ``block_values`` vector components for indexed rows and the same number for queries.
    """

    trees: int = 32
    leaf_size: int = 64
    neighbours: int = 10
    target_recall: float = 0.98
    calibration_rows: int = 200
    sample_values: int = 2**21
    block_values: int = 2**22
    seed: int = 0


DEFAULT_SETTINGS = ForestSettings()


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Drop rows with a null id, or with a vector that is null, all zeros or has a null or non-finite component."""
    is_finite = F.forall(
        VECTOR, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col(VECTOR_ID).isNotNull()
        & is_finite
        & F.exists(VECTOR, lambda value: value != 0)
    )
    return embeddings.filter(is_valid).select(F.col(VECTOR_ID).cast("long"), VECTOR)


@dataclass(frozen=True)
class ForestIndex:
    """An ANN index: a broadcast forest, a stored table of valid rows with leaf ids, and the probe count per query."""

    settings: ForestSettings
    forest: Broadcast
    rows: DataFrame
    probes: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
    ) -> ForestIndex:
        """Index a table of (``vec_id``, ``embedding``), keeping only vectors of the most common dimension."""
        vectors = filter_valid_vectors(embeddings)
        modal_dim = (
            vectors.groupBy(F.size(VECTOR).alias("width"))
            .count()
            .orderBy(F.desc("count"), "width")
            .first()
        )
        dim, total = modal_dim or (1, 0)
        vectors = vectors.filter(F.size(VECTOR) == dim)
        max_sample_rows = max(settings.sample_values // dim, 1)
        sample = bounded_sample(
            vectors, max_sample_rows, VECTOR_ID, VECTOR, total=total
        ).toArrow()
        forest = _build_forest(
            embeddings.sparkSession, _to_matrix(sample[VECTOR], dim), settings
        )

        @F.arrow_udf("array<int>")
        def assign_leaves(batch: pa.Array) -> pa.Array:
            leaf_ids = forest.value.leaves_of(_to_matrix(batch, dim))
            return pack_lists(
                leaf_ids.ravel(), np.arange(len(batch) + 1) * settings.trees
            )

        index = cls(
            settings,
            forest,
            stage_table(
                vectors.withColumn(_LEAVES, assign_leaves(VECTOR)), "forest-rows"
            ),
            0,
        )
        return replace(index, probes=index._calibrated_probes())

    def save(self, folder: str) -> None:
        """Write the index to a new folder for other applications. The forest is written last and marks it complete."""
        self.rows.write.parquet(f"{folder}/{_ROWS_TABLE}")
        buffer = io.BytesIO()
        settings_json = json.dumps(asdict(self.settings))
        np.savez(
            buffer,
            settings=settings_json,
            probes=self.probes,
            **asdict(self.forest.value),
        )
        files.write_bytes(
            self.rows.sparkSession, f"{folder}/{_FOREST_FILE}", buffer.getvalue()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ForestIndex:
        """Load a saved index without rebuilding or recalibrating it."""
        arrays = dict(
            np.load(io.BytesIO(files.read_bytes(spark, f"{folder}/{_FOREST_FILE}")))
        )
        settings = ForestSettings(**json.loads(str(arrays.pop("settings"))))
        probes = int(arrays.pop("probes"))
        forest = ProjectionForest(**arrays | {"roots": arrays["roots"].tolist()})
        return cls(
            settings,
            share(spark, forest),
            spark.read.parquet(f"{folder}/{_ROWS_TABLE}"),
            probes,
        )

    def search(self, queries: DataFrame, k: int | None = None) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

        ``score`` is the exact distance in double precision, and ties are broken by the smaller id. A query never
        matches a row with its own id, and invalid queries return no results. Duplicate ids on either side are
        deduplicated, keeping the smallest distance. Other columns are ignored. The result is empty if there are no
        queries or no indexed rows.
        """
        k, forest, probes, dim = (
            k or self.settings.neighbours,
            self.forest,
            self.probes,
            self._width,
        )

        @F.arrow_udf("array<int>")
        def probe_leaves(batch: pa.Array) -> pa.Array:
            leaf_ids = [
                forest.value.probe(query, probes, k + 1)
                for query in _to_matrix(batch, dim)
            ]
            return pa.array(leaf_ids, pa.list_(pa.int32()))

        return self._nearest(
            self._usable(queries).withColumn(_LEAVES, probe_leaves(VECTOR)), k
        )

    def exact_search(self, queries: DataFrame, k: int | None = None) -> DataFrame:
        """Run the brute-force equivalent of ``search``, comparing each query with every row."""
        return self._nearest(self._usable(queries), k or self.settings.neighbours)

    def recall(self, queries: DataFrame, k: int | None = None) -> float:
        """Return the fraction of the queries' true neighbours that ``search`` finds, or 1 if there are none."""
        hits = self.search(queries, k).select(
            QUERY_ID, VECTOR_ID, F.lit(1).alias("hit")
        )
        compared = self.exact_search(queries, k).join(
            hits, [QUERY_ID, VECTOR_ID], "left"
        )
        return compared.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[
            0
        ]

    @property
    def _width(self) -> int:
        return self.forest.value.normals.shape[1]

    def _usable(self, queries: DataFrame) -> DataFrame:
        return (
            filter_valid_vectors(queries)
            .filter(F.size(VECTOR) == self._width)
            .withColumnRenamed(VECTOR_ID, QUERY_ID)
        )

    def _calibrated_probes(self) -> int:
        """Return the number of probes that a sample of the rows needs to reach the target recall."""
        forest = self.forest
        settings = self.settings
        dim = self._width

        @F.arrow_udf("array<long>")
        def count_probes(batch: pa.Array, neighbour_leaves: pa.Array) -> pa.Array:
            probe_counts = map(
                forest.value.turns_until,
                _to_matrix(batch, dim),
                neighbour_leaves.to_pylist(),
            )
            return pa.array(probe_counts, pa.list_(pa.int64()))

        sample = stage_table(
            bounded_sample(self.rows, settings.calibration_rows, VECTOR, VECTOR_ID),
            "forest-trials",
        )
        ground_truth = F.broadcast(
            self.exact_search(sample).select(QUERY_ID, VECTOR_ID)
        )
        neighbours = self.rows.join(ground_truth, VECTOR_ID).dropDuplicates(
            [QUERY_ID, VECTOR_ID]
        )
        leaves = neighbours.groupBy(F.col(QUERY_ID).alias(VECTOR_ID)).agg(
            F.collect_list(_LEAVES).alias("homes")
        )
        counts = (
            leaves.join(F.broadcast(sample), VECTOR_ID)
            .select(F.explode(count_probes(VECTOR, "homes")))
            .collect()
        )
        return max(
            settings.trees,
            int(np.quantile(counts or [0], settings.target_recall, method="higher")),
        )

    def _nearest(self, queries: DataFrame, k: int) -> DataFrame:
        queries = stage_table(queries, "forest-queries")
        num_rows = self.rows.count()
        budget = self.settings.block_values
        query_blocks = (
            math.ceil(queries.count() * (self._width + self.probes) / budget) or 1
        )
        parallelism = min(
            get_shuffle_partitions(queries.sparkSession) // query_blocks,
            num_rows // _MIN_BLOCK_ROWS,
        )
        row_blocks = max(
            math.ceil(num_rows * (self._width + self.settings.trees) / budget),
            parallelism,
            1,
        )
        block_keys = ["query_block", "row_block"]
        query_df = _assign_and_replicate_blocks(
            queries, *zip(block_keys, (query_blocks, row_blocks))
        )
        index_df = _assign_and_replicate_blocks(
            self.rows, *zip(block_keys[::-1], (row_blocks, query_blocks))
        )
        candidates = (
            query_df.groupBy(*block_keys)
            .cogroup(index_df.groupBy(*block_keys))
            .applyInArrow(_make_reranker(self._width, k), _RESULT_SCHEMA)
        )
        deduplicated = candidates.groupBy(QUERY_ID, VECTOR_ID).agg(
            F.min("score").alias("score")
        )
        rank = F.row_number().over(
            Window.partitionBy(QUERY_ID).orderBy("score", VECTOR_ID)
        )
        return deduplicated.select(
            QUERY_ID, rank.alias("rank"), VECTOR_ID, "score"
        ).filter(F.col("rank") <= k)


def _build_forest(
    spark: SparkSession, sample: np.ndarray, settings: ForestSettings
) -> Broadcast:
    sample_bc = share(spark, sample)

    @F.arrow_udf("binary")
    def build_trees(tree_ids: pa.Array) -> pa.Array:
        seeds = ((settings.seed, tree_id) for tree_id in tree_ids.to_pylist())
        return pa.array(
            [
                pickle.dumps(
                    ProjectionForest.grow_tree(
                        sample_bc.value, settings.leaf_size, seed
                    )
                )
                for seed in seeds
            ]
        )

    trees = spark.range(settings.trees).select(build_trees("id")).collect()
    return share(spark, ProjectionForest.of([pickle.loads(tree) for (tree,) in trees]))


def _assign_and_replicate_blocks(
    df: DataFrame, this_side: tuple[str, int], other_side: tuple[str, int]
) -> DataFrame:
    """Assign each row of a stored table to one block on this side, and replicate it across the other side's blocks."""
    (block_col, num_blocks), (other_block_col, num_other_blocks) = this_side, other_side
    block_id = F.pmod(row_position_hash(), F.lit(num_blocks)).cast("int")
    other_block_ids = F.sequence(F.lit(0), F.lit(num_other_blocks - 1))
    return df.select(
        "*",
        block_id.alias(block_col),
        F.explode(other_block_ids).alias(other_block_col),
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dim)


def _make_reranker(dim: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def rerank(queries: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(VECTOR_ID)
        ids = rows[VECTOR_ID].to_numpy()
        vectors = _to_matrix(rows[VECTOR], dim)
        query_ids = queries[QUERY_ID].to_numpy()
        get_candidates = _make_candidate_lookup(queries, rows)
        num_duplicates = len(ids) - len(distinct(ids))
        neighbour_ids, scores = [ids[:0]], [np.empty(0)]
        for query_index, query in enumerate(_to_matrix(queries[VECTOR], dim)):
            candidates = get_candidates(query_index)
            candidates = candidates[ids[candidates] != query_ids[query_index]]
            diffs = vectors.take(candidates, axis=0)
            diffs -= query
            distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
            top_k = _smallest_k_indices(distances, k + num_duplicates)
            top_k = top_k[
                np.sort(np.unique(ids[candidates[top_k]], return_index=True)[1])[:k]
            ]
            neighbour_ids.append(ids[candidates[top_k]])
            scores.append(distances[top_k])
        repeated_ids = np.repeat(
            query_ids, np.fromiter(map(len, neighbour_ids[1:]), np.int64)
        )
        return pa.table(
            {
                QUERY_ID: repeated_ids,
                VECTOR_ID: np.concatenate(neighbour_ids),
                "score": np.concatenate(scores),
            }
        )

    return rerank


def _make_candidate_lookup(
    queries: pa.Table, rows: pa.Table
) -> Callable[[int], np.ndarray]:
    """Build a lookup from a query's index to the sorted indices of the block's rows in its probed leaves.

    If the queries have no leaves column, every row is a candidate.
    """
    if _LEAVES not in queries.column_names or not len(rows):
        return lambda _: np.arange(len(rows))
    probed_leaves, query_offsets = unpack_lists(queries[_LEAVES].combine_chunks())
    row_leaves, _ = unpack_lists(rows[_LEAVES].combine_chunks())
    rows_by_leaf = (np.argsort(row_leaves) // (len(row_leaves) // len(rows))).astype(
        np.int32
    )
    leaf_sizes = np.bincount(row_leaves, minlength=probed_leaves.max(initial=0) + 1)
    leaf_offsets = lengths_to_offsets(leaf_sizes)

    def get_candidates(query_index: int) -> np.ndarray:
        leaves = probed_leaves[
            query_offsets[query_index] : query_offsets[query_index + 1]
        ]
        return distinct(
            rows_by_leaf[concat_ranges(leaf_offsets[leaves], leaf_sizes[leaves])]
        )

    return get_candidates


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest values in ascending order of value, breaking ties by index."""
    threshold = np.partition(values, k - 1)[k - 1] if len(values) > k else np.inf
    indices = np.flatnonzero(values <= threshold)
    return indices[np.argsort(values[indices], kind="stable")[:k]]
