"""Document scoring with a probabilistic suffix tree (Ron, Singer and Tishby 1996) trained on the full corpus.

Only the tree structure is broadcast, and its size is bounded by the minimum context frequency. Next-token counts grow
with the corpus and stay sharded across the cluster. Text blocks and shards exchange compressed payloads (the ``parcel``
column), pre-aggregated per block. This avoids shuffling texts or per-token rows, and no word becomes a hot key.
"""

from __future__ import annotations

import io
import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortvalue.llm.arrays import (
    lengths_to_offsets,
    owners,
    run_offsets,
    iter_text_slices,
)
from cohortvalue.llm.contexts import (
    ROOT_KEY,
    ContextTree,
    CountShard,
    RetainedStates,
    NodeTotals,
    sum_pair_counts,
    find_frequent_contexts,
    tokenize,
)
from cohortvalue.llm.corpus import (
    DOC_ID,
    TEXT,
    map_batches,
    share,
    get_shuffle_partitions,
    sanitize_text,
)
from cohortvalue.sources import files
from cohortvalue.sources.workspace import stage_table

_COUNTS_SCHEMA = "shard int, parcel binary"
_MESSAGES_SCHEMA = f"{_COUNTS_SCHEMA}, block long, layout binary"
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_TREE_FIELDS = ("keys", "parents", "depths", "shards")
_PAYLOAD_BATCH_BYTES = 2**19
_SAMPLES_PER_SHARD = 100


@dataclass(frozen=True)
class SuffixTreeSettings:
    """Pruning thresholds and per-task memory limits for the suffix tree.

    A context of up to ``max_depth`` tokens is retained as a state if it precedes at least ``min_share`` of all tokens,
    occurs at least ``min_count`` times, and its next-token distribution diverges from its parent's by at least
    ``min_divergence`` nats per occurrence and ``min_gain`` in total. The tree has at most
    ``2 * max_depth / min_share`` nodes.

    A task holds ``block_bytes`` of text or ``shard_pairs`` distinct (context, token) pairs at a time. Both affect the
    execution plan but not the result. Every block writes to every shard, so set both as high as memory allows.
    """

    max_depth: int = 4
    min_share: float = 1e-5
    min_count: int = 3
    min_divergence: float = 0.01
    min_gain: float = 3.0
    block_bytes: int = 8 * 2**20
    shard_pairs: int = 750_000


DEFAULT_SETTINGS = SuffixTreeSettings()


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree, consisting of the retained contexts and the sharded next-token counts."""

    settings: SuffixTreeSettings
    states: RetainedStates
    counts: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: SuffixTreeSettings = DEFAULT_SETTINGS
    ) -> SuffixTreeModel:
        """Fit the model on all tokens in two passes over the texts. A null or empty text counts as one end token."""
        texts_df = docs.select(sanitize_text())
        tree = _build_candidate_tree(texts_df, settings)
        broadcast_tree = share(docs.sparkSession, tree)
        partial_counts_df = map_batches(
            texts_df,
            partial(_count_blocks, tree=broadcast_tree, settings=settings),
            _COUNTS_SCHEMA,
        )
        sharded_df = partial_counts_df.repartitionById(tree.shards, F.col("shard"))
        merge = partial(_merge_shard, tree=broadcast_tree, settings=settings)
        counts_df = stage_table(
            map_batches(sharded_df, merge, _COUNTS_SCHEMA), "next-tokens"
        )

        totals = NodeTotals(
            **_sum_by_node(
                counts_df,
                broadcast_tree,
                lambda shard: vars(shard.totals()),
                "occurrences followers",
            )
        )
        totals.followers[0] += np.count_nonzero(tree.depths == 1)
        gains = _sum_by_node(
            counts_df,
            broadcast_tree,
            lambda shard: {"gain": shard.divergences(totals)},
            "gain",
        )["gain"]
        occurrences = totals.occurrences
        is_frequent = occurrences >= max(
            settings.min_count, settings.min_share * occurrences[0]
        )
        is_divergent = gains >= np.maximum(
            settings.min_gain, settings.min_divergence * occurrences
        )
        return cls(
            settings,
            RetainedStates(tree, totals, tree.nearest(is_frequent & is_divergent)),
            counts_df,
        )

    def save(self, path: str) -> None:
        """Save the retained counts and the tree to a new directory. The tree is written last and marks completion."""
        spark = self.counts.sparkSession
        states = self.states
        buffer = io.BytesIO()
        self._retained(share(spark, states)).write.parquet(f"{path}/counts")
        arrays = vars(states.totals) | {
            name: getattr(states.tree, name) for name in _TREE_FIELDS
        }
        np.savez_compressed(
            buffer,
            settings=json.dumps(asdict(self.settings)),
            of_node=states.of_node,
            **arrays,
        )
        files.write_bytes(spark, f"{path}/tree.npz", buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SuffixTreeModel:
        archive = np.load(io.BytesIO(files.read_bytes(spark, f"{path}/tree.npz")))
        *arrays, num_shards = (archive[name] for name in _TREE_FIELDS)
        totals = NodeTotals(archive["occurrences"], archive["followers"])
        states = RetainedStates(
            ContextTree(*arrays, int(num_shards)), totals, archive["of_node"]
        )
        counts_df = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{path}/counts")
        return cls(
            SuffixTreeSettings(**json.loads(str(archive["settings"]))),
            states,
            counts_df,
        )

    @property
    def train_tokens(self) -> int:
        return int(self.states.totals.occurrences[0])

    @property
    def states_by_depth(self) -> list[int]:
        """Number of retained contexts at each depth."""
        return np.bincount(
            self.states.tree.depths[np.unique(self.states.of_node)]
        ).tolist()

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

        ``score`` is the log10 probability of the text, with each token conditioned on its longest retained context.
        ``base_score`` uses only the empty context. ``n_known`` counts the tokens seen in training. A null or empty
        text counts as one end token, long texts are not truncated, and a model fit on no texts scores every text 0.
        Duplicate rows and null ids are preserved, other columns are dropped, and empty input returns no rows.
        """
        model = share(docs.sparkSession, self.states)
        # Sort so that a retried task produces the same blocks, keeping requests and layouts consistent.
        texts_df = docs.select(DOC_ID, sanitize_text()).sortWithinPartitions(
            DOC_ID, TEXT
        )
        requests_df = map_batches(
            texts_df,
            partial(_build_lookup_requests, model=model, settings=self.settings),
            _MESSAGES_SCHEMA,
        )
        combined_df = self._retained(model).unionByName(
            requests_df, allowMissingColumns=True
        )
        sharded_df = combined_df.repartitionById(
            self.states.tree.shards, F.col("shard")
        ).sortWithinPartitions("block")
        responses_df = map_batches(
            sharded_df, partial(_process_lookup_requests, model=model), _MESSAGES_SCHEMA
        )

        def score_block(block: pa.Table) -> pa.Table:
            return _score_block(block, model.value)

        schema = StructType([docs.schema[DOC_ID], *StructType.fromDDL(_SCORES_SCHEMA)])
        return responses_df.groupBy("block").applyInArrow(score_block, schema)

    def _retained(self, model: Broadcast) -> DataFrame:
        return map_batches(
            self.counts, partial(_filter_retained_counts, model=model), _COUNTS_SCHEMA
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], settings: SuffixTreeSettings
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows in blocks of about ``block_bytes``, regardless of the input batch size."""
    buffer = []
    for batch in batches:
        for rows in iter_text_slices(batch[TEXT], settings.block_bytes // 8):
            buffer.append(batch[rows])
            if sum(chunk.nbytes for chunk in buffer) >= settings.block_bytes:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _build_candidate_tree(
    texts_df: DataFrame, settings: SuffixTreeSettings
) -> ContextTree:
    """Build a tree containing every context that meets ``min_share``, without counting rare contexts globally.

    Each block emits the contexts with a local frequency of at least ``min_share / 2``. A context's omitted counts
    therefore total less than ``min_share / 2`` of the corpus, so the emitted counts of a frequent context total at
    least that much. The same pass estimates the number of distinct pairs, which determines the number of shards.
    """
    half_min_share = settings.min_share / 2
    sample_interval = math.ceil(settings.shard_pairs / _SAMPLES_PER_SHARD)

    def emit_frequent_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, settings):
            tokens, _ = tokenize(block[TEXT])
            yield from find_frequent_contexts(
                tokens,
                settings.max_depth,
                half_min_share * len(tokens),
                sample_interval,
            )

    partial_counts_df = map_batches(
        texts_df,
        emit_frequent_contexts,
        "key long, parent long, depth long, count long",
    )
    contexts_df = stage_table(
        partial_counts_df.groupBy("key", "parent", "depth").agg(
            F.sum("count").alias("count")
        ),
        "contexts",
    )
    depth, count = F.col("depth"), F.col("count")
    num_tokens, num_sampled = contexts_df.agg(
        F.zeroifnull(F.sum(F.when(depth == 0, count))), F.count_if(depth < 0)
    ).first()
    candidates = contexts_df.where(
        (depth > 0) & (count >= half_min_share * num_tokens)
    ).toArrow()
    candidates = candidates.sort_by(
        [("depth", "ascending"), ("count", "descending"), ("key", "ascending")]
    )
    keys, parents = (
        np.append(ROOT_KEY, candidates[name].to_numpy().view(np.uint64))
        for name in ("key", "parent")
    )
    depths = np.append(0, candidates["depth"].to_numpy()).astype(np.int16)
    num_shards = max(
        get_shuffle_partitions(texts_df.sparkSession),
        math.ceil(num_sampled * sample_interval / settings.shard_pairs),
    )
    return ContextTree(
        keys, pd.Index(keys).get_indexer(parents).astype(np.int32), depths, num_shards
    )


def _serialize_columns(
    columns: Sequence[np.ndarray], offsets: Sequence[int]
) -> pa.Array:
    """Serialize 64-bit columns into one payload per offset range, split into byte planes for better compression."""
    planes = np.ascontiguousarray(
        np.stack([column.view(np.uint8).reshape(-1, 8).T for column in columns])
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(planes[..., start:end].tobytes())
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.array(payloads, pa.binary())


def _deserialize_columns(
    payloads: pa.Array, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns concatenated across all payloads, and the row offsets of the payloads."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [
        np.frombuffer(decompress(payload), np.uint8).reshape(num_columns, 8, -1)
        for payload in payloads.to_pylist()
    ]
    planes = np.concatenate([np.empty((num_columns, 8, 0), np.uint8), *chunks], axis=2)
    columns = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[..., 0]
    return columns, lengths_to_offsets(
        np.array([chunk.shape[2] for chunk in chunks], np.int64)
    )


def _serialize_pairs(
    offsets: np.ndarray, nodes: np.ndarray, tokens: np.ndarray, *counts: np.ndarray
) -> pa.Array:
    """Serialize (node, token) pairs and any counts. Tokens are sorted within a payload, so they are delta-encoded."""
    deltas = np.diff(tokens, prepend=np.uint64(0))
    starts = offsets[offsets < len(tokens)]
    deltas[starts] = tokens[starts]
    return _serialize_columns([nodes, deltas, *counts], offsets)


def _deserialize_pairs(
    payloads: pa.Array, num_columns: int
) -> tuple[list[np.ndarray], np.ndarray]:
    (nodes, deltas, *counts), offsets = _deserialize_columns(payloads, num_columns)
    prefix_sums = np.cumsum(np.append(0, deltas).view(np.uint64))
    return [
        nodes,
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        *counts,
    ], offsets


def _partition_by_shard(
    tree: ContextTree, *columns: np.ndarray
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Return one payload of nodes, tokens and any counts per shard, and the indices that sort the input by shard."""
    shard_ids = tree.shards_of(*columns[:2])
    order = np.argsort(shard_ids.astype(np.min_scalar_type(tree.shards)), kind="stable")
    offsets = run_offsets(shard_ids[order])
    payloads = _serialize_pairs(offsets, *(column[order] for column in columns))
    return {
        "shard": pa.array(shard_ids[order[offsets[:-1]]]),
        "parcel": payloads,
    }, order


def _build_shard_row(shard_id: pa.Array, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": shard_id,
            "parcel": _serialize_pairs(np.array([0, len(columns[0])]), *columns),
        }
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for row in range(len(batch)):
            yield batch["shard"].slice(row, 1), _deserialize_pairs(
                batch["parcel"].slice(row, 1), 3
            )[0]


def _count_blocks(
    batches: Iterator[pa.RecordBatch], tree: Broadcast, settings: SuffixTreeSettings
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches, settings):
        tokens, _ = tokenize(block[TEXT])
        nodes, tokens, pair_indices = tree.value.distinct_pairs(
            tree.value.longest_contexts(tokens), tokens
        )
        yield pa.record_batch(
            _partition_by_shard(tree.value, nodes, tokens, np.bincount(pair_indices))[0]
        )


def _merge_shard(
    batches: Iterator[pa.RecordBatch], tree: Broadcast, settings: SuffixTreeSettings
) -> Iterator[pa.RecordBatch]:
    """Merge a shard's partial counts incrementally, so memory scales with distinct pairs rather than with blocks."""
    buffer = []
    for batch in batches:
        shard_id = batch["shard"][:1]
        for rows in iter_text_slices(batch["parcel"], _PAYLOAD_BATCH_BYTES):
            buffer.append(_deserialize_pairs(batch["parcel"][rows], 3)[0])
            if sum(len(nodes) for nodes, *_ in buffer[1:]) > settings.shard_pairs // 2:
                buffer = [sum_pair_counts(*map(np.concatenate, zip(*buffer)))]
    if buffer:
        shard = CountShard.merge(tree.value, *map(np.concatenate, zip(*buffer)))
        yield _build_shard_row(shard_id, shard.nodes, shard.tokens, shard.counts)


def _sum_by_node(
    counts_df: DataFrame,
    tree: Broadcast,
    compute_metrics: Callable[[CountShard], Mapping[str, np.ndarray]],
    metric_names: str,
) -> dict[str, np.ndarray]:
    """Sum per-node metrics across shards. The size of the collected result is bounded by the size of the tree."""
    metric_names, num_nodes = metric_names.split(), len(tree.value.keys)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(metric_names), num_nodes))
        for _, columns in _read_shards(batches):
            metrics = compute_metrics(CountShard(tree.value, *columns))
            sums += [metrics[name] for name in metric_names]
        nodes = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch([nodes, *sums[:, nodes]], names=["node", *metric_names])

    partial_sums_df = map_batches(
        counts_df,
        sum_partition,
        ", ".join(["node long", *(f"{name} double" for name in metric_names)]),
    )
    totals = (
        partial_sums_df.groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in metric_names))
        .toArrow()
    )
    return {
        name: np.bincount(totals["node"].to_numpy(), totals[name].to_numpy(), num_nodes)
        for name in metric_names
    }


def _filter_retained_counts(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    for shard_id, (nodes, tokens, counts) in _read_shards(batches):
        is_retained = model.value.of_node[nodes] == nodes
        yield _build_shard_row(
            shard_id, nodes[is_retained], tokens[is_retained], counts[is_retained]
        )


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], model: Broadcast, settings: SuffixTreeSettings
) -> Iterator[pa.RecordBatch]:
    """Build per-shard lookup requests for each block's distinct (state, token) pairs.

    The layout stores the block's document ids and an inverted index from pairs to texts. It is attached to only one
    request per block.
    """
    tree = model.value.tree
    partition_id = TaskContext.get().partitionId()
    for block_index, block in enumerate(_iter_blocks(batches, settings)):
        tokens, offsets = tokenize(block[TEXT])
        states, tokens, pair_indices = tree.distinct_pairs(
            model.value.of_node[tree.longest_contexts(tokens)], tokens
        )
        requests, order = _partition_by_shard(tree, states, tokens)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        layouts = [None] * len(requests["shard"])
        layouts[hash((partition_id, block_index)) % len(layouts)] = _serialize_layout(
            block[DOC_ID], inverse_order[pair_indices], owners(offsets)
        )
        block_ids = pa.repeat(partition_id << 32 | block_index, len(layouts))
        yield pa.record_batch(
            {**requests, "block": block_ids, "layout": pa.array(layouts, pa.binary())}
        )


def _serialize_layout(
    doc_ids: pa.Array, pair_indices: np.ndarray, text_indices: np.ndarray
) -> bytes:
    """Serialize the ids and occurrences, sorted by pair, as delta-encoded text indices with a bit marking new pairs."""
    pair_indices, text_indices = np.divmod(
        np.sort(pair_indices * len(doc_ids) + text_indices), len(doc_ids)
    )
    is_new_pair = np.diff(pair_indices, prepend=-1)
    deltas = np.where(is_new_pair, text_indices, np.diff(text_indices, prepend=0))
    batch = pa.record_batch(
        {
            "ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "steps": _serialize_columns([2 * deltas + is_new_pair], [0, len(deltas)]),
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_layout(layout: pa.Buffer) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    batch = pa.ipc.open_stream(layout).read_next_batch()
    deltas, is_new_pair = np.divmod(_deserialize_columns(batch["steps"], 1)[0][0], 2)
    pair_indices = np.cumsum(is_new_pair) - 1
    prefix_sums = np.cumsum(deltas)
    return (
        batch["ids"].flatten(),
        pair_indices,
        prefix_sums - (prefix_sums - deltas)[is_new_pair == 1][pair_indices],
    )


def _process_lookup_requests(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Look up each request in the shard's counts. The counts row has a null ``block``, so it sorts first."""
    shard = None
    for batch in batches:
        first_request = batch["block"].null_count
        shard = shard or CountShard(
            model.value.tree, *_deserialize_pairs(batch["parcel"][:first_request], 3)[0]
        )
        requests = batch[first_request:]
        for rows in iter_text_slices(requests["parcel"], _PAYLOAD_BATCH_BYTES):
            (states, tokens), offsets = _deserialize_pairs(requests["parcel"][rows], 2)
            responses = _serialize_columns(
                [states, *shard.look_up(states, tokens, model.value)], offsets
            )
            yield requests[rows].set_column(1, "parcel", responses)


def _score_block(responses: pa.Table, states: RetainedStates) -> pa.Table:
    doc_ids, pair_indices, text_indices = _deserialize_layout(
        responses["layout"].drop_null()[0].as_buffer()
    )
    payloads = responses.sort_by("shard")["parcel"].combine_chunks()
    pair_metrics = []
    for rows in iter_text_slices(payloads, _PAYLOAD_BATCH_BYTES):
        columns, _ = _deserialize_columns(payloads[rows], 2 + states.tree.depths[-1])
        nodes, counts = columns[0], columns[1:]
        probabilities = states.totals.base_probabilities(
            counts[0]
        ), states.probabilities(nodes, counts)
        pair_metrics.append(np.vstack([counts[0] > 0, *np.log10(probabilities)]))
    num_known, base_score, score = (
        np.bincount(text_indices, values[pair_indices])
        for values in np.hstack(pair_metrics)
    )
    token_counts = {
        "n_tokens": np.bincount(text_indices),
        "n_known": num_known.astype(np.int64),
    }
    return pa.table(
        {DOC_ID: doc_ids, **token_counts, "base_score": base_score, "score": score}
    )
