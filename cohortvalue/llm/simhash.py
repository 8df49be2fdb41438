"""Near-duplicate detection with SimHash (Charikar 2002) and pigeonhole blocking (Manku et al. 2007).

Texts are read once and never shuffled. Fingerprints are deduplicated first, so any number of exact duplicates becomes
a single graph node. Blocking misses no matches, and the number of fingerprints a task holds per bucket is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortvalue.llm.arrays import (
    iter_row_slices,
    lengths_to_offsets,
    owners,
    concat_ranges,
    iter_text_slices,
    unpack_lists,
)
from cohortvalue.llm.components import (
    NEIGHBOUR,
    NODE,
    ROOT,
    connected_components,
    union_sets,
)
from cohortvalue.llm.corpus import (
    DOC_ID,
    TEXT,
    broadcast_if_small,
    map_batches,
    configure_session,
    temp_column_name,
    sanitize_text,
)
from cohortvalue.llm.salting import salted_join
from cohortvalue.llm.words import WordBuffer
from cohortvalue.sources.workspace import stage_table

FINGERPRINT = "fingerprint"
COMPONENT_ID = "component_id"

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_TABLES = 256

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_COMPARISON_BATCH_SIZE = 2**16
_SMALL_BUCKET_PARTS = 6
_MAX_PART_SIZE_FACTOR = 32


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash near-duplicate detection.

    Shingles contain ``shingle_words`` words. Fingerprints match if their Hamming distance is at most ``max_distance``.
    Oversized buckets are split into parts of ``part_size`` to ``32 * part_size`` fingerprints for comparison. The
    part size affects the execution plan but not the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    part_size: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.part_size) < 1
            or not 0 <= self.max_distance < FINGERPRINT_BITS
        ):
            raise ValueError(
                f"Sizes must be positive and the distance below {FINGERPRINT_BITS}, got {self}"
            )


DEFAULT_SETTINGS = SimHashSettings()


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the minimum id in the row's connected component. Null ids are ignored, so it is null only if
    every id in the component is null. Null texts and texts without words get fingerprint 0 and are matched as usual.
    Long texts are not truncated, and tied bit votes resolve to 0. Duplicate rows are preserved, other columns are
    dropped, and empty input returns no rows.
    """
    return _with_components(_compute_fingerprints(docs, settings), settings).select(
        DOC_ID, FINGERPRINT, COMPONENT_ID
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep exactly one row per connected component, preferring the minimum id and preserving the input schema."""
    # Ids may be null or duplicated, so rows are keyed by id plus a hash that includes the text.
    row_hash, (id_col, hash_col, rank_col) = F.xxhash64(DOC_ID, TEXT), (
        temp_column_name() for _ in range(3)
    )
    components_df = _with_components(
        _compute_fingerprints(docs, settings, row_hash.alias(hash_col)), settings
    )
    counts_df = stage_table(
        components_df.groupBy(DOC_ID, hash_col, ROOT, COMPONENT_ID).count(),
        "simhash-rows",
    )
    has_min_id = F.col(DOC_ID).eqNullSafe(F.col(COMPONENT_ID))
    rank = F.row_number().over(Window.partitionBy(ROOT).orderBy(hash_col))
    canonical_df = (
        counts_df.filter(has_min_id)
        .withColumn(rank_col, rank)
        .filter(F.col(rank_col) == 1)
        .select(ROOT, hash_col, rank_col)
    )
    duplicates_df = counts_df.join(canonical_df, [ROOT, hash_col], "left").filter(
        F.col(rank_col).isNull() | (F.col("count") > 1)
    )
    duplicate_keys_df = stage_table(
        duplicates_df.select(F.col(DOC_ID).alias(id_col), hash_col, rank_col),
        "simhash-exceptions",
    )

    join_condition = F.col(DOC_ID).eqNullSafe(F.col(id_col)) & (
        row_hash == F.col(hash_col)
    )
    unique_df = docs.join(
        broadcast_if_small(duplicate_keys_df), join_condition, "left_anti"
    )
    repeated_keys_df = duplicate_keys_df.filter(F.col(rank_col) == 1)
    if repeated_keys_df.isEmpty():
        return unique_df
    repeated_docs_df = docs.join(broadcast_if_small(repeated_keys_df), join_condition)
    ranked_df = repeated_docs_df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(id_col, hash_col).orderBy(rank_col)),
    )
    return unique_df.union(
        ranked_df.filter(F.col(rank_col) == 1).drop(id_col, hash_col, rank_col)
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the 64-bit SimHash fingerprint of each text.

    A bit is set if it is set in more than half of the text's XXH64 shingle hashes, including duplicates. Texts are
    split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle.
    """
    words = WordBuffer.lower_cased(texts)
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    text_indices = owners(lengths_to_offsets(shingle_counts))
    starts = words.starts[first_words]
    ends = (
        words.starts[first_words + np.minimum(word_counts, shingle_words)[text_indices]]
        - 1
    )
    shingles = map(words.data.tobytes().__getitem__, map(slice, starts.data, ends.data))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )

    # Count votes one byte at a time: multiply each text's histogram of byte values by the bits of those values.
    bin_offsets = text_indices * 256
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    votes = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return (
        np.packbits(2 * votes > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` agree on at least one mask.

    With ``max_distance + k`` blocks, such a pair matches on at least ``k``, so each combination of ``k`` blocks is a
    mask. ``k`` increases until each mask has at least ``num_fingerprints`` possible values, which keeps the number of
    random collisions linear in the input size.
    """
    masks: list[int] = []
    for blocks_per_mask in range(1, FINGERPRINT_BITS - max_distance + 1):
        num_blocks = max_distance + blocks_per_mask
        blocks = [
            sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
            for block in range(num_blocks)
        ]
        candidate_masks = [
            sum(combination) for combination in combinations(blocks, blocks_per_mask)
        ]
        if masks and (
            len(candidate_masks) > MAX_TABLES
            or 2 ** min(mask.bit_count() for mask in masks) >= num_fingerprints
        ):
            break
        masks = candidate_masks
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_spanning_edges(
    fingerprints_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return edges that yield the same connected components as all pairs within ``max_distance``.

    Expects a materialized table of distinct fingerprints, which are bucketed by their value under each mask.
    Oversized buckets are split into parts, and each pair of parts is compared in its own tile. A tile emits at most
    one edge per member, regardless of how many pairs it verifies.
    """
    masks = F.lit(block_masks(settings.max_distance, fingerprints_df.count())).cast(
        "array<long>"
    )
    masked_df = fingerprints_df.select(FINGERPRINT, F.explode(masks).alias("mask"))
    bucket_key = F.xxhash64("mask", F.col(FINGERPRINT).bitwiseAND(F.col("mask")))
    bucketed_df = masked_df.select(FINGERPRINT, bucket_key.alias("bucket"))
    # Each extra part replicates the bucket again, so past a few parts, grow the part size instead, up to a limit.
    num_small_parts = F.ceil(F.count("*") / settings.part_size)
    num_parts = F.greatest(
        F.least(num_small_parts, F.lit(_SMALL_BUCKET_PARTS)),
        F.ceil(num_small_parts / _MAX_PART_SIZE_FACTOR),
    )
    part_counts_df = bucketed_df.groupBy("bucket").agg(num_parts.alias("parts"))
    skewed_buckets_df = broadcast_if_small(
        stage_table(part_counts_df.filter(F.col("parts") > 2), "simhash-buckets")
    )

    part_id = F.pmod(F.xxhash64(FINGERPRINT), "parts")
    other_part_ids = F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), part_id)
    replicated_df = bucketed_df.join(skewed_buckets_df, "bucket", "left").select(
        "*", F.explode_outer(other_part_ids).alias("other")
    )
    tile_key = F.xxhash64(
        "bucket", F.least(part_id, "other"), F.greatest(part_id, "other")
    )
    tiles_df = (
        replicated_df.repartition(tile_key)
        .groupBy(tile_key)
        .agg(F.collect_list(FINGERPRINT).alias("members"))
    )
    candidates_df = tiles_df.filter(F.size("members") > 1).select("members")
    verify = partial(_verify_tiles, max_distance=settings.max_distance)
    return map_batches(
        candidates_df, verify, f"{NODE} long, {NEIGHBOUR} long"
    ).distinct()


def _compute_fingerprints(
    docs: DataFrame, settings: SimHashSettings, *extra_cols: Column
) -> DataFrame:
    configure_session(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        result = np.empty(len(texts), np.int64)
        for rows in iter_text_slices(texts):
            result[rows] = fingerprints(texts[rows], settings.shingle_words)
        return pa.array(result)

    return stage_table(
        docs.select(
            DOC_ID, fingerprint(sanitize_text()).alias(FINGERPRINT), *extra_cols
        ),
        "fingerprints",
    )


def _with_components(df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Add the root fingerprint and minimum document id of each row's connected component.

    Only fingerprints that are duplicated or have an edge are joined back. Both joins salt skewed keys.
    """
    counts_df = df.groupBy(FINGERPRINT).agg(
        F.min(DOC_ID).alias(COMPONENT_ID), F.count("*").alias("rows")
    )
    fingerprints_df = stage_table(counts_df, "distinct-fingerprints")
    roots_df = connected_components(
        find_spanning_edges(fingerprints_df, settings)
    ).withColumnRenamed(NODE, FINGERPRINT)
    matched_df = fingerprints_df.join(roots_df, FINGERPRINT, "left").filter(
        F.col(ROOT).isNotNull() | (F.col("rows") > 1)
    )
    members_df = stage_table(
        matched_df.select(
            FINGERPRINT, COMPONENT_ID, F.coalesce(ROOT, FINGERPRINT).alias(ROOT)
        ),
        "members",
    )
    min_ids_df = stage_table(
        members_df.groupBy(ROOT).agg(F.min(COMPONENT_ID).alias(COMPONENT_ID)),
        "smallest-ids",
    )
    joined_df = salted_join(
        df,
        salted_join(members_df.select(FINGERPRINT, ROOT), min_ids_df, ROOT, "inner"),
        FINGERPRINT,
    )
    return joined_df.withColumns(
        {
            ROOT: F.coalesce(ROOT, FINGERPRINT),
            COMPONENT_ID: F.coalesce(COMPONENT_ID, DOC_ID),
        }
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = batch["members"].take(
            np.argsort(-batch["members"].value_lengths().to_numpy())
        )
        for rows in iter_row_slices(unpack_lists(tiles)[1], _COMPARISON_BATCH_SIZE):
            yield _spanning_forest(*unpack_lists(tiles[rows]), max_distance)


def _spanning_forest(
    members: np.ndarray, offsets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return an edge from each member to the smallest fingerprint it is connected to within its tile.

    Tiles must be sorted by descending size. The result depends only on each tile's members, so task retries are
    deterministic.
    """
    tile_sizes = np.diff(offsets)
    tile_indices = owners(offsets)
    members = members[np.lexsort((members, tile_indices))]
    roots = np.arange(len(members))
    for lag in range(1, tile_sizes[0]):
        end = offsets[np.count_nonzero(tile_sizes > lag)]
        left, right = slice(0, end - lag), slice(lag, end)
        is_match = (
            np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
            <= max_distance
        )
        matches = np.flatnonzero(is_match & (roots[left] != roots[right]))
        matches = matches[tile_indices[matches] == tile_indices[matches + lag]]
        union_sets(roots, matches, matches + lag)
    is_non_root = members != members[roots]
    return pa.record_batch(
        {NODE: members[is_non_root], NEIGHBOUR: members[roots[is_non_root]]}
    )
