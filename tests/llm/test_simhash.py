"""Test SimHash fingerprints, blocking and connected components against a brute-force pairwise reference."""

import random
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from cohortvalue.llm import queries, simhash
from cohortvalue.llm.components import connected_components
from cohortvalue.llm.simhash import DEFAULT_SETTINGS, block_masks
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    documents,
    sorted_rows,
    generate_text,
)

ALL_BITS = 2**64 - 1


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    bits = "".join(
        f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles
    )
    return sum(
        1 << 63 - bit_index
        for bit_index in range(64)
        if 2 * bits[bit_index::64].count("1") > len(shingles)
    )


def reference_fingerprint_groups(fingerprints):
    groups = []
    for fingerprint in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any(
                ((fingerprint ^ member) & ALL_BITS).bit_count() <= 4 for member in group
            )
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {fingerprint}.union(*matching_groups)
        ]
    return groups


def reference_components(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    for group in reference_fingerprint_groups(
        fingerprint for _, fingerprint in doc_fingerprints
    ):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in group
        ]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield [(*member, component_id) for member in members]


def collect_components(roots_df):
    return sorted(
        sorted(group.tolist())
        for _, group in roots_df.toArrow().to_pandas().groupby("root").node
    )


@pytest.fixture(scope="module")
def rows():
    base_words = generate_text("base", 400).split()
    near_duplicates = [
        (300 - i, " ".join([*base_words[:i], "EDITED", *base_words[i + 1 :]]))
        for i in range(0, 200, 4)
    ]
    other_docs = [(400 + i, generate_text(i % 25, 80)) for i in range(40)]
    return [
        *EDGE_CASE_DOCS,
        *near_duplicates,
        *other_docs,
        (None, near_duplicates[0][1]),
        (104, near_duplicates[-1][1].replace(" ", "\n")),
    ]


@pytest.mark.parametrize(
    "distance, size", [(0, 10), (3, 10**5), (4, 10), (4, 10**6), (4, 10**11), (63, 10)]
)
def test_fingerprints_within_hamming_distance_match_on_some_block_mask(distance, size):
    rng = random.Random(0)
    masks = block_masks(distance, size)
    assert len(masks) <= simhash.MAX_TABLES
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(not flipped_bits & mask for mask in masks)


def test_components_match_brute_force_for_edge_cases_and_near_duplicates(spark, rows):
    actual = simhash.find_near_duplicates(
        documents(spark, rows, clashing=True)
    ).collect()
    expected = list(reference_components(rows))
    actual_unsigned = [
        (doc_id, fingerprint & ALL_BITS, component_id)
        for doc_id, fingerprint, component_id in actual
    ]
    assert sorted_rows(actual_unsigned) == sorted_rows(sum(expected, []))
    assert (
        max(len({fingerprint for _, fingerprint, _ in group}) for group in expected)
        > 10
    )


def test_deduplication_keeps_one_row_per_component(spark, rows):
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, rows, clashing=True)
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    retained_rows = sorted_rows(deduplicated_df.select("doc_id", "text"))
    assert sorted_rows((doc_id,) for doc_id, _ in retained_rows) == sorted_rows(
        group[0][2:] for group in reference_components(rows)
    )
    assert set(retained_rows) <= set(rows)


@pytest.mark.parametrize("part_size", [1, 8, DEFAULT_SETTINGS.part_size])
def test_skewed_buckets_preserve_connected_components(spark, part_size):
    rng = random.Random(1)
    fingerprints = list({-(2**63) + rng.getrandbits(22) for _ in range(400)})
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    roots_df = connected_components(
        simhash.find_spanning_edges(
            fingerprints_df, replace(DEFAULT_SETTINGS, part_size=part_size)
        )
    )
    assert collect_components(roots_df) == sorted(
        sorted(group)
        for group in reference_fingerprint_groups(fingerprints)
        if len(group) > 1
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    fingerprints_df = spark.range(4096).toDF("fingerprint")
    assert (
        4095
        <= simhash.find_spanning_edges(fingerprints_df, DEFAULT_SETTINGS).count()
        <= 4096 * len(block_masks(4, 4096))
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    edges_df = spark.range(1060).selectExpr(
        "id AS node", "if(id < 60, id - 1, 5000) AS neighbour"
    )
    assert collect_components(connected_components(edges_df)) == [
        list(range(-1, 60)),
        [*range(60, 1060), 5000],
    ]


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, medium_dir):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    members = sum(
        reference_components((doc["doc_id"], doc["text"]) for doc in docs), []
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in members
    ]
    assert sorted_rows(queries.simhash_components(spark, medium_dir)) == sorted_rows(
        expected
    )
