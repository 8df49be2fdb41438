"""Test the balance and stability of the shard lookup table, and the assignment of rows to shards."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.errors import AnalysisException

from cohortvalue.llm import queries, sharding
from cohortvalue.llm.sharding import DEFAULT_NUM_SLOTS, ShardTable
from tests.compare import get_physical_plan
from tests.llm.samples import EDGE_CASE_DOCS, documents, sorted_rows


def reference_hash_slot(doc_id):
    """Return the hash slot for an ID. Spark hashes a long's eight bytes with seed 42; null hashes to the seed."""
    hash_value = (
        42
        if doc_id is None
        else xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
    )
    return (hash_value - 2**64 * (hash_value >= 2**63)) % DEFAULT_NUM_SLOTS


def test_fill_assigns_first_free_preferred_slot_round_robin(monkeypatch):
    preferences = {
        0: [3, 0, 4, 1, 5, 2, 6],
        1: [0, 2, 4, 6, 1, 3, 5],
        2: [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, _: iter(preferences[shard])
    )
    assert ShardTable.fill([2, 0, 1], 7).owners == (1, 0, 1, 0, 2, 2, 0)


def test_slot_counts_are_proportional_to_weights_within_one_slot():
    unweighted_counts = Counter(ShardTable.fill(range(100)).owners).values()
    assert (
        len(unweighted_counts) == 100
        and max(unweighted_counts) - min(unweighted_counts) <= 1
    )
    weighted_counts = Counter(ShardTable.fill({7: 1, 8: 2, 9: 5}).owners)
    assert weighted_counts == pytest.approx(
        {
            7: DEFAULT_NUM_SLOTS / 8,
            8: DEFAULT_NUM_SLOTS / 4,
            9: DEFAULT_NUM_SLOTS * 5 / 8,
        },
        abs=1,
    )


def test_removing_shard_remaps_few_keys_of_other_shards():
    before = ShardTable.fill(range(50))
    after = ShardTable.fill([shard for shard in range(50) if shard != 17])
    assert 0.019 < after.moved_share(before) < 0.03


@pytest.mark.parametrize(
    "shards, slots", [([], 7), ([1], 8), (range(9), 7), ({1: 0}, 7), ([1], 2**31 - 1)]
)
def test_fill_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, slots)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []])
def test_write_assigns_rows_to_shards_by_hash_slot(spark, tmp_path, rows):
    table = ShardTable.fill(range(5))
    written_df = table.write(
        documents(spark, rows, clashing=True), f"{tmp_path}/shards"
    )
    expected = [
        (
            doc_id,
            text,
            reference_hash_slot(doc_id),
            table.owners[reference_hash_slot(doc_id)],
        )
        for doc_id, text in rows
    ]
    assert sorted_rows(
        written_df.select("doc_id", "text", "slot", "shard")
    ) == sorted_rows(expected)


def test_write_does_not_overwrite_existing_shards(spark, tmp_path):
    table = ShardTable.fill(range(2), 7)
    written_df = table.write(spark.range(10), f"{tmp_path}/shards", ["id"])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        table.write(spark.range(3), f"{tmp_path}/shards", ["id"])
    assert written_df.count() == 10


def test_shard_assignment_uses_broadcast_join_without_shuffle(spark):
    plan = get_physical_plan(ShardTable.fill(range(5)).place(spark.range(10), ["id"]))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_query_writes_all_documents(spark, small_dir, tmp_path):
    owners = ShardTable.fill(range(64)).owners
    docs = pq.read_table(f"{small_dir}/documents.parquet")
    slot_and_size_by_id = {
        doc["doc_id"]: (reference_hash_slot(doc["doc_id"]), len(doc["text"].encode()))
        for doc in docs.to_pylist()
    }
    expected = [
        (doc_id, slot, owners[slot], size)
        for doc_id, (slot, size) in slot_and_size_by_id.items()
    ]
    assert sorted_rows(
        queries.shard_documents(spark, small_dir, f"{tmp_path}/shards")
    ) == sorted_rows(expected)
    assert (
        pq.read_table(tmp_path / "shards").sort_by("doc_id")["text"]
        == docs.sort_by("doc_id")["text"]
    )
