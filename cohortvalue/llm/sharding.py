"""Assign rows to shards with a Maglev consistent hashing lookup table (Eisenbud et al. 2016).

Each shard gets almost exactly its share of the slots, and adding or removing a shard reassigns few other rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortvalue.llm.corpus import DOC_ID, temp_column_name

DEFAULT_NUM_SLOTS = 65_537
# The largest prime below 2**20. Caps the size of the broadcast lookup table.
MAX_SLOTS = 1_048_573

SLOT = "slot"
SHARD = "shard"


@dataclass(frozen=True)
class ShardTable:
    """A lookup table from slot to shard. A row's slot is the hash of its key modulo the number of slots."""

    owners: tuple[int, ...]

    @classmethod
    def fill(
        cls, shards: Sequence[int] | Mapping[int, float], slots: int = DEFAULT_NUM_SLOTS
    ) -> ShardTable:
        """Populate the table round-robin, assigning each shard the first free slot in its preference list.

        If ``shards`` maps shards to weights, each gets turns in proportion to its weight. The order of ``shards`` does
        not affect the result.
        """
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
        )
        if not weights or min(weights.values()) <= 0:
            raise ValueError(
                "There must be at least one shard, and weights must be positive"
            )
        if not max(2, len(weights)) <= slots <= MAX_SLOTS or not _is_prime(slots):
            raise ValueError(
                f"slots must be a prime between the number of shards and {MAX_SLOTS}, got {slots}"
            )
        preferences = {shard: _preferences(shard, slots) for shard in weights}
        heap = sorted((1 / weight, shard, 1) for shard, weight in weights.items())
        slot_to_shard: dict[int, int] = {}
        while len(slot_to_shard) < slots:
            _, shard, turn = heap[0]
            slot_to_shard[
                next(slot for slot in preferences[shard] if slot not in slot_to_shard)
            ] = shard
            heapq.heapreplace(heap, ((turn + 1) / weights[shard], shard, turn + 1))
        return cls(tuple(slot_to_shard[slot] for slot in range(slots)))

    def place(self, rows: DataFrame, keys: Sequence[str] = (DOC_ID,)) -> DataFrame:
        """Add ``slot`` and ``shard`` columns with a broadcast join against the lookup table, avoiding a shuffle.

        Rows with equal keys, including duplicate rows, go to the same shard, and null is treated like any other key.
        Text affects the assignment only if it is a key column. Existing ``slot`` and ``shard`` columns are overwritten,
        and empty input returns no rows.
        """
        slot_col = temp_column_name()
        shard_col = temp_column_name()
        table = pa.table(
            {
                slot_col: range(len(self.owners)),
                shard_col: pa.array(self.owners, pa.int32()),
            }
        )
        lookup = F.broadcast(rows.sparkSession.createDataFrame(table))
        joined = rows.join(
            lookup,
            F.pmod(F.xxhash64(*keys), F.lit(len(self.owners))) == F.col(slot_col),
        )
        return joined.withColumns(
            {SLOT: F.col(slot_col).cast("int"), SHARD: F.col(shard_col)}
        ).drop(slot_col, shard_col)

    def write(
        self, rows: DataFrame, path: str, keys: Sequence[str] = (DOC_ID,)
    ) -> DataFrame:
        """Write the rows as Parquet partitioned by shard and read them back. Fails if ``path`` already exists.

        The only shuffle is a rebalance, so large shards are split across tasks and small ones are coalesced.
        """
        sharded = self.place(rows, keys)
        sharded.hint("rebalance", SHARD).write.parquet(
            path, partitionBy=SHARD, compression="zstd"
        )
        return rows.sparkSession.read.schema(sharded.schema).parquet(path)

    def moved_share(self, earlier: ShardTable) -> float:
        """Return the fraction of keys reassigned when this table replaces an earlier one with the same slot count."""
        return sum(
            new != old for new, old in zip(self.owners, earlier.owners, strict=True)
        ) / len(self.owners)


def _preferences(shard: int, num_slots: int) -> Iterator[int]:
    """Return a shard's preference list, a permutation of the slots. Their count is prime, so any stride visits all."""
    start, stride = (
        xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in (0, 1)
    )
    start, stride = start % num_slots, stride % (num_slots - 1) + 1
    return ((start + step * stride) % num_slots for step in range(num_slots))


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))
