"""Skew-tolerant joins against a lookup table with one row per join key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_HOT_KEYS = 1000
NUM_SALT_BUCKETS = 512

_BYTES_PER_VALUE = 32
_SALT_COL = "_salt"


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the broadcast size in bytes of a row of scalar columns, including string data."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return F.octet_length(F.concat_ws("", *string_cols)) + _BYTES_PER_VALUE * len(
        df.columns
    )


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the estimated size of a table of scalar columns is within ``max_bytes``."""
    return df.agg(F.zeroifnull(F.sum(estimate_row_bytes(df)))).first()[0] <= max_bytes


@dataclass(frozen=True)
class LookupTable:
    """A lookup table that selects its join strategy based on its estimated size.

    Keys such as country have low cardinality in practice, but they are free text, so it is unbounded. A table within
    the broadcast threshold is broadcast; a larger one uses a sort-merge join with the hot keys salted.
    """

    table: DataFrame
    keys: tuple[str, ...]
    is_small: bool

    @classmethod
    def of(
        cls, table: DataFrame, keys: Sequence[str], max_bytes: int = MAX_BROADCAST_BYTES
    ) -> LookupTable:
        """Create a lookup from a stored or materialized table, checking whether it is small enough to broadcast."""
        return cls(table, tuple(keys), fits_broadcast(table, max_bytes))

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add the lookup table's columns to ``df`` with a left or inner join."""
        if self.is_small:
            return df.join(F.broadcast(self.table), list(self.keys), how)
        key_hash = F.xxhash64(*self.keys)
        hot_keys = (
            df.groupBy(key_hash.alias("key"))
            .count()
            .orderBy(F.desc("count"), "key")
            .take(MAX_HOT_KEYS)
        )
        num_salts = F.when(
            key_hash.isin([row.key for row in hot_keys]), NUM_SALT_BUCKETS
        ).otherwise(1)
        # Salting by input partition ID also distributes identical rows, and is deterministic across task retries.
        salted_df = df.withColumn(_SALT_COL, F.pmod(F.spark_partition_id(), num_salts))
        replicated_df = self.table.withColumn(
            _SALT_COL, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, _SALT_COL], how
        ).drop(_SALT_COL)
