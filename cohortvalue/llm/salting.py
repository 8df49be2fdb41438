"""Salted joins for skewed join keys, such as a content digest shared by a large fraction of the rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortvalue.llm.corpus import temp_column_name
from cohortvalue.sources.workspace import stage_table

ROWS_PER_SALT = 500_000
# Caps the size of the broadcast hot key table. Any key beyond this limit has a negligible fraction of the rows.
MAX_HOT_KEYS = 100_000

_SAMPLES_PER_SALT = 50


def row_position_hash() -> Column:
    """Hash a stored row's file path and row index. The hash differs between duplicates and is stable on task retry."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


@dataclass(frozen=True)
class HotKeys:
    """A staged table of hot key hashes and the number of salts each needs. ``listed`` is None if no key is hot."""

    listed: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, key: str, weight: Column) -> HotKeys:
        """Find the keys with more than ``ROWS_PER_SALT`` rows, counting each input row as ``weight`` rows."""
        salt_counts = rows.groupBy(F.xxhash64(key).alias("key")).agg(
            F.ceil(F.sum(weight) / ROWS_PER_SALT).alias("salts")
        )
        hot_keys = stage_table(
            salt_counts.filter("salts > 1")
            .orderBy(F.desc("salts"), "key")
            .limit(MAX_HOT_KEYS),
            "hot-keys",
        )
        return cls(None if hot_keys.isEmpty() else hot_keys)

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        key: str,
        row_hash: Column,
        how: str = "left",
    ) -> DataFrame:
        """Left or inner join, salting hot keys in ``rows`` by ``row_hash`` and replicating their rows in ``table``."""
        if self.listed is None:
            return rows.join(table, key, how)
        key_hash_col, num_salts_col, salt_col = (temp_column_name() for _ in range(3))
        hot_keys = F.broadcast(self.listed.toDF(key_hash_col, num_salts_col))

        def with_salt_count(df: DataFrame) -> DataFrame:
            return (
                df.join(hot_keys, F.xxhash64(key) == F.col(key_hash_col), "left")
                .fillna(1, [num_salts_col])
                .drop(key_hash_col)
            )

        salted = with_salt_count(rows.withColumn(salt_col, row_hash)).withColumn(
            salt_col, F.pmod(salt_col, num_salts_col)
        )
        replicated = with_salt_count(table).withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), F.col(num_salts_col) - 1))
        )
        return (
            salted.drop(num_salts_col)
            .join(replicated.drop(num_salts_col), [key, salt_col], how)
            .drop(salt_col)
        )


def salted_join(
    stored_df: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Left or inner join a stored table with ``table``, limiting each key to about ``ROWS_PER_SALT`` rows per task.

    The number of salts per hot key is estimated from a small sample, and only the hot keys' rows in ``table`` are
    replicated. Sampling affects the plan, never the result. Works with or without adaptive query execution.
    """
    sample_interval = F.lit(ROWS_PER_SALT // _SAMPLES_PER_SALT)
    sample = stored_df.filter(F.pmod(row_position_hash(), sample_interval) == 0)
    return HotKeys.of(sample, key, sample_interval).join(
        stored_df, table, key, row_position_hash(), how
    )
