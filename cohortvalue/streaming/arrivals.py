"""Streaming deduplication that keeps the first occurrence of each key."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortvalue.functions.identity import row_digest
from cohortvalue.operators.cleaning import normalize_events, filter_valid_events

DIGEST_COL = "_digest"


def parse_events_with_digest(raw_df: DataFrame, *, labelled: bool = False) -> DataFrame:
    """Return valid, typed events, each with a 32-byte digest of its raw row. Duplicates are not removed."""
    valid_df = filter_valid_events(raw_df, labelled=labelled)
    return normalize_events(
        valid_df.withColumn(DIGEST_COL, row_digest(valid_df.schema))
    )


def deduplicate_within_arrow_batch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key already occurred in the same Arrow batch.

    Streaming ``dropDuplicates`` has no map-side deduplication, so all duplicates of a hot key would be shuffled to one
    task. Only the key columns are sent to Python.
    """

    @F.arrow_udf("boolean")
    def is_first(key_structs: pa.Array) -> pa.Array:
        indexed_keys = pa.Table.from_struct_array(key_structs).append_column(
            "row", pa.array(np.arange(len(key_structs)))
        )
        first_rows = indexed_keys.group_by(list(keys), use_threads=False).aggregate(
            [("row", "min")]
        )
        return pa.array(
            np.bincount(first_rows["row_min"], minlength=len(key_structs)) > 0
        )

    return df.filter(is_first.asNondeterministic()(F.struct(*keys)))


def deduplicate_stream(
    stream_df: DataFrame,
    keys: Sequence[str] = (DIGEST_COL,),
    remember: str | None = None,
) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each key.

    By default, state is kept indefinitely, so duplicates are dropped however far apart they arrive. ``remember``, such
    as ``"30 days"``, sets a processing-time TTL that bounds the state. A duplicate that arrives after its key expires
    can then be emitted again, but a new row is never dropped as late data.
    """
    stream_df = deduplicate_within_arrow_batch(stream_df, keys)
    if remember is None:
        return stream_df.dropDuplicates(list(keys))
    watermarked_df = stream_df.withColumn(
        "_seen_at", F.current_timestamp()
    ).withWatermark("_seen_at", remember)
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).drop("_seen_at")
