"""Backfill a streaming job by replaying a stored table as a sequence of file deliveries.

Rows pass unchanged through the job's own input directory, so the job can continue with live files afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import USER_ID
from cohortvalue.functions.numeric import array_literal
from cohortvalue.operators.ordering import with_range_index
from cohortvalue.sources import files
from cohortvalue.sources.tables import overwrite_table
from cohortvalue.streaming.job import (
    DEFAULT_BATCH_BYTES,
    StreamJob,
    read_file_stream,
    running,
)

MIN_DELIVERIES = 3
# Keep files small enough that a delivery can be read in parallel, even if a single task wrote it.
ROWS_PER_FILE = 250_000

_DELIVERY_COL = "delivery"
_READY_MARKER = "_ready"


def replay_table(
    df: DataFrame,
    job: StreamJob,
    arrival_col: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Replay a table through a job in micro-batches of up to about ``batch_bytes``. Rerunning resumes the replay.

    Deliveries are range-partitioned by the timestamp column ``arrival_col`` if given, and otherwise hash-partitioned
    by user ID. A delivery that is oversized due to user or timestamp skew spans several micro-batches, unless the job
    requires ordered input. ``prepare`` transforms the stream before it is passed to the job. Returns the job's result.
    """
    spark = job.spark
    staging_dir = f"{job.folder}/backfill"
    input_dir = f"{job.folder}/inbox"
    if not files.exists(spark, f"{staging_dir}/{_READY_MARKER}"):
        _write_deliveries(
            df,
            staging_dir,
            arrival_col,
            max(MIN_DELIVERIES, math.ceil(_estimate_size_bytes(df) / batch_bytes)),
        )
    files.make_dir(spark, input_dir)
    stream_df = read_file_stream(
        spark, input_dir, df.schema, None if job.needs_order else batch_bytes
    )
    with running(job.start(prepare(stream_df) if prepare else stream_df)) as queries:
        for delivery_id in [*_list_pending_deliveries(df, staging_dir), None]:
            if delivery_id is not None:
                files.move(
                    spark,
                    f"{staging_dir}/{_DELIVERY_COL}={delivery_id}",
                    f"{input_dir}/backfill-{delivery_id}",
                )
            for query in queries:
                query.processAllAvailable()
    return job.result()


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a file-backed DataFrame, or 0 if it has no input files."""
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        if df.inputFiles()
        else 0
    )


def _list_pending_deliveries(df: DataFrame, folder: str) -> list[int]:
    names = files.list_names(df.sparkSession, folder)
    return sorted(
        int(name.removeprefix(f"{_DELIVERY_COL}="))
        for name in names
        if name.startswith(_DELIVERY_COL)
    )


def _write_deliveries(
    df: DataFrame, folder: str, arrival_col: str | None, num_deliveries: int
) -> None:
    """Write the table partitioned by delivery, in a single pass. An empty table produces one empty delivery."""
    if arrival_col:
        deliveries_df = _assign_deliveries_by_time(df, arrival_col, num_deliveries)
    else:
        deliveries_df = df.withColumn(
            _DELIVERY_COL, F.pmod(F.xxhash64(USER_ID), F.lit(num_deliveries))
        )
    overwrite_table(
        deliveries_df, folder, [_DELIVERY_COL], maxRecordsPerFile=ROWS_PER_FILE
    )
    if not _list_pending_deliveries(df, folder):
        df.write.parquet(f"{folder}/{_DELIVERY_COL}=0")
    files.write_text(df.sparkSession, f"{folder}/{_READY_MARKER}", "")


def _assign_deliveries_by_time(
    df: DataFrame, arrival_col: str, num_deliveries: int
) -> DataFrame:
    """Assign delivery IDs to consecutive time ranges with roughly equal row counts."""
    quantiles = F.percentile_approx(
        arrival_col,
        [index / num_deliveries for index in range(1, num_deliveries)],
        30 * num_deliveries,
    )
    boundaries = df.agg(quantiles.cast("array<string>")).first()[0] or []
    boundary_array = array_literal(boundaries, "string").cast("array<timestamp_ntz>")
    return with_range_index(
        df, [F.col(arrival_col)], [boundary_array], len(boundaries), _DELIVERY_COL
    )
