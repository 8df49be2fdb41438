"""Base class and helpers for streaming jobs: table and checkpoint locations, and query lifecycle management."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cohortvalue.sources.workspace import is_local_mode

# Unless the session overrides these, state is kept in RocksDB on executor disks, with changelog checkpointing.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DEFAULT_BATCH_BYTES = 64 * 2**30

# By default, Spark ignores files over a week older than the newest one, which would skip a delivery moved in late.
_MAX_FILE_AGE = "36500d"
_start_lock = Lock()


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    batch_bytes: int | None = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from a directory, oldest first, with at most ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(input_dir)


class StreamJob(ABC):
    """Updates tables under ``folder`` from a stream. Restarting with the same ``folder`` resumes from its checkpoints."""

    # Whether the result depends on rows arriving in chronological order.
    needs_order = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the main output table."""

    def start(
        self, stream_df: DataFrame, **trigger_options: str | bool
    ) -> list[StreamingQuery]:
        """Start the queries, passing any ``trigger_options`` to ``DataStreamWriter.trigger``."""
        writers = self.writers(stream_df)
        defaults = dict(STATE_STORE_DEFAULTS)
        if is_local_mode(self.spark):
            # Each shuffle partition has its own state store, and AQE does not coalesce streaming partitions.
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with _temporary_session_defaults(self.spark, defaults):
            return [
                (
                    writer.trigger(**trigger_options) if trigger_options else writer
                ).start(checkpointLocation=f"{self.folder}/checkpoints/{name}")
                for name, writer in writers.items()
            ]

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the main output table."""
        with running(self.start(stream_df, availableNow=True)) as queries:
            for query in queries:
                query.awaitTermination()
        return self.result()


@contextmanager
def running(queries: list[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Yield the queries and stop them on exit, even if an exception is raised."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query keeps a copy of the session config it started with."""
    with _start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
