"""Parquet tables that are written incrementally, one numbered batch at a time.

Each batch has its own directory, which is committed once Spark writes its success marker. Rewriting a batch overwrites
only that directory, so a job interrupted at any point can retry its last batch without losing or duplicating rows, and
write cost scales with the size of the batch rather than the table.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortvalue.sources import files
from cohortvalue.sources.tables import SUCCESS_MARKER, overwrite_table, create_local_df

BATCH_COL = "_batch"
COMPACTION_INTERVAL = 16

_CHANGES, _SNAPSHOT = "changes", "snapshot"
_METADATA_FILE = "_note.json"
_PARTITION_COL = "part"
_TOMBSTONE_COL = "_withdrawn"


class BatchTable:
    """A table stored as batches. If ``fold`` is set, it compacts them into a snapshot every ``compact_every`` batches.

    If ``part_by`` names a numeric or date column, each directory is partitioned by it, and a writer can read
    individual partitions.

    Directories superseded by a snapshot are retained until the next compaction, for in-flight readers. The table then
    deletes those it created; ``obsolete_folders`` lists any left by earlier runs, for the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = COMPACTION_INTERVAL,
        part_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.fold = fold
        self.compact_every = compact_every
        self.part_by = part_by
        self._schema: StructType | None = None
        self._made = files.DirectoryTracker(spark)

    def write(self, rows: DataFrame, batch: int) -> None:
        """Write a batch. Batch IDs must be consecutive; repeating the latest ID overwrites that batch."""
        if self.holds(batch + 1):
            raise ValueError(
                f"{self.path} already holds batch {batch + 1}, which is later than batch {batch}"
            )
        rows = rows.withColumn(BATCH_COL, F.lit(batch).cast("long"))
        self._schema = rows.schema
        if (
            self.fold
            and len(self._current_folders()) > self.compact_every
            and not self.holds(batch)
        ):
            self._made.remove(self.obsolete_folders())
            self._write_folder(
                self.fold(self.entries()), self._folder(batch - 1, _SNAPSHOT)
            )
        self._write_folder(rows, self._folder(batch))

    def holds(self, batch: int) -> bool:
        return files.exists(self.spark, f"{self._folder(batch)}/{SUCCESS_MARKER}")

    def entries(
        self, parts: Collection[object] | None = None, batch: int | None = None
    ) -> DataFrame:
        """Return the stored rows with their batch ID in ``_batch``, optionally limited to some partitions or a batch."""
        paths = (
            [self._folder(batch)]
            if batch is not None
            else [f"{self.path}/{n}" for n in self._current_folders()]
        )
        if not paths:
            raise FileNotFoundError(f"{self.path} holds no finished batch")
        if parts is not None:
            partition_paths = (
                f"{path}/{_PARTITION_COL}={partition}"
                for path in paths
                for partition in parts
            )
            paths = [path for path in partition_paths if files.exists(self.spark, path)]
        if not paths:
            return create_local_df(self.spark, [], self._schema)
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*paths, recursiveFileLookup=True)

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return (self.fold(self.entries()) if self.fold else self.entries()).drop(
            BATCH_COL
        )

    def write_note(self, batch: int, metadata: dict) -> None:
        """Store metadata with a newly written batch so that the next batch does not have to recompute it."""
        files.write_text(
            self.spark, f"{self._folder(batch)}/{_METADATA_FILE}", json.dumps(metadata)
        )

    def note_before(self, batch: int) -> dict:
        """Return the previous batch's metadata, or an empty dict for the first batch."""
        return (
            json.loads(
                files.read_text(
                    self.spark, f"{self._folder(batch - 1)}/{_METADATA_FILE}"
                )
            )
            if batch
            else {}
        )

    def obsolete_folders(self) -> list[str]:
        """Return the paths that the table no longer reads."""
        active_dirs = self._current_folders()
        return [
            f"{self.path}/{name}"
            for name in self._finished_folders()
            if name < active_dirs[-1]
        ]

    def _folder(self, batch: int, kind: str = _CHANGES) -> str:
        return f"{self.path}/{batch:012d}-{kind}"

    def _write_folder(self, rows: DataFrame, folder: str) -> None:
        self._made.make(folder)
        if self.part_by:
            overwrite_table(
                rows.withColumn(_PARTITION_COL, F.col(self.part_by)).hint(
                    "rebalance", _PARTITION_COL
                ),
                folder,
                [_PARTITION_COL],
            )
        else:
            overwrite_table(rows, folder)

    def _finished_folders(self) -> Iterator[str]:
        return files.list_committed_dirs(self.spark, self.path, SUCCESS_MARKER)

    def _current_folders(self) -> list[str]:
        """List the batch directories since the latest snapshot, newest first, followed by that snapshot."""
        active_dirs = []
        for name in self._finished_folders():
            active_dirs.append(name)
            if name.endswith(_SNAPSHOT):
                break
        return active_dirs


class KeyedTable(BatchTable):
    """A table with one row per key. Writing a batch upserts its rows; keys must be unique within a batch.

    Filters on the key columns of ``read()`` are pushed down to the scan, so only matching keys are deduplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = COMPACTION_INTERVAL,
    ) -> None:
        super().__init__(spark, path, self._newest_rows, compact_every)
        self.keys = list(keys)

    def replace(self, keys_df: DataFrame, rows: DataFrame, batch: int) -> None:
        """Write a batch for the given distinct keys, upserting those found in ``rows`` and tombstoning the rest."""
        joined_df = keys_df.join(
            rows.withColumn(_TOMBSTONE_COL, F.lit(False)), self.keys, "left"
        )
        self.write(
            joined_df.select(
                *rows.columns, F.col(_TOMBSTONE_COL).isNull().alias(_TOMBSTONE_COL)
            ),
            batch,
        )

    def read(self) -> DataFrame:
        return super().read().drop(_TOMBSTONE_COL)

    def _newest_rows(self, entries_df: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(BATCH_COL))
        )
        latest_df = (
            entries_df.withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )
        return (
            latest_df.filter(~F.col(_TOMBSTONE_COL))
            if _TOMBSTONE_COL in entries_df.columns
            else latest_df
        )
