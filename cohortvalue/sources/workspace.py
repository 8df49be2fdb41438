"""The shared checkpoint directory, where intermediate results survive executor loss, and the output directory."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.sources import files
from cohortvalue.sources.tables import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.cohortvalue.output.dir"

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_setup_lock = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(_LOCAL_MASTER_PATTERN.fullmatch(spark.sparkContext.master))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``, made ready for ``checkpoint()``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _setup_lock:
        if context.getCheckpointDir() is None:
            if not configured_dir and not is_local_mode(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            context.setCheckpointDir(configured_dir or _create_local_temp_dir(spark))
    return configured_dir or context.getCheckpointDir()


def _create_local_temp_dir(spark: SparkSession) -> str:
    temp_dir = f"file:{tempfile.gettempdir()}/cohortvalue-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, temp_dir)
    return temp_dir


def get_output_dir(spark: SparkSession) -> str:
    """Return the directory for persistent models and tables: ``spark.cohortvalue.output.dir``, or a warehouse path."""
    default_dir = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/cohortvalue"
    return spark.conf.get(OUTPUT_DIR_KEY, default_dir).rstrip("/")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory that is owned by this application and deleted when it exits."""
    app_dir = f"{ensure_checkpoint_dir(spark).rstrip('/')}/cohortvalue-{spark.sparkContext.applicationId}"
    scratch_dir = f"{app_dir}/{purpose}-{uuid.uuid4().hex[:12]}"
    files.make_temporary_folder(spark, scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame so that multiple passes do not recompute it."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_table(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a wide DataFrame as Parquet, so that later passes get column pruning and predicate pushdown."""
    return write_table(
        rows, f"{create_scratch_dir(rows.sparkSession, purpose)}/rows", partition_by
    )
