"""Shared Spark helpers for corpus operators: column expressions, bounded sampling and shipping code to executors."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortvalue.operators.lookup import fits_broadcast
from cohortvalue.sources import files
from cohortvalue.sources.workspace import create_scratch_dir, stage_table

DOC_ID = "doc_id"
TEXT = "text"
BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_PACKAGE_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"
_SAMPLE_HASH_RANGE = 2**62
_package_upload_lock = threading.Lock()


def sanitize_text(column: str = TEXT) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check fold membership by the CRC-32 of the document id. A null id is in every fold, so it is never trained on."""
    return F.coalesce(
        F.crc32(F.col(DOC_ID).cast("string")) % num_folds == fold, F.lit(True)
    )


def temp_column_name() -> str:
    """Return a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def draw(*keys: str | Column) -> Column:
    """Return a deterministic pseudo-random number for each key."""
    return F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(_SAMPLE_HASH_RANGE))


def is_sampled(sample_size: int, total: int, *keys: str | Column) -> Column:
    """Return a predicate for the rows with the smallest hashes, oversampling ``sample_size`` of ``total`` rows."""
    return draw(*keys) < min(
        _SAMPLE_HASH_RANGE, _SAMPLE_HASH_RANGE * (2 * sample_size + 20) // max(total, 1)
    )


def bounded_sample(
    df: DataFrame, limit: int, *keys: str, total: int | None = None
) -> DataFrame:
    """Sample up to ``limit`` rows uniformly by key, regardless of partitioning. Pass ``total`` to skip a count."""
    return (
        df.filter(is_sampled(limit, total or df.count(), *keys))
        .orderBy(draw(*keys))
        .limit(limit)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table of scalars if it fits, so a join does not shuffle the other side's texts."""
    return F.broadcast(df) if fits_broadcast(df) else df


def materialize_and_deduplicate(joined_df: DataFrame, label: str) -> DataFrame:
    """Deduplicate a join result. It is staged first, as aggregating directly stops Spark from splitting skewed keys."""
    return stage_table(stage_table(joined_df, label).distinct(), label)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object whose class is defined in this package. The caller is responsible for limiting its size."""
    configure_session(spark)
    return spark.sparkContext.broadcast(value)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that depends on this package."""
    configure_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def configure_session(spark: SparkSession) -> None:
    """Configure a session for tasks that use this package.

    Spark sizes Arrow batches for narrow rows. Texts are processed in slices anyway, so a small limit is set unless the
    session already has one. This avoids holding several copies of a large batch in executor memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application. If it was loaded from an archive, they have it."""
    context = spark.sparkContext
    with _package_upload_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_PACKAGE_ARCHIVE_NAME) for name in context.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{create_scratch_dir(spark, 'code')}/{_PACKAGE_ARCHIVE_NAME}"
        files.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(files.qualify_path(spark, path))
