"""Executor memory reservations for concurrent training jobs.

Spark ML caches a training set and scans all of it for every level of every tree. Jobs that together exceed the
available memory evict each other's cached rows, so every scan has to read them back from disk.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# A cached row holds a bin index per feature, plus objects for its label, weight, residual and latest predictions.
BYTES_PER_FEATURE = 4
BYTES_PER_ROW = 220
# Default fraction of Spark's memory in which cached rows are protected from eviction by shuffles and sorts.
CACHE_MEMORY_FRACTION = 0.5

_reservations: list[int] = []
_memory_released = threading.Condition()


def get_cache_capacity(spark: SparkSession) -> float:
    """Return the number of bytes the application can keep cached."""
    statuses = spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    return CACHE_MEMORY_FRACTION * sum(
        statuses.apply(i)._1() for i in range(statuses.size())
    )


def reserve_training_memory(
    spark: SparkSession, rows: int, features: int
) -> AbstractContextManager[None]:
    """Return a context manager that waits for and reserves the memory Spark ML needs to cache a training set."""
    return room_to_cache(spark, rows * (BYTES_PER_ROW + BYTES_PER_FEATURE * features))


@contextmanager
def room_to_cache(spark: SparkSession, needed: int) -> Iterator[None]:
    """Block until ``needed`` bytes of cache can be reserved. A job that exceeds the total capacity runs alone."""
    with _memory_released:
        _memory_released.wait_for(
            lambda: not _reservations
            or sum(_reservations) + needed <= get_cache_capacity(spark)
        )
        _reservations.append(needed)
    try:
        yield
    finally:
        with _memory_released:
            _reservations.remove(needed)
            _memory_released.notify_all()
