"""Activity bitmask expressions: bit ``d`` is set if the user was active on day ``d``.

Masks are aggregated with ``bit_or``, so any number of events reduces to eight bytes before a shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_bitmask(day: Column) -> Column:
    """Return a bitmask with only the bit for ``day`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), day)


def is_active_on(mask: Column, day: int) -> Column:
    """Return 1 if the user was active on ``day``, otherwise 0."""
    return F.getbit(mask, F.lit(day)).cast("int")


def count_active_days(mask: Column, start_day: int, end_day: int) -> Column:
    """Count the active days from ``start_day`` to ``end_day``, inclusive."""
    return F.bit_count(_mask_day_range(mask, start_day, end_day))


def longest_streak(mask: Column, start_day: int, end_day: int) -> Column:
    """Return the length of the longest run of active days from ``start_day`` to ``end_day``, inclusive.

    ``array_max`` finds the longest run because longer strings of ones sort after shorter ones.
    """
    return F.length(
        F.array_max(F.split(F.bin(_mask_day_range(mask, start_day, end_day)), "0"))
    )


def _mask_day_range(mask: Column, start_day: int, end_day: int) -> Column:
    return mask.bitwiseAND((1 << (end_day + 1)) - (1 << start_day))
