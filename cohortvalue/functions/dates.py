"""Date and timestamp parsing and arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_MICROSECONDS_PER_DAY = 86_400_000_000
_MIN_EPOCH_NANOSECONDS = 10**17


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if invalid. A plain cast would also accept ``2024-1-5``."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def timestamp_from_nanoseconds(epoch_nanos: Column) -> Column:
    """Convert epoch nanoseconds, as stored by pandas, to a timestamp.

    Values too small to be plausible epoch nanoseconds, such as 20240105, raise an error.
    """
    since_epoch = F.make_dt_interval(
        secs=F.floor(epoch_nanos.cast("decimal(19, 0)") / 10**9, 6)
    )
    error = F.raise_error(
        F.format_string("%s is not a time in nanoseconds", epoch_nanos)
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.when(F.abs(epoch_nanos) < _MIN_EPOCH_NANOSECONDS, error).otherwise(
        epoch + since_epoch
    )


def elapsed_days(start: Column, end: Column) -> Column:
    """Count the 24-hour periods between two timestamps, rounded down: one hour before ``start`` is day -1."""
    return F.floor(
        F.timestamp_diff("MICROSECOND", start, end) / _MICROSECONDS_PER_DAY
    ).cast("int")


def days(num_days: int) -> Column:
    """Return a day interval that preserves the type of the date or timestamp it is added to."""
    return F.expr(f"INTERVAL '{num_days:d}' DAY")
