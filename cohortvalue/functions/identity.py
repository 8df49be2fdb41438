"""Compact keys and hashes for values that are only compared for equality."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

_DIGEST_BYTES = 32


def compact_text(text: Column) -> Column:
    """Return a binary equality key: the text itself if it is under 32 bytes, otherwise its SHA-256 digest."""
    return F.when(F.octet_length(text) < _DIGEST_BYTES, text.cast("binary")).otherwise(
        _sha256(text)
    )


def row_digest(fields: Iterable[StructField]) -> Column:
    """Return the SHA-256 digest of the given columns.

    Length prefixes prevent collisions between nulls, empty strings and values that contain the separator.
    """
    string_cols = [_cast_to_string(field) for field in fields]
    prefixed_cols = [
        F.concat_ws(":", F.octet_length(col).cast("string"), col) for col in string_cols
    ]
    return _sha256(F.concat_ws("|", *prefixed_cols))


def _cast_to_string(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        # Adding zero normalizes -0.0 to 0.0, matching Spark's grouping semantics.
        value = value + 0.0
    return value.cast("string")


def _sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))
