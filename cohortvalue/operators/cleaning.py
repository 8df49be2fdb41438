"""Filtering, deduplication and type normalization for raw event logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from cohortvalue.columns import COUNTRY, EVENT_DATE, LABEL, REVENUE, SIGNUP_DATE
from cohortvalue.functions.dates import parse_date
from cohortvalue.functions.identity import compact_text
from cohortvalue.functions.numeric import nan_to_null
from cohortvalue.functions.value import is_usable_label


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return df.withColumns({name: nan_to_null(F.col(name)) for name in float_cols})


def filter_valid_events(raw_df: DataFrame, *, labelled: bool) -> DataFrame:
    """Keep rows that have a country and, if ``labelled``, a usable label. NaNs are replaced with null."""
    is_valid = F.col(COUNTRY).isNotNull()
    if labelled:
        is_valid &= is_usable_label(F.col(LABEL))
    return replace_nan_with_null(raw_df.filter(is_valid))


def dedup_key_columns(df: DataFrame, verbatim: Sequence[str]) -> list[Column]:
    """Return the full-row deduplication key, compacting string columns not in ``verbatim`` to at most 32 bytes."""
    return [
        (
            compact_text(F.col(field.name)).alias(field.name)
            if isinstance(field.dataType, StringType) and field.name not in verbatim
            else F.col(field.name)
        )
        for field in df.schema
    ]


def deduplicate_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate on all columns, then select ``columns``.

    The shuffle key is the whole row, so very active users do not cause skew and duplicates are combined map-side.
    Free-text columns that are not selected are shuffled as digests.
    """
    columns = columns or df.columns
    return df.select(*dedup_key_columns(df, columns)).distinct().select(*columns)


def with_parsed_dates(events_df: DataFrame) -> DataFrame:
    """Parse string-typed date columns. Unparseable values become null."""
    string_date_cols = [
        name
        for name, dtype in events_df.dtypes
        if name in (EVENT_DATE, SIGNUP_DATE) and dtype == "string"
    ]
    return events_df.withColumns(
        {name: parse_date(F.col(name)) for name in string_date_cols}
    )


def with_filled_revenue(events_df: DataFrame) -> DataFrame:
    """Fill missing revenue with 0 if the column is present."""
    return (
        events_df.fillna(0.0, [REVENUE]) if REVENUE in events_df.columns else events_df
    )


def normalize_events(events_df: DataFrame) -> DataFrame:
    """Parse dates and fill missing revenue. Deduplicate first, since this can make distinct raw rows equal."""
    return with_filled_revenue(with_parsed_dates(events_df))


def clean_events(
    raw_df: DataFrame, *, labelled: bool, columns: Sequence[str] | None = None
) -> DataFrame:
    """Filter, deduplicate and normalize raw events. Selecting fewer ``columns`` reduces the shuffle size."""
    return normalize_events(
        deduplicate_rows(filter_valid_events(raw_df, labelled=labelled), columns)
    )


def clean_events_without_dedup(raw_df: DataFrame, *, labelled: bool) -> DataFrame:
    """Clean events without the deduplication shuffle, for duplicate-insensitive aggregates (min, max, distinct count)."""
    return normalize_events(filter_valid_events(raw_df, labelled=labelled))
