"""Filter events to the observation window: the first days after signup, for users whose window is complete."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import (
    COUNTRY,
    DAYS_SINCE_SIGNUP,
    EVENT_DATE,
    EVENT_NAME,
    LABEL,
    REVENUE,
    SIGNUP_DATE,
    USER_ID,
)
from cohortvalue.functions.dates import days, elapsed_days
from cohortvalue.operators.cleaning import (
    deduplicate_rows,
    filter_valid_events,
    with_filled_revenue,
    with_parsed_dates,
)
from cohortvalue.settings import DEFAULT_SPEC, FeatureSpec


def with_days_since_signup(events: DataFrame, *, from_text: bool = True) -> DataFrame:
    """Add the days since signup: calendar days for dates, elapsed 24-hour periods for timestamps.

    Pass ``from_text=False`` if the dates were not parsed from strings, to allow predicate pushdown on them.
    """
    dtypes = dict(events.dtypes)
    if dtypes[SIGNUP_DATE] == dtypes[EVENT_DATE] == "date":
        days_since_signup = F.datediff(EVENT_DATE, SIGNUP_DATE)
    else:
        days_since_signup = elapsed_days(F.col(SIGNUP_DATE), F.col(EVENT_DATE))
    if not from_text:
        return events.withColumn(DAYS_SINCE_SIGNUP, days_since_signup)
    # Catalyst would inline the date parsing into every downstream filter. It does not push these filters through a
    # generator, so passing the dates through one parses them only once, which nearly halves the cost of the scan.
    other_columns = events.drop(EVENT_DATE, SIGNUP_DATE).columns
    parsed_events = events.select(
        *other_columns, F.inline(F.array(F.struct(EVENT_DATE, SIGNUP_DATE)))
    )
    return parsed_events.select(
        *events.columns, days_since_signup.alias(DAYS_SINCE_SIGNUP)
    )


def in_window(spec: FeatureSpec) -> Column:
    """Return whether an event falls within the observation window."""
    return F.col(DAYS_SINCE_SIGNUP).between(0, spec.last_day)


def is_mature(as_of: Column | date | None, spec: FeatureSpec) -> Column:
    """Return whether the signup date is at least a full window before ``as_of``. Always false if ``as_of`` is None."""
    if as_of is None:
        return F.lit(False)
    return F.col(SIGNUP_DATE) <= F.lit(as_of) - days(spec.window_days)


def latest_event_date(events: DataFrame) -> Column:
    """Return the latest event date of a parsed log as a scalar subquery."""
    return events.agg(F.max(EVENT_DATE)).scalar()


def filter_observation_window(
    events: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
    as_of: date | None = None,
    *,
    from_text: bool = True,
) -> DataFrame:
    """Add days since signup and keep the in-window events of users mature at ``as_of`` (default: latest event date)."""
    maturity_filter = is_mature(as_of or latest_event_date(events), spec)
    return with_days_since_signup(events, from_text=from_text).filter(
        in_window(spec) & maturity_filter
    )


def clean_window_events(
    raw_df: DataFrame,
    *,
    labelled: bool,
    spec: FeatureSpec = DEFAULT_SPEC,
    as_of: date | None = None,
) -> DataFrame:
    """Return the cleaned events of a raw log that fall within the observation window.

    Equivalent to cleaning and then filtering, but filters first so that only in-window rows are shuffled. Parsing
    dates before deduplication is safe because a valid date has only one string representation. With ``as_of``, the
    signup date filter is pushed down to the scan.
    """
    valid_df = filter_valid_events(raw_df, labelled=labelled)
    from_text = dict(raw_df.dtypes)[SIGNUP_DATE] == "string"
    if as_of and from_text:
        # Valid date strings sort chronologically, so they can be compared without parsing.
        valid_df = valid_df.filter(
            F.col(SIGNUP_DATE) <= (as_of - timedelta(spec.window_days)).isoformat()
        )
    window_events = filter_observation_window(
        with_parsed_dates(valid_df), spec, as_of, from_text=from_text
    )
    columns = [
        USER_ID,
        EVENT_DATE,
        SIGNUP_DATE,
        DAYS_SINCE_SIGNUP,
        EVENT_NAME,
        COUNTRY,
        REVENUE,
    ] + ([LABEL] if labelled else [])
    return with_filled_revenue(deduplicate_rows(window_events, columns))
