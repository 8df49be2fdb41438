"""Early-behaviour features, one row per user.

Events are aggregated into a fixed-size *activity summary*. Summaries are mergeable, so Spark can combine them map-side
and incremental jobs can merge a new batch into stored state. Features are a projection of the summary.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import (
    COUNTRY,
    DAYS_SINCE_SIGNUP,
    EARLY_REVENUE,
    EVENT_DATE,
    EVENT_NAME,
    LABEL,
    REVENUE,
    SIGNUP_DATE,
    USER_ID,
)
from cohortvalue.functions import activity
from cohortvalue.operators.window import clean_window_events
from cohortvalue.settings import DEFAULT_SPEC, FeatureSpec

FIRST_EVENT = "first_event"
ACTIVE_DAY_MASK = "active_day_mask"


def compute_partial_summaries(
    events_df: DataFrame,
    spec: FeatureSpec,
    *,
    labelled: bool,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate observed events by user and attributes. Events with a null name count toward revenue, not activity.

    Grouping by the attributes keeps every aggregate fixed-width, so Spark uses hash aggregation and never sorts the
    events. Selecting the earliest attributes does require a sort, but only over the much smaller partial summaries.
    """
    event_name = F.col(EVENT_NAME)
    attribute_cols = (
        [SIGNUP_DATE, COUNTRY, LABEL] if labelled else [SIGNUP_DATE, COUNTRY]
    )
    summaries_df = events_df.groupBy(USER_ID, *attribute_cols).agg(
        F.min(EVENT_DATE).alias(FIRST_EVENT),
        F.bit_or(
            F.when(
                event_name.isNotNull(), activity.day_bitmask(F.col(DAYS_SINCE_SIGNUP))
            )
        ).alias(ACTIVE_DAY_MASK),
        *(
            F.count_if(event_name == event).alias(column)
            for event, column in spec.event_counts.items()
        ),
        F.sum(REVENUE).alias(EARLY_REVENUE),
        *extra,
    )
    return summaries_df.withColumn(
        FIRST_EVENT, F.struct(F.col(FIRST_EVENT).alias(EVENT_DATE), *attribute_cols)
    )


def summary_merge_aggregates(spec: FeatureSpec) -> list[Column]:
    """Return aggregate expressions that merge the summaries of disjoint sets of events."""
    return [
        F.min(FIRST_EVENT).alias(FIRST_EVENT),
        F.bit_or(ACTIVE_DAY_MASK).alias(ACTIVE_DAY_MASK),
        *(
            F.sum(column).alias(column)
            for column in (*spec.event_counts.values(), EARLY_REVENUE)
        ),
    ]


def summarize_user_activity(
    events_df: DataFrame, *, labelled: bool, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Aggregate the events in an observation window into one activity summary per user."""
    return (
        compute_partial_summaries(events_df, spec, labelled=labelled)
        .groupBy(USER_ID)
        .agg(*summary_merge_aggregates(spec))
    )


def build_features_from_activity(
    summaries_df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build features for users with at least one named event. Attributes and any label come from the earliest event."""
    mask = F.col(ACTIVE_DAY_MASK)
    first_event = F.col(FIRST_EVENT)
    labelled = LABEL in summaries_df.schema[FIRST_EVENT].dataType.names
    return summaries_df.filter(mask.isNotNull()).select(
        USER_ID,
        first_event[SIGNUP_DATE].cast("date").alias(SIGNUP_DATE),
        first_event[COUNTRY].alias(COUNTRY),
        *(
            activity.is_active_on(mask, day).alias(column)
            for column, day in spec.day_flags.items()
        ),
        *(
            activity.count_active_days(mask, *interval).alias(column)
            for column, interval in spec.day_counts.items()
        ),
        activity.longest_streak(mask, 1, spec.last_day).alias(spec.longest_streak),
        *(
            _all_events_occurred(events, spec).alias(column)
            for column, events in spec.event_flags.items()
        ),
        *spec.event_counts.values(),
        EARLY_REVENUE,
        *([first_event[LABEL].alias(LABEL)] if labelled else []),
    )


def _all_events_occurred(events: tuple[str, ...], spec: FeatureSpec) -> Column:
    occurred = F.lit(True)
    for event in events:
        occurred &= F.col(spec.event_counts[event]) > 0
    return occurred.cast("int")


def user_features(
    raw: DataFrame,
    *,
    labelled: bool,
    spec: FeatureSpec = DEFAULT_SPEC,
    as_of: date | None = None,
) -> DataFrame:
    """Build the feature table from a raw event log: one row per mature user, with every column in the spec."""
    events_df = clean_window_events(raw, labelled=labelled, spec=spec, as_of=as_of)
    return build_features_from_activity(
        summarize_user_activity(events_df, labelled=labelled, spec=spec), spec
    )


def revenue_pairs(summaries_df: DataFrame) -> DataFrame:
    """Select early and first-year revenue from labelled summaries, including users with no named events."""
    return summaries_df.select(
        USER_ID, EARLY_REVENUE, F.col(FIRST_EVENT)[LABEL].alias(LABEL)
    )


def event_counts(events_df: DataFrame) -> DataFrame:
    """Count events by user and non-null event name, including names not declared in the feature spec."""
    return (
        events_df.filter(F.col(EVENT_NAME).isNotNull())
        .groupBy(USER_ID, EVENT_NAME)
        .agg(F.count("*").alias("freq"))
    )
