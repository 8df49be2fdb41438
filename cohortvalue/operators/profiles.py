"""User profiles and activity summaries over the full cleaned event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import (
    COUNTRY,
    EVENT_DATE,
    EVENT_NAME,
    LABEL,
    REVENUE,
    OPERATING_SYSTEM,
    USER_ID,
)
from cohortvalue.operators.lookup import LookupTable
from cohortvalue.sources.workspace import materialize

# Countries below this share of users are bucketed into a single category.
RARE_SHARE_THRESHOLD = 0.009
RARE_CATEGORY_LABEL = "Other"


def user_profiles(events_df: DataFrame) -> DataFrame:
    """Return one row per user, non-null OS and country in a parsed event log, with its earliest event's label."""
    earliest_event = F.min(
        F.struct(F.col(EVENT_DATE).isNull().alias("undated"), EVENT_DATE, LABEL)
    )
    # min() over a struct forces a sort aggregate, so reduce the events with a hash aggregate first.
    by_label = events_df.filter(F.col(OPERATING_SYSTEM).isNotNull()).groupBy(
        USER_ID, OPERATING_SYSTEM, COUNTRY, LABEL
    )
    first_dates_df = by_label.agg(F.min(EVENT_DATE).alias(EVENT_DATE))
    return first_dates_df.groupBy(USER_ID, OPERATING_SYSTEM, COUNTRY).agg(
        earliest_event[LABEL].alias(LABEL)
    )


def category_shares(events_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Count cleaned events by OS and by name, and profiles by country, with each category's share of its dimension."""
    event_categories_df = events_df.unpivot(
        [], [OPERATING_SYSTEM, EVENT_NAME], "dimension", "category"
    )
    profile_categories_df = profiles_df.select(
        F.lit(COUNTRY).alias("dimension"), F.col(COUNTRY).alias("category")
    )
    non_null_df = event_categories_df.unionByName(profile_categories_df).filter(
        F.col("category").isNotNull()
    )
    counts_df = materialize(
        non_null_df.groupBy("dimension", "category").agg(F.count("*").alias("n"))
    )
    dimension_totals_df = counts_df.groupBy("dimension").agg(F.sum("n").alias("total"))
    joined_df = counts_df.join(F.broadcast(dimension_totals_df), "dimension")
    return joined_df.select(
        "dimension", "category", "n", (F.col("n") / F.col("total")).alias("share")
    )


def bucket_rare_categories(
    df: DataFrame,
    column: str,
    min_share: float = RARE_SHARE_THRESHOLD,
    weight: str | None = None,
) -> DataFrame:
    """Add ``<column>_share`` (the category's share of rows) and ``<column>_clean`` (rare categories bucketed).

    ``weight`` names an optional column of frequency weights. ``df`` is scanned twice.
    """
    by_category = df.filter(F.col(column).isNotNull()).groupBy(column)
    counts_df = materialize(
        by_category.agg((F.sum(weight) if weight else F.count("*")).alias("_size"))
    )
    share = F.col("_size") / F.lit(counts_df.agg(F.sum("_size")).first()[0])
    bucketed_category = F.when(share < min_share, RARE_CATEGORY_LABEL).otherwise(
        F.col(column)
    )
    joined_df = LookupTable.of(counts_df, [column]).join(df)
    return joined_df.select(
        *df.columns,
        share.alias(f"{column}_share"),
        bucketed_category.alias(f"{column}_clean"),
    )


def event_revenue(events_df: DataFrame) -> DataFrame:
    """Return distinct users and net revenue per event name in a cleaned event log."""
    by_event_name = events_df.filter(F.col(EVENT_NAME).isNotNull()).groupBy(EVENT_NAME)
    return by_event_name.agg(
        F.count_distinct(USER_ID).alias("total_users"),
        F.sum(REVENUE).alias("total_revenue"),
    )
