"""Cleaning and data quality queries for the raw event log."""

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.operators import features, profiles, quality
from cohortvalue.operators.cleaning import clean_events_without_dedup
from cohortvalue.operators.window import clean_window_events
from cohortvalue.plans import preparation
from cohortvalue.queries.common_sql import (
    APP_EVENTS_CTE,
    PROFILES_CTE,
    USABLE_LABEL_PREDICATE,
    parse_date_sql,
    nan_to_null_sql,
)
from cohortvalue.queries.inputs import app_events, output_path, table_path
from cohortvalue.sources.schemas import LABELLED_EVENTS_SCHEMA


def clean_event_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the typed, deduplicated event log, dropping rows with a null country or an invalid label."""
    output = output or output_path(spark, data_dir, "clean_log")
    return preparation.write_clean_log(
        spark, table_path(data_dir, "app_events"), output
    )


CLEAN_EVENT_LOG_SQL = f"WITH {APP_EVENTS_CTE} SELECT * FROM clean"


def observation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned events from each mature user's first 15 days."""
    return clean_window_events(app_events(spark, data_dir), labelled=True)


OBSERVATION_WINDOW_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT user_id, event_date, first_event_date, days_since_signup, event_name, country, revenue, first_year_revenue
FROM window_rows
"""


def cleaning_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the rows and users rejected by each cleaning and window rule, and write those rows with the reason."""
    output = output or output_path(spark, data_dir, "removed_events")
    return preparation.audit_cleaning(spark, table_path(data_dir, "app_events"), output)


CLEANING_FUNNEL_SQL = f"""
WITH {APP_EVENTS_CTE},
dated AS (SELECT *, {parse_date_sql("event_date")} AS day, {parse_date_sql("first_event_date")} AS signup FROM distinct_rows),
outcomes AS (
    SELECT user_id, 'repeat' AS outcome FROM (SELECT user_id FROM app_events EXCEPT ALL SELECT user_id FROM dated)
    UNION ALL
    SELECT user_id, CASE WHEN country IS NULL THEN 'no_country'
                         WHEN NOT {USABLE_LABEL_PREDICATE} THEN 'bad_label'
                         WHEN day IS NULL OR signup IS NULL THEN 'bad_date'
                         WHEN signup > (SELECT max(event_date) FROM clean) - 15 THEN 'immature'
                         WHEN day - signup NOT BETWEEN 0 AND 14 THEN 'outside_window'
                         ELSE 'kept' END
    FROM dated
)
SELECT outcome, count(user_id) AS row_count, count(DISTINCT user_id) AS users
FROM (SELECT unnest(['repeat', 'no_country', 'bad_label', 'bad_date', 'immature', 'outside_window', 'kept']) AS outcome)
LEFT JOIN outcomes USING (outcome) GROUP BY outcome
"""


def event_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw column's data type and missing value count, plus the total and duplicate row counts."""
    return quality.column_profile(app_events(spark, data_dir))


EVENT_LOG_PROFILE_SQL = f"WITH {APP_EVENTS_CTE} " + " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
           count(*) - count({nan_to_null_sql(field.name) if "revenue" in field.name else field.name}) AS missing_count,
           count(*) AS row_count, count(*) - (SELECT count(*) FROM distinct_rows) AS repeated_rows
    FROM app_events
    """ for field in LABELLED_EVENTS_SCHEMA)


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user counts, row counts and label sums for negative, near-zero or otherwise invalid first-year revenue."""
    return quality.label_audit(app_events(spark, data_dir))


LABEL_AUDIT_SQL = f"WITH {APP_EVENTS_CTE} " + " UNION ALL ".join(
    f"""
    SELECT '{finding}' AS finding, count(DISTINCT user_id) AS users, count(*) AS row_count,
           coalesce(sum(first_year_revenue), 0) AS label_sum
    FROM distinct_rows WHERE country IS NOT NULL AND {condition}
    """
    for finding, condition in {
        "negative": "first_year_revenue < 0",
        "tiny": "first_year_revenue > 0 AND first_year_revenue < 0.001",
        "dropped": f"NOT {USABLE_LABEL_PREDICATE}",
    }.items()
)


def user_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with conflicting signup dates, countries or labels, which feature engineering assumes are constant."""
    return quality.find_attribute_conflicts(app_events(spark, data_dir))


USER_ATTRIBUTE_CONFLICTS_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT user_id, count(DISTINCT first_event_date) AS signup_dates, count(DISTINCT country) AS countries,
       count(DISTINCT first_year_revenue) AS labels, count(*) AS row_count
FROM clean GROUP BY user_id HAVING greatest(signup_dates, countries, labels) > 1
"""


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per user, operating system and country from the full cleaned log, with first-year revenue."""
    return profiles.user_profiles(
        clean_events_without_dedup(app_events(spark, data_dir), labelled=True)
    )


USER_DIMENSION_SQL = f"WITH {PROFILES_CTE} SELECT * FROM profiles"


def user_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observation window events per user and event name, including names the model does not use."""
    return features.event_counts(observation_window(spark, data_dir))


USER_EVENT_COUNTS_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT user_id, event_name, count(*) AS freq FROM window_rows WHERE event_name IS NOT NULL GROUP BY ALL
"""
