"""Reports on signup cohorts."""

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.operators import cohorts
from cohortvalue.operators.cleaning import clean_events_without_dedup
from cohortvalue.operators.features import user_features
from cohortvalue.operators.window import clean_window_events, filter_observation_window
from cohortvalue.queries.common_sql import APP_EVENTS_CTE, RETENTION_CTE
from cohortvalue.queries.inputs import app_events


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate user counts, engagement and revenue of mature users by signup date."""
    return cohorts.summarize_cohorts(
        user_features(app_events(spark, data_dir), labelled=True)
    )


COHORT_SUMMARY_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT first_event_date, count(*) AS users, count(*) FILTER (first_year_revenue > 0) AS payers,
       avg(total_active_days_14) AS avg_active_days, sum(two_week_revenue) AS two_week_revenue,
       avg(first_year_revenue) AS avg_first_year_revenue
FROM users GROUP BY first_event_date
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each signup cohort that is active on each of its first 15 days."""
    return cohorts.retention(
        filter_observation_window(
            clean_events_without_dedup(app_events(spark, data_dir), labelled=True)
        )
    )


COHORT_RETENTION_SQL = f"WITH {APP_EVENTS_CTE}, {RETENTION_CTE} SELECT * FROM retention"


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily retention across cohorts into a single 15-day curve."""
    return cohorts.retention_curve(cohort_retention(spark, data_dir))


RETENTION_CURVE_SQL = f"""
WITH {APP_EVENTS_CTE}, {RETENTION_CTE}
SELECT days_since_signup, count(*) AS cohorts, avg(retention_rate) AS avg_retention FROM retention GROUP BY 1
"""


def cohort_revenue_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signup cohort's cumulative revenue over its first 15 days, at the grain of ``cohort_retention``."""
    return cohorts.compute_revenue_curves(
        clean_window_events(app_events(spark, data_dir), labelled=True)
    )


COHORT_REVENUE_CURVES_SQL = f"""
WITH {APP_EVENTS_CTE}, {RETENTION_CTE},
daily AS (SELECT first_event_date, days_since_signup, sum(revenue) AS revenue FROM window_rows GROUP BY ALL)
SELECT first_event_date, days_since_signup,
       sum(coalesce(revenue, 0)) OVER (PARTITION BY first_event_date ORDER BY days_since_signup) AS cum_revenue,
       cohort_size, cum_revenue / cohort_size AS cum_revenue_per_user
FROM retention LEFT JOIN daily USING (first_event_date, days_since_signup)
"""
