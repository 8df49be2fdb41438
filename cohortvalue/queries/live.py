"""Streaming and incremental queries. Each replays a full stored table through its job and returns the final state.

By default, a job writes to a new folder under the persistent output directory. Pass an earlier run's ``folder`` to resume.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.columns import RECEIVED_AT, SETTLED_AT
from cohortvalue.plans import refresh
from cohortvalue.queries import inputs
from cohortvalue.queries.common_sql import (
    APP_EVENTS_CTE,
    CURRENT_LABELS_CTE,
    PREDICTIONS_CTE,
    RETENTION_CTE,
    SCORING_EVENTS_CTE,
)
from cohortvalue.queries.production import resolve_model_path
from cohortvalue.sources.files import new_version_path
from cohortvalue.streaming.events import (
    CleanLog,
    DailyEventRevenue,
    LiveFeaturesJob,
    LiveRetention,
)
from cohortvalue.streaming.replay import replay_table
from cohortvalue.streaming.users import (
    CurrentLabels,
    LiveCohortForecastJob,
    LiveScoringJob,
)
from cohortvalue.streaming.windows import ClosedWindowsJob


def _new_store_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return new_version_path(inputs.output_path(spark, data_dir, f"stores/{name}"))


def stream_clean_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the event stream into a cleaned, typed and deduplicated event log."""
    job = CleanLog(spark, folder or _new_store_path(spark, data_dir, "ingest"))
    return replay_table(inputs.scoring_events(spark, data_dir), job, RECEIVED_AT)


STREAM_CLEAN_EVENTS_SQL = f"WITH {SCORING_EVENTS_CTE} SELECT * FROM clean"


def stream_user_features(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update scoring features from the event stream. The final result matches the batch build."""
    job = LiveFeaturesJob(
        spark, folder or _new_store_path(spark, data_dir, "live_features")
    )
    return replay_table(inputs.scoring_events(spark, data_dir), job, RECEIVED_AT)


STREAM_USER_FEATURES_SQL = f"WITH {SCORING_EVENTS_CTE} SELECT * FROM users"


def stream_closed_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit each user's activity aggregates when their 15-day window closes, and quarantine late events."""
    job = ClosedWindowsJob(
        spark, folder or _new_store_path(spark, data_dir, "closed_windows")
    )
    return replay_table(inputs.scoring_events(spark, data_dir), job, RECEIVED_AT)


STREAM_CLOSED_WINDOWS_SQL = f"""
WITH {SCORING_EVENTS_CTE},
used AS (
    SELECT *, event_date - first_event_date AS day, (first_event_date + 15)::TIMESTAMP AS closes_at
    FROM clean WHERE event_date - first_event_date BETWEEN 0 AND 14
)
SELECT user_id, first_event_date, count(*) AS event_count,
       (count(DISTINCT day) FILTER (day > 0 AND event_name IS NOT NULL))::INT AS total_active_days_14,
       sum(revenue) AS two_week_revenue
FROM used WHERE received_at < closes_at AND closes_at <= (SELECT max(received_at) FROM used) GROUP BY ALL
"""


def stream_cohort_retention(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the retention matrix for new cohorts as their events arrive."""
    job = LiveRetention(
        spark, folder or _new_store_path(spark, data_dir, "live_retention")
    )
    return replay_table(inputs.scoring_events(spark, data_dir), job, RECEIVED_AT)


STREAM_COHORT_RETENTION_SQL = (
    f"WITH {SCORING_EVENTS_CTE}, {RETENTION_CTE} SELECT * FROM retention"
)


def stream_daily_event_revenue(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain event counts, user counts and revenue by date and event name, updating past dates for late events."""
    job = DailyEventRevenue(
        spark, folder or _new_store_path(spark, data_dir, "daily_revenue")
    )
    return replay_table(inputs.scoring_events(spark, data_dir), job, RECEIVED_AT)


STREAM_DAILY_EVENT_REVENUE_SQL = f"""
WITH {SCORING_EVENTS_CTE}
SELECT event_date, event_name, count(*) AS event_count, count(DISTINCT user_id) AS total_users,
       sum(revenue) AS total_revenue
FROM clean WHERE event_date IS NOT NULL AND event_name IS NOT NULL GROUP BY ALL
"""


def stream_score_users(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score feature files with the saved model as they arrive, appending to the prediction table."""
    users = inputs.ready_users(spark, data_dir)
    bundle_path = resolve_model_path(spark, data_dir, model_path)
    return replay_table(
        users,
        LiveScoringJob(
            spark,
            folder or _new_store_path(spark, data_dir, "live_scores"),
            bundle_path,
        ),
    )


def stream_cohort_predictions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update each cohort's mean predicted LTV as user scores arrive."""
    job = LiveCohortForecastJob(
        spark, folder or _new_store_path(spark, data_dir, "live_cohorts")
    )
    return replay_table(
        inputs.model_scores(spark, data_dir), job, prepare=inputs.as_predictions
    )


STREAM_COHORT_PREDICTIONS_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT first_event_date, count(*) AS users, avg(predicted_ltv) AS avg_cohort_predicted_ltv
FROM predictions WHERE first_event_date IS NOT NULL GROUP BY 1
"""


def merge_settled_labels(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the latest label per user from billing reports, handling corrections, duplicates and late arrivals."""
    job = CurrentLabels(spark, folder or _new_store_path(spark, data_dir, "labels"))
    return replay_table(inputs.settled_labels(spark, data_dir), job, SETTLED_AT)


MERGE_SETTLED_LABELS_SQL = f"WITH {CURRENT_LABELS_CTE} SELECT * FROM current_labels"


def refresh_user_features(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge labelled events into the stored training features in monthly batches. The result matches a full rebuild."""
    events_path = inputs.table_path(data_dir, "app_events")
    store_path = folder or _new_store_path(spark, data_dir, "features")
    return refresh.refresh_features(spark, events_path, store_path)


REFRESH_USER_FEATURES_SQL = f"WITH {APP_EVENTS_CTE} SELECT * FROM users"


def refresh_predictions(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """After each monthly batch of events, score only changed or newly mature users and upsert their predictions."""
    events_path = inputs.table_path(data_dir, "scoring_events")
    store_path = folder or _new_store_path(spark, data_dir, "predictions")
    return refresh.refresh_predictions(
        spark, resolve_model_path(spark, data_dir, model_path), events_path, store_path
    )
