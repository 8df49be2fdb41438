"""Exploratory analysis job: build all reports for a raw, labelled log, and the feature table used by experiments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortvalue.columns import (
    COUNTRY,
    EARLY_REVENUE,
    EVENT_DATE,
    EVENT_NAME,
    LABEL,
    REVENUE,
    SIGNUP_DATE,
    OPERATING_SYSTEM,
    USER_ID,
)
from cohortvalue.functions.value import is_payer
from cohortvalue.operators import (
    cohorts,
    correlation,
    distributions,
    features,
    profiles,
    quality,
    targets,
)
from cohortvalue.operators.cleaning import clean_events
from cohortvalue.operators.window import filter_observation_window
from cohortvalue.session import run_concurrently
from cohortvalue.settings import DEFAULT_SPEC, FeatureSpec
from cohortvalue.sources.tables import read_event_log, write_reports, write_table
from cohortvalue.sources.workspace import stage_table

FEATURE_TABLE = "user_features"
PROFILE_TABLE = "user_profiles"


def run_exploration(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write the reports and the feature table under ``output_dir`` and return one row of summary statistics.

    The log is deduplicated and staged once. All reports on clean data read that copy or user tables derived from it.
    """
    raw_df = read_event_log(spark, log_path, labelled=True, needs=[OPERATING_SYSTEM])
    columns = [
        USER_ID,
        EVENT_DATE,
        SIGNUP_DATE,
        EVENT_NAME,
        COUNTRY,
        OPERATING_SYSTEM,
        REVENUE,
        LABEL,
    ]
    events = stage_table(
        clean_events(raw_df, labelled=True, columns=columns), "clean-events"
    )
    window_events = filter_observation_window(
        events, spec, as_of=events.agg(F.max(EVENT_DATE)).first()[0]
    )
    activity, profiles_df = run_concurrently(
        spark,
        [
            partial(
                stage_table,
                features.summarize_user_activity(
                    window_events, labelled=True, spec=spec
                ),
                "activity",
            ),
            partial(
                write_table,
                profiles.user_profiles(events),
                f"{output_dir}/{PROFILE_TABLE}",
            ),
        ],
    )
    features_df = features.build_features_from_activity(activity, spec)
    caps = targets.compute_study_caps(features_df)
    users = targets.with_study_targets(features_df, caps)

    reports = {
        "revenue_box_by_country": lambda: distributions.compute_payer_box_stats_by_country(
            profiles_df
        ),
        "revenue_box_by_os": lambda: distributions.compute_payer_box_stats_by_os(
            profiles_df
        ),
        "revenue_box_by_event": lambda: distributions.compute_box_stats_by_event(
            users, spec
        ),
        "event_count_summary": lambda: distributions.describe_event_counts(users, spec),
        "revenue_concentration": lambda: distributions.revenue_concentration(
            profiles_df
        ),
        "revenue_histogram": lambda: distributions.revenue_histogram(profiles_df),
        "revenue_summary": lambda: distributions.describe_revenue(users),
        "tail_revenue_share": lambda: distributions.compute_tail_shares(users),
        "top_revenue_users": lambda: distributions.get_top_spenders(
            users.select(USER_ID, LABEL, *targets.STUDY_TARGETS)
        ),
        "column_profile": lambda: quality.column_profile(raw_df),
        "label_audit": lambda: quality.label_audit(raw_df),
        "category_shares": lambda: profiles.category_shares(events, profiles_df),
        "event_revenue": lambda: profiles.event_revenue(events),
        "retention_curve": lambda: cohorts.retention_curve(
            write_table(
                cohorts.retention(window_events, spec), f"{output_dir}/cohort_retention"
            )
        ),
        "early_revenue_correlation": lambda: correlation.compute_pair_correlation(
            features.revenue_pairs(activity), EARLY_REVENUE, LABEL
        ),
        "correlation_matrix": lambda: correlation.correlation_matrix(
            users, [*spec.features, LABEL, *targets.STUDY_TARGETS]
        ),
        FEATURE_TABLE: lambda: users,
    }
    write_reports(spark, reports, output_dir)

    tables_to_count = {
        "raw_rows": raw_df,
        "clean_rows": events,
        "window_rows": window_events,
    }
    totals = users.agg(
        F.count("*").alias("users"),
        F.avg(is_payer(F.col(LABEL)).cast("double")).alias("payer_rate"),
        F.sum(LABEL).alias("total_revenue"),
    )
    return totals.select(
        *(
            df.agg(F.count("*")).scalar().alias(name)
            for name, df in tables_to_count.items()
        ),
        *totals.columns,
        *(
            F.lit(cap).cast("double").alias(name)
            for name, cap in zip(("cap_98", "cap_99"), caps)
        ),
    )
