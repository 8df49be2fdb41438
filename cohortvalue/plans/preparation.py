"""Jobs that transform a raw event log into stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.operators import cleaning, quality
from cohortvalue.operators.features import user_features
from cohortvalue.operators.labels import USABLE, attach_labels
from cohortvalue.operators.targets import with_training_targets
from cohortvalue.settings import CAP_QUANTILE, DEFAULT_SPEC, FeatureSpec
from cohortvalue.sources.schemas import LABEL_REPORTS_SCHEMA
from cohortvalue.sources.tables import read_event_log, read_table, write_table
from cohortvalue.sources.workspace import stage_table


def write_clean_log(
    spark: SparkSession, log_path: str, output_path: str, *, labelled: bool = True
) -> DataFrame:
    """Write the cleaned, typed event log and return the written table."""
    raw_df = read_event_log(spark, log_path, labelled=labelled)
    return write_table(cleaning.clean_events(raw_df, labelled=labelled), output_path)


def audit_cleaning(
    spark: SparkSession,
    log_path: str,
    removed_path: str,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write the rows that cleaning and window filtering drop from a labelled log, and return counts per outcome."""
    tagged_events = stage_table(
        quality.tag_cleaning_outcomes(
            read_event_log(spark, log_path, labelled=True), spec
        ),
        "traced-events",
    )
    write_table(quality.removed_events(tagged_events), removed_path)
    return quality.summarize_cleaning_outcomes(tagged_events)


def write_training_features(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    cap_quantile: float = CAP_QUANTILE,
    as_of: date | None = None,
) -> DataFrame:
    """Write one row per mature user with features, label and derived targets, and return the written table."""
    raw_df = read_event_log(spark, log_path, labelled=True)
    users = stage_table(
        user_features(raw_df, labelled=True, spec=spec, as_of=as_of), "users"
    )
    return write_table(with_training_targets(users, cap_quantile), output_path)


def write_scoring_features(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    as_of: date | None = None,
) -> DataFrame:
    """Write the features of an unlabelled log in the schema that scoring expects, and return the written table."""
    raw_df = read_event_log(spark, log_path, labelled=False)
    return write_table(
        user_features(raw_df, labelled=False, spec=spec, as_of=as_of), output_path
    )


def write_settled_training_table(
    spark: SparkSession,
    log_path: str,
    reports_path: str,
    output_path: str,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Join billing labels to an unlabelled log's users, write those usable for training, and return all users."""
    users = user_features(
        read_event_log(spark, log_path, labelled=False), labelled=False, spec=spec
    )
    labelled_users = stage_table(
        attach_labels(users, read_table(spark, reports_path, LABEL_REPORTS_SCHEMA)),
        "settled-users",
    )
    write_table(labelled_users.filter(USABLE).drop(USABLE), output_path)
    return labelled_users
