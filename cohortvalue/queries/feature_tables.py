"""Queries that build feature tables and prepare them for training and scoring."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.columns import (
    CLASS_WEIGHT,
    COUNTRY,
    COUNTRY_PRIOR,
    EARLY_REVENUE,
    IS_PAYER,
    LABEL,
    SIGNUP_DATE,
    SPLIT,
    TARGET,
    USER_ID,
)
from cohortvalue.operators import quality, sampling
from cohortvalue.operators.labels import USABLE
from cohortvalue.operators.matrix import prepare_scoring, prepare_training
from cohortvalue.operators.splits import compute_class_balance, with_split
from cohortvalue.operators.targets import STUDY_TARGETS, with_study_targets
from cohortvalue.plans import preparation
from cohortvalue.queries.common_sql import (
    APP_EVENTS_CTE,
    CURRENT_LABELS_CTE,
    FEATURE_LIST,
    FEATURES,
    SCORING_EVENTS_CTE,
    SPLIT_USERS_CTE,
    USABLE_LABEL_PREDICATE,
    TARGET_VARIANTS_CTE,
    nan_to_null_sql,
)
from cohortvalue.queries.inputs import (
    labelled_users,
    output_path,
    ready_users,
    table_path,
)
from cohortvalue.settings import DEFAULT_SPEC, EXPERIMENT_SETTINGS, PRODUCTION_SETTINGS
from cohortvalue.sources.tables import write_table

SAMPLE_SIZE = 5000


def build_training_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training table: one row per mature user, with features from their first 15 days and four targets."""
    output = output or output_path(spark, data_dir, "training_features")
    return preparation.write_training_features(
        spark, table_path(data_dir, "app_events"), output
    )


BUILD_TRAINING_FEATURES_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT *, ln(1 + first_year_revenue) AS first_year_revenue_log,
       ln(1 + first_year_revenue_capped) AS first_year_revenue_capped_log
FROM (SELECT *, least(first_year_revenue, quantile_cont(first_year_revenue, 0.99) OVER ()) AS first_year_revenue_capped
      FROM users)
"""


def build_scoring_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the scoring table from the unlabelled event log, using the same features as the training table."""
    output = output or output_path(spark, data_dir, "scoring_features")
    return preparation.write_scoring_features(
        spark, table_path(data_dir, "scoring_events"), output
    )


BUILD_SCORING_FEATURES_SQL = f"WITH {SCORING_EVENTS_CTE} SELECT * FROM users"


def attach_settled_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join newer users to their settled first-year billing labels and write the usable rows as a training table."""
    output = output or output_path(spark, data_dir, "settled_training")
    events_path = table_path(data_dir, "scoring_events")
    labels_path = table_path(data_dir, "settled_labels")
    users = preparation.write_settled_training_table(
        spark, events_path, labels_path, output
    )
    return users.select(USER_ID, SIGNUP_DATE, COUNTRY, EARLY_REVENUE, LABEL, USABLE)


ATTACH_SETTLED_LABELS_SQL = f"""
WITH {SCORING_EVENTS_CTE}, {CURRENT_LABELS_CTE}
SELECT user_id, first_event_date, country, two_week_revenue, first_year_revenue, {USABLE_LABEL_PREDICATE} AS usable
FROM users LEFT JOIN current_labels USING (user_id)
"""


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to train (first 70% of the signup period), validation (next 15%) or test (the remainder)."""
    return with_split(labelled_users(spark, data_dir)).select(
        USER_ID, SIGNUP_DATE, SPLIT
    )


TEMPORAL_SPLIT_SQL = (
    f"WITH {SPLIT_USERS_CTE} SELECT user_id, first_event_date, split FROM split_users"
)


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, user count, payer rate and positive class weight of each split."""
    return compute_class_balance(with_split(labelled_users(spark, data_dir)))


SPLIT_CLASS_BALANCE_SQL = f"""
WITH {SPLIT_USERS_CTE}
SELECT *, payers / users AS payer_rate, if(payers = 0, 1, (users - payers) / payers) AS positive_weight
FROM (SELECT split, min(first_event_date) AS first_date, max(first_event_date) AS last_date, count(*) AS users,
             count(*) FILTER (first_year_revenue > 0) AS payers
      FROM split_users GROUP BY split)
"""


def target_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's label with its capped (98th and 99th percentile) and log-transformed variants."""
    return with_study_targets(labelled_users(spark, data_dir)).select(
        USER_ID, LABEL, *STUDY_TARGETS
    )


TARGET_VARIANTS_SQL = f"WITH {TARGET_VARIANTS_CTE} SELECT user_id, COLUMNS('^first_year_revenue') FROM variants"


def country_prior(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mean capped revenue of training users per country, with the fallback for unseen countries."""
    output = output or output_path(spark, data_dir, "country_prior")
    prior = prepare_training(labelled_users(spark, data_dir)).prior
    return write_table(prior.to_table(), output)


COUNTRY_PRIOR_SQL = f"""
WITH {SPLIT_USERS_CTE}
SELECT country, n AS train_users, total / n AS country_avg_revenue, (SELECT avg(target) FROM train) AS global_mean
FROM country_sums
"""


def smoothed_country_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's country prior, shrinking countries with few users toward the global training mean."""
    settings = replace(
        PRODUCTION_SETTINGS, country_prior=EXPERIMENT_SETTINGS.country_prior
    )
    return prepare_training(labelled_users(spark, data_dir), settings).rows.select(
        USER_ID, SPLIT, COUNTRY, COUNTRY_PRIOR
    )


SMOOTHED_COUNTRY_PRIOR_SQL = f"""
WITH {SPLIT_USERS_CTE}
SELECT user_id, split, country,
       (coalesce(total, 0) + 10 * (SELECT avg(target) FROM train)) / (coalesce(n, 0) + 10) AS country_avg_revenue
FROM split_users LEFT JOIN country_sums USING (country)
"""


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training matrix: split, payer label, class weight, capped target and all inputs in model order."""
    training_df = prepare_training(labelled_users(spark, data_dir)).rows
    return training_df.select(
        USER_ID, SPLIT, IS_PAYER, CLASS_WEIGHT, TARGET, *PRODUCTION_SETTINGS.inputs
    )


TRAINING_MATRIX_SQL = f"""
WITH {SPLIT_USERS_CTE}
SELECT user_id, split, (first_year_revenue > 0)::INT AS is_payer,
       if(split = 'train' AND first_year_revenue > 0,
          (SELECT 1 / avg((first_year_revenue > 0)::INT) - 1 FROM train), 1) AS class_weight,
       target, {FEATURE_LIST}, coalesce(total / n, (SELECT avg(target) FROM train)) AS country_avg_revenue
FROM split_users LEFT JOIN country_sums USING (country)
"""


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the supplied feature table, add the prior fitted on training users and return inputs in model order."""
    users = ready_users(spark, data_dir)
    prior = prepare_training(labelled_users(spark, data_dir)).prior
    return prepare_scoring(users, PRODUCTION_SETTINGS.stored_features, prior).select(
        USER_ID, *PRODUCTION_SETTINGS.inputs
    )


SCORING_MATRIX_SQL = f"""
WITH {SPLIT_USERS_CTE}
SELECT user_id, {FEATURE_LIST}, coalesce(total / n, (SELECT avg(target) FROM train)) AS country_avg_revenue
FROM (SELECT * REPLACE ({nan_to_null_sql("two_week_revenue")} AS two_week_revenue) FROM ready_users)
LEFT JOIN country_sums USING (country)
"""


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 5,000 users for previews and charts."""
    users = labelled_users(spark, data_dir).select(
        USER_ID, SIGNUP_DATE, COUNTRY, EARLY_REVENUE, LABEL
    )
    return sampling.sample_users(users, SAMPLE_SIZE)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature drift between the labelled users and the scoring input."""
    return quality.compute_feature_drift(
        labelled_users(spark, data_dir),
        ready_users(spark, data_dir),
        DEFAULT_SPEC.features,
    )


FEATURE_DRIFT_SQL = f"""
WITH cells AS (
    SELECT side, unnest({list(FEATURES)}) AS feature,
           nullif(unnest([{FEATURE_LIST}]::DOUBLE[]), 'NaN'::DOUBLE) AS value
    FROM (SELECT 'labelled' AS side, {FEATURE_LIST} FROM labelled_users
          UNION ALL SELECT 'ready', {FEATURE_LIST} FROM ready_users)
)
SELECT *, (ready_mean - labelled_mean) / nullif(labelled_std, 0) AS shift
FROM (SELECT feature, avg(value) FILTER (side = 'labelled') AS labelled_mean,
             stddev_samp(value) FILTER (side = 'labelled') AS labelled_std,
             count(*) FILTER (side = 'ready' AND value IS NULL) AS ready_missing,
             avg(value) FILTER (side = 'ready') AS ready_mean, stddev_samp(value) FILTER (side = 'ready') AS ready_std
      FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN cells USING (feature) GROUP BY feature)
"""
