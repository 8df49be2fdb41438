"""Exploratory analysis of user attributes, revenue distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.columns import (
    COUNTRY,
    EARLY_REVENUE,
    EVENT_NAME,
    LABEL,
    REVENUE,
    OPERATING_SYSTEM,
    USER_ID,
)
from cohortvalue.operators import correlation, distributions, features, profiles
from cohortvalue.operators.cleaning import clean_events, clean_events_without_dedup
from cohortvalue.operators.targets import STUDY_TARGETS, with_study_targets
from cohortvalue.plans.exploration import run_exploration
from cohortvalue.queries.common_sql import (
    APP_EVENTS_CTE,
    EVENTS,
    FEATURES,
    PROFILES_CTE,
    TARGET_VARIANTS_CTE,
)
from cohortvalue.queries.event_log import observation_window, user_dimension
from cohortvalue.queries.feature_tables import target_variants
from cohortvalue.queries.inputs import (
    app_events,
    labelled_users,
    output_path,
    table_path,
)
from cohortvalue.settings import DEFAULT_SPEC
from cohortvalue.sources.tables import write_table
from cohortvalue.sources.workspace import materialize


def explore_event_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all reports on the raw log and the feature table for experiments, and return summary metrics."""
    output = output or output_path(spark, data_dir, "exploration")
    return run_exploration(spark, table_path(data_dir, "app_events"), output)


EXPLORE_EVENT_LOG_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT (SELECT count(*) FROM app_events) AS raw_rows, (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(*) FROM window_rows) AS window_rows, count(*) AS users,
       avg((first_year_revenue > 0)::INT) AS payer_rate, sum(first_year_revenue) AS total_revenue,
       quantile_cont(first_year_revenue, 0.98) AS cap_98, quantile_cont(first_year_revenue, 0.99) AS cap_99
FROM users
"""


def revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of first-year revenue with 50 equal-width bins, for all profiles and for payers."""
    return distributions.revenue_histogram(user_dimension(spark, data_dir))


REVENUE_HISTOGRAM_SQL = f"""
WITH {PROFILES_CTE},
ranged AS (
    SELECT *, min(y) OVER (PARTITION BY population) AS lo, max(y) OVER (PARTITION BY population) AS hi
    FROM (SELECT 'all' AS population, first_year_revenue AS y FROM profiles
          UNION ALL SELECT 'payers', first_year_revenue FROM profiles WHERE first_year_revenue > 0)
),
binned AS (SELECT population, y, if(lo = hi, 1, least(50, 1 + floor(50 * (y - lo) / (hi - lo)))) AS bin FROM ranged),
bins AS (SELECT *, unnest(range(1, 51))::INT AS bin FROM (SELECT DISTINCT population, lo, hi FROM ranged))
SELECT population, bins.bin, lo + (bins.bin - 1) * (hi - lo) / 50 AS bin_low,
       lo + bins.bin * (hi - lo) / 50 AS bin_high, count(y) AS n
FROM bins LEFT JOIN binned USING (population, bin) GROUP BY ALL
"""


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and shares of events by operating system and by event name, and of profiles by country."""
    raw_df = app_events(spark, data_dir)
    profiles_df = profiles.user_profiles(
        clean_events_without_dedup(raw_df, labelled=True)
    )
    return profiles.category_shares(
        clean_events(raw_df, labelled=True, columns=[OPERATING_SYSTEM, EVENT_NAME]),
        profiles_df,
    )


CATEGORY_SHARES_SQL = f"""
WITH {PROFILES_CTE}
SELECT dimension, category, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share
FROM (SELECT 'operating_system' AS dimension, operating_system AS category FROM clean
      UNION ALL SELECT 'event_name', event_name FROM clean
      UNION ALL SELECT 'country', country FROM profiles)
WHERE category IS NOT NULL GROUP BY dimension, category
"""


def rare_country_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the country's share to each profile and bucket countries below 0.9% as ``Other``."""
    return profiles.bucket_rare_categories(
        materialize(user_dimension(spark, data_dir).drop(LABEL)), COUNTRY
    )


RARE_COUNTRY_BUCKETS_SQL = (
    f"WITH {PROFILES_CTE} SELECT * EXCLUDE (first_year_revenue) FROM pooled"
)


def _box_stats_sql(group_cols: str, source_sql: str) -> str:
    return f"""
    SELECT {group_cols}, count(*) AS n, q1, median, q3, min(y) FILTER (inside) AS whisker_low,
           max(y) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
    FROM (SELECT *, y BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
          FROM (SELECT *, quantile_cont(y, 0.25) OVER box AS q1, quantile_cont(y, 0.5) OVER box AS median,
                       quantile_cont(y, 0.75) OVER box AS q3
                FROM (SELECT {group_cols}, first_year_revenue AS y FROM ({source_sql}))
                WINDOW box AS (PARTITION BY {group_cols})))
    GROUP BY ALL
    """


def revenue_box_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of payer revenue per operating system."""
    return distributions.compute_payer_box_stats_by_os(user_dimension(spark, data_dir))


REVENUE_BOX_BY_OS_SQL = f"WITH {PROFILES_CTE}" + _box_stats_sql(
    "operating_system",
    "SELECT * REPLACE (lower(operating_system) AS operating_system) FROM profiles WHERE first_year_revenue > 0",
)


def revenue_box_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of payer revenue per country, with rare countries bucketed as ``Other``."""
    return distributions.compute_payer_box_stats_by_country(
        user_dimension(spark, data_dir)
    )


REVENUE_BOX_BY_COUNTRY_SQL = f"WITH {PROFILES_CTE}" + _box_stats_sql(
    "country_clean", "SELECT * FROM pooled WHERE first_year_revenue > 0"
)


def revenue_box_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of revenue for users who did and did not trigger each funnel event."""
    return distributions.compute_box_stats_by_event(labelled_users(spark, data_dir))


REVENUE_BOX_BY_EVENT_SQL = _box_stats_sql(
    "event_name, occurred",
    f"UNPIVOT labelled_users ON {', '.join(EVENTS)} INTO NAME event_name VALUE occurred",
)


def event_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct user count and total revenue per event name."""
    events = clean_events(
        app_events(spark, data_dir),
        labelled=True,
        columns=[USER_ID, EVENT_NAME, REVENUE],
    )
    return profiles.event_revenue(events)


EVENT_REVENUE_SUMMARY_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT event_name, count(DISTINCT user_id) AS total_users, sum(revenue) AS total_revenue
FROM clean WHERE event_name IS NOT NULL GROUP BY event_name
"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue share against cumulative profile share, in descending order of revenue."""
    return distributions.revenue_concentration(
        materialize(user_dimension(spark, data_dir))
    )


REVENUE_CONCENTRATION_SQL = f"""
WITH {PROFILES_CTE}
SELECT row_number() OVER so_far AS user_rank, user_id, first_year_revenue,
       sum(first_year_revenue) OVER so_far AS cum_revenue,
       sum(first_year_revenue) OVER so_far / nullif(sum(first_year_revenue) OVER (), 0) AS cum_revenue_pct,
       row_number() OVER so_far / count(*) OVER () AS user_pct
FROM profiles WINDOW so_far AS (ORDER BY first_year_revenue DESC, user_id ROWS UNBOUNDED PRECEDING)
"""


def tail_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue share of the top 3, 2 and 1 percent of users, whose labels a percentile cap would clip."""
    return distributions.compute_tail_shares(labelled_users(spark, data_dir))


TAIL_REVENUE_SHARE_SQL = " UNION ALL ".join(f"""
    SELECT {percent} AS pct, max(cutoff) AS cutoff, count(*) FILTER (y > cutoff) AS tail_users,
           coalesce(sum(y) FILTER (y > cutoff), 0) AS tail_revenue, tail_revenue / nullif(sum(y), 0) AS revenue_share
    FROM (SELECT first_year_revenue AS y, quantile_cont(first_year_revenue, 0.{percent}) OVER () AS cutoff
          FROM labelled_users)
    """ for percent in (97, 98, 99))


def top_revenue_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest spenders with their value for each target variant."""
    return distributions.get_top_spenders(target_variants(spark, data_dir))


TOP_REVENUE_USERS_SQL = f"""
WITH {TARGET_VARIANTS_CTE}
SELECT row_number() OVER (ORDER BY first_year_revenue DESC, user_id) AS user_rank, user_id,
       COLUMNS('^first_year_revenue')
FROM variants QUALIFY user_rank <= 5
"""


def describe_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of per-user counts of each funnel event in the first 15 days."""
    return distributions.describe_event_counts(
        features.user_features(app_events(spark, data_dir), labelled=True)
    )


DESCRIBE_EVENT_COUNTS_SQL = f"WITH {APP_EVENTS_CTE} " + " UNION ALL ".join(f"""
    SELECT '{event}' AS event_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           max(x) AS max_value
    FROM (SELECT {event}_freq::DOUBLE AS x FROM users)
    """ for event in EVENTS)


def describe_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of first-year revenue, including the exact 93rd to 99th percentiles."""
    return distributions.describe_revenue(labelled_users(spark, data_dir))


DESCRIBE_REVENUE_SQL = f"""
SELECT count(*) AS n, avg(y) AS mean, stddev_samp(y) AS std, min(y) AS min_value,
       {", ".join(f"quantile_cont(y, 0.{percent}) AS p{percent}" for percent in range(93, 100))}, max(y) AS max_value
FROM (SELECT first_year_revenue AS y FROM labelled_users)
"""


def early_revenue_correlation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each user's revenue for the first 15 days and the first year, and return their Pearson correlation."""
    output = output or output_path(spark, data_dir, "revenue_pairs")
    activity = features.summarize_user_activity(
        observation_window(spark, data_dir), labelled=True
    )
    pairs = write_table(features.revenue_pairs(activity), output)
    return correlation.compute_pair_correlation(pairs, EARLY_REVENUE, LABEL)


EARLY_REVENUE_CORRELATION_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT count(*) AS users, nullif(corr(early, first_year_revenue), 'NaN'::DOUBLE) AS pearson_r
FROM first_rows JOIN (SELECT user_id, sum(revenue) AS early FROM window_rows GROUP BY user_id) USING (user_id)
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of all features and targets to detect redundancy and leakage."""
    users = with_study_targets(labelled_users(spark, data_dir))
    return correlation.correlation_matrix(
        users, [*DEFAULT_SPEC.features, LABEL, *STUDY_TARGETS]
    )


_CORRELATION_COLUMNS = (*FEATURES, LABEL, *STUDY_TARGETS)
_CORRELATION_EXPRS = ", ".join(
    f"{{column_a: '{col_a}', column_b: '{col_b}', pearson_r: nullif(corr({col_a}, {col_b}), 'NaN'::DOUBLE)}}"
    for i, col_a in enumerate(_CORRELATION_COLUMNS)
    for col_b in _CORRELATION_COLUMNS[:i]
)
CORRELATION_MATRIX_SQL = f"""
WITH {TARGET_VARIANTS_CTE}
SELECT unnest(pairs, recursive := true) FROM (SELECT [{_CORRELATION_EXPRS}] AS pairs FROM variants)
"""
