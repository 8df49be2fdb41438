"""Revenue and activity distributions for histograms, box plots and concentration curves."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import COUNTRY, EVENT_NAME, LABEL, OPERATING_SYSTEM, USER_ID
from cohortvalue.functions.numeric import nan_to_null, sample_std
from cohortvalue.functions.value import is_payer
from cohortvalue.operators.lookup import LookupTable
from cohortvalue.operators.ordering import first_rows, with_running_totals
from cohortvalue.operators.profiles import RARE_SHARE_THRESHOLD, bucket_rare_categories
from cohortvalue.operators.quality import fill_missing_report_rows
from cohortvalue.operators.quantiles import (
    COUNT,
    QUARTILES,
    VALUE,
    describe_groups,
    exact_quantiles,
    value_counts,
)
from cohortvalue.settings import DEFAULT_SPEC, FeatureSpec
from cohortvalue.sources.tables import create_local_df
from cohortvalue.sources.workspace import materialize

HISTOGRAM_BINS = 50
# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5
TAIL_PERCENTS = (97, 98, 99)
UPPER_PERCENTS = (93, 94, 95, 96, 97, 98, 99)


def revenue_histogram(users_df: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute equal-width label histograms for ``all`` users and for ``payers``. The last bin includes the maximum."""
    value = F.col(VALUE)
    low = F.col("low")
    high = F.col("high")
    bin_number = F.col("bin")
    populations = F.when(is_payer(value), F.lit(["all", "payers"])).otherwise(
        F.lit(["all"])
    )
    counts_df = value_counts(users_df, LABEL).withColumn(
        "population", F.explode(populations)
    )
    bounds_df = counts_df.groupBy("population").agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    )
    local_bounds_df = create_local_df(
        users_df.sparkSession,
        (row.asDict() for row in bounds_df.collect()),
        bounds_df.schema,
    )

    unclipped_bin = (
        F.zeroifnull(F.floor(F.try_divide(bins * (value - low), high - low))) + 1
    )
    binned_df = counts_df.join(F.broadcast(local_bounds_df), "population").withColumn(
        "bin", F.least(unclipped_bin, F.lit(bins))
    )
    empty_bins_df = local_bounds_df.select(
        "*",
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
        F.lit(0).alias(COUNT),
    )
    by_bin = (
        binned_df.drop(VALUE)
        .unionByName(empty_bins_df)
        .groupBy("population", "low", "high", "bin")
    )
    return by_bin.agg(F.sum(COUNT).alias(COUNT)).select(
        "population",
        bin_number.cast("int"),
        (low + (bin_number - 1) * (high - low) / bins).alias("bin_low"),
        (low + bin_number * (high - low) / bins).alias("bin_high"),
        COUNT,
    )


def compute_box_stats(
    df: DataFrame, column: str, group_by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute a column's count, quartiles, whiskers and outlier count per group, excluding null group keys."""
    counts_df = value_counts(df.dropna(subset=list(group_by)), column, group_by, weight)
    quartiles_df = materialize(
        describe_groups(counts_df, group_by, QUARTILES).select(*group_by, *QUARTILES)
    )
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = F.col(VALUE).between(
        F.col("q1") - max_whisker_length, F.col("q3") + max_whisker_length
    )
    grouped = LookupTable.of(quartiles_df, group_by).join(counts_df).groupBy(*group_by)
    return grouped.agg(
        F.sum(COUNT).alias(COUNT),
        *(F.max(name).alias(name) for name in QUARTILES),
        F.min(F.when(is_inlier, F.col(VALUE))).alias("whisker_low"),
        F.max(F.when(is_inlier, F.col(VALUE))).alias("whisker_high"),
        F.sum(F.when(is_inlier, 0).otherwise(F.col(COUNT))).alias("outliers"),
    )


def compute_payer_box_stats_by_os(profiles_df: DataFrame) -> DataFrame:
    """Compute box plot statistics of payer labels by lowercased operating system."""
    payers_df = profiles_df.filter(is_payer(F.col(LABEL))).withColumn(
        OPERATING_SYSTEM, F.lower(OPERATING_SYSTEM)
    )
    return compute_box_stats(payers_df, LABEL, [OPERATING_SYSTEM])


def compute_payer_box_stats_by_country(
    profiles_df: DataFrame, min_share: float = RARE_SHARE_THRESHOLD
) -> DataFrame:
    """Compute box plot statistics of payer labels by country, bucketing countries that are rare across all profiles."""
    bucketed_df = bucket_rare_categories(
        value_counts(profiles_df, LABEL, [COUNTRY]), COUNTRY, min_share, weight=COUNT
    )
    return compute_box_stats(
        bucketed_df.filter(is_payer(F.col(VALUE))),
        VALUE,
        [f"{COUNTRY}_clean"],
        weight=COUNT,
    )


def compute_box_stats_by_event(
    users_df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute box plot statistics of the label for users who did and did not trigger each event."""
    flags_df = users_df.unpivot(LABEL, list(spec.events), EVENT_NAME, "occurred")
    return compute_box_stats(flags_df, LABEL, [EVENT_NAME, "occurred"])


def describe_event_counts(
    users_df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute summary statistics of the per-user count of each event in the spec."""
    renamed_df = users_df.select(
        *(F.col(column).alias(event) for event, column in spec.event_counts.items())
    )
    counts_df = value_counts(
        renamed_df.unpivot([], list(spec.events), EVENT_NAME, "freq"),
        "freq",
        [EVENT_NAME],
    )
    return fill_missing_report_rows(
        describe_groups(counts_df, [EVENT_NAME], QUARTILES), EVENT_NAME, spec.events
    ).fillna(0, [COUNT])


def describe_column(
    df: DataFrame, column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return a single row with a column's count, mean, sample standard deviation, min, max and exact quantiles."""
    value = nan_to_null(F.col(column).cast("double"))
    quantile_values = exact_quantiles(df, column, list(quantiles.values()))
    return df.agg(
        F.count(value).alias(COUNT),
        F.avg(value).alias("mean"),
        sample_std(value).alias("std"),
        F.min(value).alias("min_value"),
        *(
            F.lit(quantile).cast("double").alias(name)
            for name, quantile in zip(quantiles, quantile_values)
        ),
        F.max(value).alias("max_value"),
    )


def describe_revenue(
    users_df: DataFrame, percents: Sequence[int] = UPPER_PERCENTS
) -> DataFrame:
    """Summarize the label, including the upper percentiles where nearly all revenue is concentrated."""
    return describe_column(
        users_df, LABEL, {f"p{percent}": percent / 100 for percent in percents}
    )


def compute_tail_shares(
    users_df: DataFrame, percents: Sequence[int] = TAIL_PERCENTS
) -> DataFrame:
    """Compute the user count, revenue and revenue share strictly above each label percentile."""
    label = nan_to_null(F.col(LABEL))
    tail_stats = []
    for percent, cutoff in zip(
        percents,
        exact_quantiles(users_df, LABEL, [percent / 100 for percent in percents]),
    ):
        tail_revenue = F.zeroifnull(F.sum(F.when(label > cutoff, label)))
        tail_stats.append(
            F.struct(
                F.lit(percent).alias("pct"),
                F.lit(cutoff).cast("double").alias("cutoff"),
                F.count_if(label > cutoff).alias("tail_users"),
                tail_revenue.alias("tail_revenue"),
                F.try_divide(tail_revenue, F.sum(label)).alias("revenue_share"),
            )
        )
    return users_df.agg(F.array(*tail_stats).alias("tails")).select(F.inline("tails"))


def revenue_concentration(profiles_df: DataFrame) -> DataFrame:
    """Compute cumulative revenue share against cumulative profile share, in descending order of revenue."""
    sort_keys = [-F.col(LABEL), F.col(USER_ID), F.col("variant")]
    # The variant hash is a tiebreaker that lets a user with many profiles span several range partitions.
    projected_df = profiles_df.select(
        USER_ID, LABEL, F.xxhash64(OPERATING_SYSTEM, COUNTRY).alias("variant")
    )
    return with_running_totals(
        projected_df, sort_keys, {"users": F.lit(1), "revenue": F.col(LABEL)}
    ).select(
        F.col("cum_users").alias("user_rank"),
        USER_ID,
        LABEL,
        "cum_revenue",
        F.try_divide("cum_revenue", "total_revenue").alias("cum_revenue_pct"),
        (F.col("cum_users") / F.col("total_users")).alias("user_pct"),
    )


def get_top_spenders(users_df: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` users ranked by label, breaking ties by ascending user ID."""
    return first_rows(
        users_df.dropna(subset=[LABEL]),
        [-F.col(LABEL), F.col(USER_ID)],
        count,
        "user_rank",
    )
