"""Data quality reports for input tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import COUNTRY, DAYS_SINCE_SIGNUP, LABEL, SIGNUP_DATE, USER_ID
from cohortvalue.functions.numeric import nan_to_null, sample_std, has_multiple_values
from cohortvalue.functions.value import NEAR_ZERO_LABEL_THRESHOLD, is_usable_label
from cohortvalue.operators import cleaning, window
from cohortvalue.operators.lookup import LookupTable
from cohortvalue.settings import DEFAULT_SPEC, FeatureSpec
from cohortvalue.sources.tables import create_local_df
from cohortvalue.sources.workspace import materialize

OUTCOME = "outcome"
COPIES = "copies"
REMOVED = "removed"
# Possible cleaning outcomes for a raw row, in the order the rules are applied.
OUTCOMES = (
    "repeat",
    "no_country",
    "bad_label",
    "bad_date",
    "immature",
    "outside_window",
    "kept",
)
# Target number of rows that each profiling task deduplicates in memory.
ROWS_PER_TASK = 250_000


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's data type and missing count, with the table's total and duplicate row counts.

    Runs one count and one full scan. Rows are repartitioned first, so a larger table gets more tasks rather than larger
    ones: nearly all rows are distinct, so map-side aggregation would hold a whole input split in memory.
    """
    normalized_df = cleaning.replace_nan_with_null(rows)
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / ROWS_PER_TASK),
    )
    repartitioned_df = normalized_df.select(
        *cleaning.dedup_key_columns(normalized_df, verbatim=())
    ).repartition(num_partitions, *rows.columns)
    distinct_df = repartitioned_df.groupBy(*rows.columns).agg(
        F.count("*").alias(COPIES)
    )
    row_count = F.zeroifnull(F.sum(COPIES))
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.zeroifnull(F.sum(F.when(F.col(name).isNull(), F.col(COPIES)))).alias(
                "missing_count"
            ),
        )
        for name, dtype in rows.dtypes
    ]
    totals_df = distinct_df.agg(
        F.array(*column_stats).alias("columns"),
        row_count.alias("row_count"),
        (row_count - F.count("*")).alias("repeated_rows"),
    )
    return totals_df.select(F.inline("columns"), "row_count", "repeated_rows")


def label_audit(raw: DataFrame) -> DataFrame:
    """Return user counts, row counts and row-level label sums for negative, near-zero and all dropped labels."""
    label = F.col(LABEL)
    invalid_df = cleaning.replace_nan_with_null(
        raw.filter(F.col(COUNTRY).isNotNull() & ~is_usable_label(label))
    )
    findings = F.array(
        F.when(label < 0, "negative"),
        F.when((label > 0) & (label < NEAR_ZERO_LABEL_THRESHOLD), "tiny"),
        F.lit("dropped"),
    )
    findings_df = cleaning.deduplicate_rows(invalid_df, [USER_ID, LABEL]).withColumn(
        "finding", F.explode(findings)
    )
    totals = findings_df.filter(F.col("finding").isNotNull()).groupBy("finding")
    totals = totals.agg(
        F.count_distinct(USER_ID).alias("users"),
        F.count("*").alias("row_count"),
        F.sum(label).alias("label_sum"),
    )
    return fill_missing_report_rows(
        totals, "finding", ("negative", "tiny", "dropped")
    ).fillna(0)


def fill_missing_report_rows(
    report_df: DataFrame, key_col: str, names: Sequence[str]
) -> DataFrame:
    """Add a null-filled row for each of ``names`` missing from a report that has at most one row per name."""
    expected_keys_df = create_local_df(
        report_df.sparkSession, ({key_col: name} for name in names), f"{key_col} string"
    )
    return expected_keys_df.join(F.broadcast(report_df), key_col, "left")


def tag_cleaning_outcomes(
    raw: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Tag each row of a labelled event log with the first cleaning rule that removes it, or ``kept``.

    Identical rows with the same outcome are collapsed into one, with their count in ``copies``. Removed rows are
    preserved in full in the ``removed`` struct; kept rows retain only the user ID.
    """
    as_of = window.latest_event_date(
        cleaning.clean_events_without_dedup(raw, labelled=True)
    )
    distinct_df = (
        cleaning.replace_nan_with_null(raw)
        .groupBy(*raw.columns)
        .agg(F.count("*").alias(COPIES))
    )
    parsed_df = window.with_days_since_signup(
        cleaning.with_parsed_dates(
            distinct_df.withColumn(REMOVED, F.struct(*raw.columns))
        )
    )
    outcome = (
        F.when(F.col(COUNTRY).isNull(), "no_country")
        .when(~is_usable_label(F.col(LABEL)), "bad_label")
        .when(F.col(DAYS_SINCE_SIGNUP).isNull(), "bad_date")
        .when(~window.is_mature(as_of, spec), "immature")
        .when(~window.in_window(spec), "outside_window")
        .otherwise("kept")
    )
    outcome_structs = F.array(
        _outcome_struct(outcome, F.lit(1)),
        _outcome_struct(F.lit("repeat"), F.col(COPIES) - 1),
    )
    tagged_df = parsed_df.select(USER_ID, REMOVED, F.inline(outcome_structs)).filter(
        F.col(COPIES) > 0
    )
    return tagged_df.withColumn(
        REMOVED, F.when(F.col(OUTCOME) != "kept", F.col(REMOVED))
    )


def _outcome_struct(outcome: Column, copies: Column) -> Column:
    return F.struct(outcome.alias(OUTCOME), copies.cast("long").alias(COPIES))


def removed_events(tagged_df: DataFrame) -> DataFrame:
    """Return the raw rows that ``tag_cleaning_outcomes`` marks as removed, with their outcome and number of copies."""
    return tagged_df.filter(F.col(OUTCOME) != "kept").select(
        f"{REMOVED}.*", OUTCOME, COPIES
    )


def summarize_cleaning_outcomes(tagged_df: DataFrame) -> DataFrame:
    """Count rows and distinct users for each outcome assigned by ``tag_cleaning_outcomes``."""
    totals_df = tagged_df.groupBy(OUTCOME).agg(
        F.sum(COPIES).alias("row_count"), F.count_distinct(USER_ID).alias("users")
    )
    return fill_missing_report_rows(totals_df, OUTCOME, OUTCOMES).fillna(0)


def find_attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Return users whose cleaned rows have conflicting signup dates, countries or labels.

    Comparing min and max finds these few users in one shuffle of only a few columns; only their rows are then
    deduplicated and counted.
    """
    attributes = {"signup_dates": SIGNUP_DATE, "countries": COUNTRY, "labels": LABEL}
    has_conflict = (
        has_multiple_values(F.col(SIGNUP_DATE))
        | has_multiple_values(F.col(COUNTRY))
        | has_multiple_values(F.col(LABEL))
    )
    users_df = (
        cleaning.clean_events_without_dedup(raw, labelled=True)
        .groupBy(USER_ID)
        .agg(has_conflict.alias("disagree"))
    )
    conflicting_users = LookupTable.of(
        materialize(users_df.filter("disagree").select(USER_ID)), [USER_ID]
    )
    valid_df = cleaning.filter_valid_events(raw, labelled=True)
    columns = [USER_ID, *attributes.values()]
    conflicting_df = conflicting_users.join(
        valid_df.select(*cleaning.dedup_key_columns(valid_df, columns)), "inner"
    )
    events_df = cleaning.with_parsed_dates(
        cleaning.deduplicate_rows(conflicting_df, columns)
    )
    return events_df.groupBy(USER_ID).agg(
        *(F.count_distinct(column).alias(name) for name, column in attributes.items()),
        F.count("*").alias("row_count"),
    )


def compute_feature_drift(
    labelled: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's mean and standard deviation in labelled and scoring data, and the standardised shift."""
    value = F.col("value")

    def compute_stats(users_df: DataFrame, prefix: str) -> DataFrame:
        values = F.array(*features).cast("array<double>")
        long_df = users_df.select(
            F.posexplode(values).alias("place", "value")
        ).withColumn("value", nan_to_null(value))
        return long_df.groupBy("place").agg(
            F.count_if(value.isNull()).alias(f"{prefix}_missing"),
            F.avg(value).alias(f"{prefix}_mean"),
            sample_std(value).alias(f"{prefix}_std"),
        )

    stats_df = compute_stats(labelled, "labelled").join(
        compute_stats(scoring_df, "ready"), "place", "full"
    )
    report_df = stats_df.select(
        F.lit(list(features))[F.col("place")].alias("feature"),
        "labelled_mean",
        "labelled_std",
        "ready_missing",
        "ready_mean",
        "ready_std",
        F.try_divide(
            F.col("ready_mean") - F.col("labelled_mean"), "labelled_std"
        ).alias("shift"),
    )
    return fill_missing_report_rows(report_df, "feature", features).fillna(
        0, ["ready_missing"]
    )
