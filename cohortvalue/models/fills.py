"""Imputation of missing feature values, which Spark ML's trees do not support."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cohortvalue.functions.numeric import array_literal, nan_to_null
from cohortvalue.models.vectors import (
    INPUTS_COL,
    imputed_feature_array,
    raw_feature_array,
)
from cohortvalue.operators.ordering import with_running_totals
from cohortvalue.session import run_concurrently
from cohortvalue.settings import ModelSettings
from cohortvalue.sources.workspace import materialize

# Limit on the declared events used for grouping, since the median table has a row for every combination of them.
MAX_EVENTS = 8


@dataclass(frozen=True)
class ImputationValues:
    """Per-feature medians of the training users, grouped by combination of funnel events.

    A global median would describe an inactive user, so a subscriber with missing revenue would be scored as having
    paid nothing. ``witnesses`` lists the indicator columns for each event, and ``usual`` holds each event's default
    for when all of its indicators are missing. ``medians`` is indexed by a bitmask in which bit ``i`` is event ``i``.
    """

    features: Sequence[str] = ()
    witnesses: Sequence[Sequence[str]] = ()
    usual: Sequence[bool] = ()
    medians: Sequence[Sequence[float]] = ((),)

    @classmethod
    def fit(cls, train: DataFrame, settings: ModelSettings) -> ImputationValues:
        """Compute the medians. An event combination unseen in training falls back to the nearest observed one."""
        features = settings.stored_features
        event_cols = (
            [name for name in pair if name in features]
            for pair in settings.spec.event_counts.items()
        )
        indicator_cols = [names for names in event_cols if names][:MAX_EVENTS]
        combination_id = _event_combination_id(
            indicator_cols, [False] * len(indicator_cols)
        )
        integer_cols = [
            name
            for name in features
            if isinstance(train.schema[name].dataType, IntegralType)
        ]
        float_cols = [name for name in features if name not in integer_cols]
        median_sql = ", ".join(
            f"percentile_approx(nanvl(double(`{name}`), NULL), 0.5)"
            for name in float_cols
        )
        by_events = train.groupBy(combination_id.alias("events"))
        approx_df = by_events.agg(
            F.count("*").alias("users"), F.expr(f"array({median_sql})").alias("medians")
        )
        jobs = [
            approx_df.collect,
            partial(_medians_from_counts, train, combination_id, integer_cols),
        ]
        groups, medians = run_concurrently(train.sparkSession, jobs)
        medians |= {
            (group.events, name): value
            for group in groups
            for name, value in zip(float_cols, group.medians)
        }

        def resolve_medians(events: int) -> list[float]:
            nearest = sorted(
                groups,
                key=lambda group: (
                    (group.events ^ events).bit_count(),
                    -group.users,
                    group.events,
                ),
            )
            by_feature = (
                [medians.get((group.events, name)) for group in nearest]
                for name in features
            )
            return [
                next((value for value in values if value is not None), 0.0)
                for values in by_feature
            ]

        user_counts = [
            sum(group.users for group in groups if group.events >> bit & 1)
            for bit in range(len(indicator_cols))
        ]
        defaults = [
            2 * count > sum(group.users for group in groups) for count in user_counts
        ]
        return cls(
            features,
            indicator_cols,
            defaults,
            [resolve_medians(events) for events in range(2 ** len(indicator_cols))],
        )

    def stand_ins(self, get_col: Callable[[str], Column] = F.col) -> Column:
        """Return an array of each feature's imputation value. ``get_col`` maps a feature name to its column."""
        return array_literal(self.medians, "array<double>")[
            _event_combination_id(self.witnesses, self.usual, get_col)
        ]

    def if_missing(self, features: Sequence[str]) -> Column:
        """Return an array of the value that would be imputed for each feature if it were also missing."""

        def impute_without(name: str) -> Column:
            return self.stand_ins(
                lambda col_name: (
                    F.lit(None).cast("double") if col_name == name else F.col(col_name)
                )
            )

        baseline = self.stand_ins()
        overrides = {
            name: impute_without(name) for names in self.witnesses for name in names
        }
        fill_values = {
            name: overrides.get(name, baseline)[i]
            for i, name in enumerate(self.features)
        }
        return F.array(*(fill_values.get(name, F.lit(0.0)) for name in features))

    def with_inputs(self, users: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        """Add the model input array with missing values imputed. The original columns are left unchanged."""
        by_name = [dict(zip(self.features, row, strict=True)) for row in self.medians]
        aligned = replace(
            self,
            features=input_cols,
            medians=[[row.get(name, 0.0) for name in input_cols] for row in by_name],
        )
        return users.withColumn(
            INPUTS_COL, imputed_feature_array(input_cols, aligned.stand_ins())
        )

    def completed(self, users: DataFrame) -> DataFrame:
        """Return ``users`` with missing values imputed in the feature columns, as required for training."""
        other_cols = users.drop(*self.features).columns
        feature_exprs = [
            f"{INPUTS_COL}[{i}] AS `{name}`" for i, name in enumerate(self.features)
        ]
        return self.with_inputs(users, self.features).selectExpr(
            *(f"`{name}`" for name in other_cols), *feature_exprs
        )


def _medians_from_counts(
    users: DataFrame, events: Column, features: Sequence[str]
) -> dict[tuple[int, str], float]:
    """Return the lower median for each (event combination, feature) pair that has a non-null value.

    Flags and counts have low cardinality, so value counts are cheap. A quantile sketch would buffer and sort every row.
    """
    if not features:
        return {}
    arrays_df = users.select(
        events.alias("events"), raw_feature_array(features).alias("values")
    )
    exploded_df = arrays_df.select(
        "events", F.posexplode_outer("values").alias("place", "value")
    )
    count, value = F.col("count"), F.col("value")
    counts_df = materialize(
        exploded_df.filter(value.isNotNull())
        .groupBy("events", "place", "value")
        .count()
    )
    cumulative_df = with_running_totals(
        counts_df, [value], {"users": count}, ["events", "place"]
    )
    cum_users = F.col("cum_users")
    midpoint = F.col("total_users") / 2
    median_rows = cumulative_df.filter(
        (cum_users - count < midpoint) & (midpoint <= cum_users)
    ).collect()
    return {(row.events, features[row.place]): row.value for row in median_rows}


def _event_combination_id(
    indicator_cols: Sequence[Sequence[str]],
    defaults: Sequence[bool],
    get_col: Callable[[str], Column] = F.col,
) -> Column:
    bitmask = F.lit(0)
    for bit, (names, default) in enumerate(zip(indicator_cols, defaults, strict=True)):
        occurred = F.coalesce(
            *(nan_to_null(get_col(name)) > 0 for name in names), F.lit(default)
        )
        bitmask += F.when(occurred, 1 << bit).otherwise(0)
    return bitmask
