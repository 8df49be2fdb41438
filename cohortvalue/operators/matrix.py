"""Preparation of model inputs for training and scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import (
    CLASS_WEIGHT,
    COUNTRY,
    IS_PAYER,
    LABEL,
    SIGNUP_DATE,
    SPLIT,
    TARGET,
    USER_ID,
)
from cohortvalue.functions.numeric import is_not_missing
from cohortvalue.functions.value import is_payer
from cohortvalue.operators.cleaning import replace_nan_with_null
from cohortvalue.operators.priors import CountryPrior
from cohortvalue.operators.quantiles import exact_quantiles
from cohortvalue.operators.splits import (
    SPLITS,
    TRAIN,
    SplitDates,
    compute_class_balance,
)
from cohortvalue.operators.targets import capped_label
from cohortvalue.session import run_concurrently
from cohortvalue.settings import PRODUCTION_SETTINGS, ModelSettings
from cohortvalue.sources.tables import InputError, require_columns


class SplitSize(NamedTuple):
    users: int = 0
    payers: int = 0
    positive_weight: float = 1.0


@dataclass(frozen=True)
class TrainingData:
    """Labelled users with their split, payer label, class weight, target in dollars and country prior.

    ``rows`` is a projection of the stored feature table, so selecting a split is a filtered scan.
    """

    rows: DataFrame
    dates: SplitDates
    sizes: Mapping[str, SplitSize]
    cap: float | None
    prior: CountryPrior | None

    def split(self, name: str) -> DataFrame:
        return self.rows.filter(self.dates.holds(name))

    def payers(self, name: str) -> DataFrame:
        return self.split(name).filter(is_payer(F.col(LABEL)))

    def require(
        self,
        *,
        users: Sequence[str] = (),
        payers: Sequence[str] = (),
        others: Sequence[str] = (),
    ) -> None:
        """Raise ``InputError`` unless the listed splits contain users, payers and non-payers, respectively."""
        sizes = self.sizes
        missing = [(split, "users") for split in users if not sizes[split].users]
        missing += [(split, "payers") for split in payers if not sizes[split].payers]
        missing += [
            (split, "non-payers")
            for split in others
            if sizes[split].users == sizes[split].payers
        ]
        if missing:
            problems = "; ".join(
                f"the {split} split has no {population}"
                for split, population in missing
            )
            split_boundaries = f"validation starts on {self.dates.val_start}, testing on {self.dates.test_start}"
            raise InputError(f"Cannot fit the model: {problems} ({split_boundaries})")


def prepare_training(
    users: DataFrame,
    settings: ModelSettings = PRODUCTION_SETTINGS,
    dates: SplitDates | None = None,
) -> TrainingData:
    """Split a stored feature table, derive the target and fit the country prior on the training split.

    Users without a label or signup date cannot be used for training or evaluation and are dropped. ``dates``
    overrides the default split, which is based on fractions of the signup period.
    """
    require_columns(
        users.columns,
        [USER_ID, SIGNUP_DATE, COUNTRY, *settings.stored_features, LABEL],
        "The feature table",
    )
    spark = users.sparkSession
    users = users.filter(is_not_missing(F.col(LABEL)) & F.col(SIGNUP_DATE).isNotNull())
    compute_split_dates = partial(SplitDates.of, users, settings.split)
    if dates or settings.target.cap_on_train_only:
        dates = dates or compute_split_dates()
        cap = _compute_label_cap(
            (
                users.filter(dates.holds(TRAIN))
                if settings.target.cap_on_train_only
                else users
            ),
            settings,
        )
    else:
        dates, cap = run_concurrently(
            spark, [compute_split_dates, partial(_compute_label_cap, users, settings)]
        )

    is_paying = is_payer(F.col(LABEL))
    prepared_df = dates.assign(users).withColumns(
        {IS_PAYER: is_paying.cast("int"), TARGET: capped_label(cap)}
    )
    fit_prior = partial(_fit_prior, prepared_df.filter(dates.holds(TRAIN)), settings)
    class_balance, prior = run_concurrently(
        spark, [compute_class_balance(prepared_df).collect, fit_prior]
    )
    sizes = dict.fromkeys(SPLITS, SplitSize())
    sizes |= {
        row[SPLIT]: SplitSize(row.users, row.payers, row.positive_weight)
        for row in class_balance
    }
    weight = F.when(
        dates.holds(TRAIN) & is_paying, sizes[TRAIN].positive_weight
    ).otherwise(1.0)
    prepared_df = prepared_df.withColumn(CLASS_WEIGHT, weight)
    return TrainingData(
        prior.transform(prepared_df) if prior else prepared_df, dates, sizes, cap, prior
    )


def _compute_label_cap(users: DataFrame, settings: ModelSettings) -> float | None:
    quantile = settings.target.cap_quantile
    return None if quantile is None else exact_quantiles(users, LABEL, [quantile])[0]


def _fit_prior(train: DataFrame, settings: ModelSettings) -> CountryPrior | None:
    prior_settings = settings.country_prior
    if prior_settings is None:
        return None
    use_log_target = settings.target.log and not prior_settings.in_dollars
    return CountryPrior.fit(
        train,
        F.log1p(TARGET) if use_log_target else F.col(TARGET),
        prior_settings.smoothing,
    )


def prepare_scoring(
    users: DataFrame, features: Sequence[str], prior: CountryPrior | None
) -> DataFrame:
    """Validate required columns, replace NaN with null and add the country prior, if any. No rows are dropped."""
    require_columns(
        users.columns, [*features, COUNTRY] if prior else features, "The scoring input"
    )
    users = replace_nan_with_null(users)
    return prior.transform(users) if prior else users
