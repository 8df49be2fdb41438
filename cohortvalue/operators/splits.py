"""Chronological train, validation and test splits by signup date, so models are always evaluated on later users."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import LABEL, SIGNUP_DATE, SPLIT
from cohortvalue.functions.value import is_payer
from cohortvalue.settings import PRODUCTION_SETTINGS, SplitShares

TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")


@dataclass(frozen=True)
class SplitDates:
    """Start dates of the validation and test splits; ``None`` if no user has a signup date."""

    val_start: date | None
    test_start: date | None
    column: str = SIGNUP_DATE

    @classmethod
    def of(
        cls,
        users_df: DataFrame,
        shares: SplitShares = PRODUCTION_SETTINGS.split,
        column: str = SIGNUP_DATE,
    ) -> SplitDates:
        """Split the range from the earliest to the latest signup by ``shares``, rounding each down to whole days."""
        min_date, span_days = users_df.agg(
            F.min(column), F.datediff(F.max(column), F.min(column))
        ).first()
        if min_date is None:
            return cls(None, None, column)
        train_days, val_days = (
            timedelta(math.floor(span_days * share))
            for share in (shares.train, shares.val)
        )
        return cls(min_date + train_days, min_date + train_days + val_days, column)

    def holds(self, split: str) -> Column:
        """Return the predicate for membership in ``split``, using comparisons that push down to the Parquet scan."""
        signup_date = F.col(self.column)
        return {
            TRAIN: signup_date < self.val_start,
            VAL: (signup_date >= self.val_start) & (signup_date < self.test_start),
            TEST: signup_date >= self.test_start,
        }[split]

    def assign(self, users_df: DataFrame) -> DataFrame:
        """Add the split column, which is null for users without a signup date."""
        return users_df.withColumn(
            SPLIT, F.coalesce(*(F.when(self.holds(split), split) for split in SPLITS))
        )


def with_split(
    users_df: DataFrame,
    shares: SplitShares = PRODUCTION_SETTINGS.split,
    column: str = SIGNUP_DATE,
) -> DataFrame:
    """Add the split column, based on signup date or another date column."""
    return SplitDates.of(users_df, shares, column).assign(users_df)


def compute_class_balance(users_df: DataFrame) -> DataFrame:
    """Return each split's date range, user and payer counts, payer rate and the weight that balances the classes."""
    user_count = F.count("*")
    payer_count = F.count_if(is_payer(F.col(LABEL)))
    return users_df.groupBy(SPLIT).agg(
        F.min(SIGNUP_DATE).alias("first_date"),
        F.max(SIGNUP_DATE).alias("last_date"),
        user_count.alias("users"),
        payer_count.alias("payers"),
        (payer_count / user_count).alias("payer_rate"),
        F.coalesce(
            F.try_divide(user_count - payer_count, payer_count), F.lit(1.0)
        ).alias("positive_weight"),
    )
