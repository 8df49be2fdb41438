"""Country prior: target encoding of each country by the mean target of its training users."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import COUNTRY, COUNTRY_PRIOR
from cohortvalue.operators.lookup import LookupTable
from cohortvalue.sources.workspace import materialize

GLOBAL_MEAN = "global_mean"


@dataclass(frozen=True)
class CountryPrior:
    """Mean target per country, with the global mean as a fallback for countries not seen in training."""

    means: LookupTable
    global_mean: float | None

    @classmethod
    def fit(
        cls, train: DataFrame, target: Column, smoothing: float = 0.0
    ) -> CountryPrior:
        """Fit on training users. ``smoothing`` is the pseudo-count that shrinks each country toward the global mean."""
        user_count = F.col("train_users")
        target_sum = F.col("total")
        by_country = train.groupBy(COUNTRY)
        sums_df = materialize(
            by_country.agg(
                F.count(target).alias("train_users"), F.sum(target).alias("total")
            )
        )
        global_mean = sums_df.agg(
            F.try_divide(F.sum(target_sum), F.sum(user_count))
        ).first()[0]
        smoothed_mean = F.try_divide(
            target_sum + F.lit(global_mean) * smoothing, user_count + smoothing
        )
        means_df = sums_df.filter(F.col(COUNTRY).isNotNull()).select(
            COUNTRY, user_count, smoothed_mean.alias(COUNTRY_PRIOR)
        )
        return cls(LookupTable.of(means_df, [COUNTRY]), global_mean)

    @classmethod
    def from_table(cls, table: DataFrame) -> CountryPrior:
        """Restore a prior from the saved output of ``to_table``."""
        row = table.select(GLOBAL_MEAN).first()
        return cls(
            LookupTable.of(table.drop(GLOBAL_MEAN), [COUNTRY]), row[0] if row else None
        )

    def to_table(self) -> DataFrame:
        """Return one row per country seen in training, with the global mean repeated on each row."""
        return self.means.table.withColumn(
            GLOBAL_MEAN, F.lit(self.global_mean).cast("double")
        )

    def transform(self, users_df: DataFrame) -> DataFrame:
        """Add the prior to every row. Null and unseen countries fall back to the global mean."""
        lookup = replace(
            self.means, table=self.means.table.select(COUNTRY, COUNTRY_PRIOR)
        )
        joined_df = lookup.join(users_df.drop(COUNTRY_PRIOR))
        return joined_df.withColumn(
            COUNTRY_PRIOR, F.coalesce(COUNTRY_PRIOR, F.lit(self.global_mean))
        )
