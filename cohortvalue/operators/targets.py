"""Capped and log-transformed first-year revenue targets, which reduce the influence of the long tail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import LABEL
from cohortvalue.functions.numeric import clip
from cohortvalue.operators.quantiles import exact_quantiles
from cohortvalue.settings import CAP_QUANTILE

STUDY_CAP_QUANTILES = (0.98, 0.99)
STUDY_TARGETS = (
    f"{LABEL}_capped_98",
    f"{LABEL}_capped_99",
    f"{LABEL}_log",
    f"{LABEL}_capped_99_log",
)


def capped_label(cap: float | None) -> Column:
    """Return the label clipped to the range from 0 to ``cap``."""
    return clip(F.col(LABEL), 0.0, cap)


def with_training_targets(
    users_df: DataFrame, cap_quantile: float = CAP_QUANTILE
) -> DataFrame:
    """Add the label capped at ``cap_quantile`` (over all users, including zeros) and log1p of raw and capped labels."""
    (cap,) = exact_quantiles(users_df, LABEL, [cap_quantile])
    capped = capped_label(cap)
    return users_df.withColumns(
        {
            f"{LABEL}_capped": capped,
            f"{LABEL}_log": F.log1p(LABEL),
            f"{LABEL}_capped_log": F.log1p(capped),
        }
    )


def compute_study_caps(users_df: DataFrame) -> list[float | None]:
    """Compute the two label caps compared in exploratory analysis."""
    return exact_quantiles(users_df, LABEL, STUDY_CAP_QUANTILES)


def with_study_targets(
    users_df: DataFrame, caps: list[float | None] | None = None
) -> DataFrame:
    """Add the target variants for exploratory analysis, using ``caps`` or computing them from ``users_df``."""
    capped_98, capped_99 = map(capped_label, caps or compute_study_caps(users_df))
    return users_df.withColumns(
        dict(
            zip(
                STUDY_TARGETS,
                (capped_98, capped_99, F.log1p(LABEL), F.log1p(capped_99)),
            )
        )
    )
