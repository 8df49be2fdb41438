"""Labels from billing reports, which arrive long after signup and may be duplicated, corrected or late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import LABEL, SETTLED_AT, USER_ID
from cohortvalue.functions.numeric import is_not_missing
from cohortvalue.functions.value import is_usable_label

USABLE = "usable"


def current_labels(reports_df: DataFrame) -> DataFrame:
    """Return each user's latest non-missing label, breaking ties by smallest value. Supports streaming DataFrames."""
    latest = F.max(F.struct(SETTLED_AT, (-F.col(LABEL)).alias("negated")))
    labelled_df = reports_df.filter(is_not_missing(F.col(LABEL)))
    return labelled_df.groupBy(USER_ID).agg(
        (-latest["negated"]).alias(LABEL), latest[SETTLED_AT].alias(SETTLED_AT)
    )


def attach_labels(users_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Left join each user's current label and flag whether it is usable for training."""
    labels_df = current_labels(reports_df).select(USER_ID, LABEL)
    return users_df.join(labels_df, USER_ID, "left").withColumn(
        USABLE, is_usable_label(F.col(LABEL))
    )
