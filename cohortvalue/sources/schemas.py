"""Schema definitions for all input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cohortvalue.columns import COUNTRY, EARLY_REVENUE, LABEL, SIGNUP_DATE, USER_ID
from cohortvalue.settings import DEFAULT_SPEC, FeatureSpec


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


LABELLED_EVENTS_SCHEMA = _schema(
    user_id=LongType(),
    event_date=StringType(),
    first_event_date=StringType(),
    event_name=StringType(),
    country=StringType(),
    operating_system=StringType(),
    revenue=DoubleType(),
    first_year_revenue=DoubleType(),
    received_at=TimestampNTZType(),
    details=StringType(),
)
UNLABELLED_EVENTS_SCHEMA = StructType(
    [field for field in LABELLED_EVENTS_SCHEMA if field.name != LABEL]
)
# Feature computation only uses these columns for deduplication, so an event log may omit them.
OPTIONAL_EVENT_COLUMNS = ("operating_system", "received_at", "details")

LABEL_REPORTS_SCHEMA = _schema(
    user_id=LongType(), first_year_revenue=DoubleType(), settled_at=TimestampNTZType()
)

STAGE_SCORES_SCHEMA = _schema(
    user_id=LongType(),
    country=StringType(),
    first_event_date=DateType(),
    payer_score=DoubleType(),
    revenue_score=DoubleType(),
    log_revenue_score=DoubleType(),
    first_year_revenue=DoubleType(),
)


def build_user_schema(
    *,
    labelled: bool,
    spec: FeatureSpec = DEFAULT_SPEC,
    features: tuple[str, ...] | None = None
) -> StructType:
    """Build the feature table schema for ``features`` (default: all in the spec). Features not in the spec are doubles."""
    feature_types = dict.fromkeys(spec.features, IntegerType())
    feature_types |= dict.fromkeys(spec.event_counts.values(), LongType()) | {
        EARLY_REVENUE: DoubleType()
    }
    column_types = {USER_ID: LongType(), SIGNUP_DATE: DateType(), COUNTRY: StringType()}
    column_types |= {
        name: feature_types.get(name, DoubleType())
        for name in features or spec.features
    }
    return _schema(**column_types, **({LABEL: DoubleType()} if labelled else {}))
