"""Column name constants shared across jobs."""

USER_ID = "user_id"
COUNTRY = "country"
OPERATING_SYSTEM = "operating_system"
SIGNUP_DATE = "first_event_date"
LABEL = "first_year_revenue"

EVENT_DATE = "event_date"
EVENT_NAME = "event_name"
REVENUE = "revenue"
RECEIVED_AT = "received_at"
SETTLED_AT = "settled_at"
DAYS_SINCE_SIGNUP = "days_since_signup"

EARLY_REVENUE = "two_week_revenue"
COUNTRY_PRIOR = "country_avg_revenue"

SPLIT = "split"
TARGET = "target"
IS_PAYER = "is_payer"
CLASS_WEIGHT = "class_weight"

RAW_SCORE = "raw_score"
PAYER_PROBABILITY = "payer_probability"
CONDITIONAL_REVENUE = "conditional_revenue"
PREDICTION = "predicted_ltv"
COHORT_PREDICTION = "avg_cohort_predicted_ltv"
SCORE_COLUMNS = (
    USER_ID,
    COUNTRY,
    SIGNUP_DATE,
    PAYER_PROBABILITY,
    CONDITIONAL_REVENUE,
    PREDICTION,
)
