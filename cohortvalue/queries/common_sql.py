"""DuckDB common table expressions (CTEs) shared by the reference SQL statements.

They favour readability, using unpartitioned windows and plain joins, and share no code with the Spark jobs.
"""

EVENTS = ("auto_renew_off", "free_trial", "paywall", "refund", "renewal", "subscribe")
INTERVALS = ((1, 2), (3, 5), (6, 8), (9, 11), (12, 14))
FEATURES = (
    *(f"day_{day}" for day in range(1, 15)),
    *(f"active_days_{start}_{end}" for start, end in INTERVALS),
    "total_active_days_14",
    "max_consecutive_active_days_14",
    *EVENTS,
    "subscribe_renewal",
    "paywall_refund",
    *(f"{event}_freq" for event in EVENTS),
    "two_week_revenue",
)
FEATURE_LIST = ", ".join(FEATURES)
USABLE_LABEL_PREDICATE = (
    "coalesce(first_year_revenue = 0 OR first_year_revenue > 0.001, false)"
)


def nan_to_null_sql(column: str) -> str:
    """Return a SQL expression that replaces NaN with NULL.

    The value is compared as a string because DuckDB may evaluate ``isnan`` from Parquet statistics, which exclude NaN.
    """
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


def parse_date_sql(column: str) -> str:
    return rf"CASE WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d') THEN try_cast({column} AS DATE) END"


def _build_event_ctes(table: str, labelled: bool) -> str:
    """Build the ``distinct_rows``, ``clean``, ``window_rows`` and ``users`` CTEs for an event table."""
    label_sql = ", first_year_revenue" if labelled else ""
    double_cols = ("revenue", "first_year_revenue") if labelled else ("revenue",)
    return f"""
distinct_rows AS (
    SELECT DISTINCT * REPLACE ({", ".join(f"{nan_to_null_sql(name)} AS {name}" for name in double_cols)})
    FROM {table}
),
clean AS (
    SELECT * REPLACE ({parse_date_sql("event_date")} AS event_date, {parse_date_sql("first_event_date")} AS first_event_date,
                      coalesce(revenue, 0) AS revenue)
    FROM distinct_rows WHERE country IS NOT NULL AND {USABLE_LABEL_PREDICATE if labelled else "true"}
),
window_rows AS (
    SELECT *, (event_date - first_event_date)::INT AS days_since_signup FROM clean
    WHERE event_date - first_event_date BETWEEN 0 AND 14
      AND first_event_date <= (SELECT max(event_date) FROM clean) - 15
),
first_rows AS (
    SELECT user_id, first_event_date, country{label_sql} FROM window_rows
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_date, first_event_date, country{label_sql}) = 1
),
active AS (
    SELECT user_id, day, count(*) OVER (PARTITION BY user_id, island) AS run
    FROM (SELECT *, day - row_number() OVER (PARTITION BY user_id ORDER BY day) AS island
          FROM (SELECT DISTINCT user_id, days_since_signup AS day FROM window_rows
                WHERE event_name IS NOT NULL AND days_since_signup > 0))
),
engagement AS (
    SELECT user_id,
           {", ".join(f"(count(day) FILTER (day = {day}))::INT AS day_{day}" for day in range(1, 15))},
           {", ".join(f"(count(day) FILTER (day BETWEEN {start} AND {end}))::INT AS active_days_{start}_{end}"
                      for start, end in INTERVALS)},
           count(day)::INT AS total_active_days_14, coalesce(max(run), 0)::INT AS max_consecutive_active_days_14
    FROM first_rows LEFT JOIN active USING (user_id) GROUP BY user_id
),
counts AS (
    SELECT user_id, {", ".join(f"count(*) FILTER (event_name = '{event}') AS {event}_freq" for event in EVENTS)},
           sum(revenue) AS two_week_revenue
    FROM window_rows GROUP BY user_id HAVING count(event_name) > 0
),
flags AS (
    SELECT *, {", ".join(f"({event}_freq > 0)::INT AS {event}" for event in EVENTS)},
           (least(subscribe_freq, renewal_freq) > 0)::INT AS subscribe_renewal,
           (least(paywall_freq, refund_freq) > 0)::INT AS paywall_refund
    FROM counts
),
users AS (
    SELECT user_id, first_event_date, country, {FEATURE_LIST}{label_sql}
    FROM first_rows JOIN engagement USING (user_id) JOIN flags USING (user_id)
)"""


APP_EVENTS_CTE = _build_event_ctes("app_events", labelled=True)
SCORING_EVENTS_CTE = _build_event_ctes("scoring_events", labelled=False)

PROFILES_CTE = f"""{APP_EVENTS_CTE},
profiles AS (
    SELECT user_id, operating_system, country, first_year_revenue FROM clean WHERE operating_system IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, operating_system, country
                               ORDER BY event_date NULLS LAST, first_year_revenue) = 1
),
pooled AS (
    SELECT *, CASE WHEN country_share < 0.009 THEN 'Other' ELSE country END AS country_clean
    FROM (SELECT *, count(*) OVER (PARTITION BY country) / count(*) OVER () AS country_share FROM profiles)
)"""

RETENTION_CTE = """
retention AS (
    SELECT first_event_date, days_since_signup, cohort_size, count(DISTINCT user_id) AS active_users,
           count(DISTINCT user_id) / cohort_size AS retention_rate
    FROM (SELECT first_event_date, cohort_size, unnest(range(15))::INT AS days_since_signup
          FROM (SELECT first_event_date, count(DISTINCT user_id) AS cohort_size FROM window_rows GROUP BY 1))
    LEFT JOIN window_rows USING (first_event_date, days_since_signup)
    GROUP BY first_event_date, days_since_signup, cohort_size
)"""

KNOWN_LABEL_PREDICATE = f"{nan_to_null_sql('first_year_revenue')} IS NOT NULL"

CURRENT_LABELS_CTE = f"""
current_labels AS (
    SELECT user_id, first_year_revenue, settled_at FROM settled_labels WHERE {KNOWN_LABEL_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY settled_at DESC, first_year_revenue) = 1
)"""

TARGET_VARIANTS_CTE = """
variants AS (
    SELECT *, ln(1 + first_year_revenue) AS first_year_revenue_log,
           ln(1 + first_year_revenue_capped_99) AS first_year_revenue_capped_99_log
    FROM (SELECT *,
                 least(first_year_revenue, quantile_cont(first_year_revenue, 0.98) OVER ())
                     AS first_year_revenue_capped_98,
                 least(first_year_revenue, quantile_cont(first_year_revenue, 0.99) OVER ())
                     AS first_year_revenue_capped_99
          FROM labelled_users)
)"""

SPLIT_USERS_CTE = f"""{TARGET_VARIANTS_CTE},
split_users AS (
    SELECT *, first_year_revenue_capped_99 AS target,
           CASE WHEN age < floor(span * 0.7::DOUBLE) THEN 'train'
                WHEN age < floor(span * 0.7::DOUBLE) + floor(span * 0.15::DOUBLE) THEN 'val'
                ELSE 'test' END AS split
    FROM (SELECT *, first_event_date - min(first_event_date) OVER () AS age,
                 max(first_event_date) OVER () - min(first_event_date) OVER () AS span
          FROM variants)
),
train AS (SELECT * FROM split_users WHERE split = 'train'),
country_sums AS (SELECT country, count(*) AS n, sum(target) AS total FROM train GROUP BY country)"""

PREDICTIONS_CTE = f"""
predictions AS (
    SELECT *, CASE WHEN payer_score < 0.007 THEN 0 ELSE ungated END AS predicted_ltv
    FROM (SELECT *, payer_score * greatest(revenue_score, 0) AS ungated FROM model_scores)
),
labelled AS (SELECT *, first_year_revenue AS y FROM predictions WHERE {KNOWN_LABEL_PREDICATE})"""
