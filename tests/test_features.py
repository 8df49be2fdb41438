"""Test cleaning, windowing and feature engineering on small event logs with hand-computed results."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from cohortvalue.operators import cohorts
from cohortvalue.operators.cleaning import clean_events
from cohortvalue.operators.features import user_features
from cohortvalue.operators.matrix import prepare_training
from cohortvalue.operators.window import clean_window_events, filter_observation_window
from cohortvalue.plans import preparation
from cohortvalue.settings import PRODUCTION_SETTINGS, FeatureSpec, PriorSettings
from cohortvalue.sources.schemas import LABELLED_EVENTS_SCHEMA
from cohortvalue.sources.tables import read_event_log, create_local_df
from tests.compare import assert_same_rows, get_physical_plan
from tests.samples import NAN, make_event, write_rows

EVENT_LOG = [
    make_event(1, "01-01", "01-01", label=100.0),
    make_event(1, "01-01", "01-01", label=100.0),
    make_event(1, "01-01", "01-02", "subscribe", revenue=10.0, label=100.0),
    make_event(1, "01-01", "01-03", label=100.0),
    make_event(1, "01-01", "01-04", "auto_renew_off", label=100.0),
    make_event(1, "01-01", "01-15", "renewal", revenue=10.0, label=100.0),
    make_event(1, "01-01", "01-16", "renewal", revenue=10.0, label=100.0),
    make_event(2, "01-02", "01-02"),
    make_event(3, "01-03", "01-03", country="DE"),
    make_event(3, "01-03", "01-04", "subscribe", "DE", 5.0),
    make_event(3, "01-03", "01-06", "refund", "DE", -5.0),
    make_event(4, "01-15", "01-14", country="DE", label=20.0),
    make_event(4, "01-15", "01-15", "free_trial", "DE", label=20.0),
    make_event(5, "01-21", "01-21", country="FR"),
    make_event(6, "01-22", "02-05"),
    make_event(7, "01-01", "01-01", country=None),
    make_event(8, "01-01", "01-01", "refund", revenue=-3.0, label=-3.0),
    make_event(9, "01-01", "01-01", label=0.001),
]


def compute_features_by_user(spark, rows, **options):
    raw_df = create_local_df(
        spark, [*rows, make_event(0, "06-01", "06-01")], LABELLED_EVENTS_SCHEMA
    )
    return {
        row.user_id: row
        for row in user_features(raw_df, labelled=True, **options).collect()
    }


@pytest.fixture(scope="module")
def log_path(tmp_path_factory):
    return write_rows(
        tmp_path_factory.mktemp("log") / "events.parquet",
        EVENT_LOG,
        LABELLED_EVENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def users(spark, log_path, tmp_path_factory):
    return preparation.write_training_features(
        spark, log_path, str(tmp_path_factory.mktemp("users"))
    )


def test_features_match_hand_computed_values(users):
    columns = [
        "user_id",
        "active_days_1_2",
        "active_days_3_5",
        "active_days_12_14",
        "max_consecutive_active_days_14",
    ]
    columns += [
        "two_week_revenue",
        "paywall_freq",
        "subscribe_renewal",
        "paywall_refund",
        "first_year_revenue_capped",
    ]
    expected = [
        (1, 2, 1, 1, 3, 20.0, 2, 1, 0, 96.8),
        (2, 0, 0, 0, 0, 0.0, 1, 0, 0, 0.0),
        (3, 1, 1, 0, 1, 0.0, 1, 0, 1, 0.0),
        (4, 0, 0, 0, 0, 0.0, 0, 0, 0, 20.0),
        (5, 0, 0, 0, 0, 0.0, 1, 0, 0, 0.0),
    ]
    assert len(users.columns) == 43
    assert_same_rows(users.select(columns), expected)


@pytest.mark.parametrize("smoothing", [0.0, 10.0])
def test_splits_weights_and_priors_match_hand_computed_values(users, smoothing):
    global_mean = 96.8 / 3
    us_prior = (96.8 + smoothing * global_mean) / (2 + smoothing)
    de_prior = smoothing * global_mean / (1 + smoothing)
    prepared_df = prepare_training(
        users, replace(PRODUCTION_SETTINGS, country_prior=PriorSettings(smoothing))
    ).rows
    assert_same_rows(
        prepared_df.select("user_id", "split", "class_weight", "country_avg_revenue"),
        [
            (1, "train", 2.0, us_prior),
            (2, "train", 1.0, us_prior),
            (3, "train", 1.0, de_prior),
        ]
        + [(4, "val", 1.0, de_prior), (5, "test", 1.0, global_mean)],
    )


def test_cleaning_audit_accounts_for_every_row(spark, log_path, tmp_path):
    funnel = preparation.audit_cleaning(spark, log_path, str(tmp_path))
    counts = {row.outcome: row.row_count for row in funnel.collect()}
    assert counts == dict(
        repeat=1,
        no_country=1,
        bad_label=2,
        bad_date=0,
        immature=1,
        outside_window=2,
        kept=11,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("user_id", "outcome"),
        [
            (1, "repeat"),
            (1, "outside_window"),
            (4, "outside_window"),
            (6, "immature"),
            (7, "no_country"),
        ]
        + [(8, "bad_label"), (9, "bad_label")],
    )


def test_retention_curve_matches_hand_computed_values(spark, log_path):
    window_events = clean_window_events(
        read_event_log(spark, log_path, labelled=True), labelled=True
    )
    rates = {0: 1.0, 1: 0.4, 2: 0.2, 3: 0.4, 14: 0.2}
    assert_same_rows(
        cohorts.retention_curve(cohorts.retention(window_events)),
        [(d, 5, rates.get(d, 0.0)) for d in range(15)],
    )


def test_window_filter_pushdown_matches_filtering_after_cleaning(spark, awkward_dir):
    raw_df = read_event_log(spark, f"{awkward_dir}/app_events.parquet", labelled=True)
    actual = clean_window_events(raw_df, labelled=True)
    assert_same_rows(
        actual,
        filter_observation_window(clean_events(raw_df, labelled=True)).select(
            actual.columns
        ),
    )


def test_deduplicates_on_all_columns_before_filling_missing_values(spark):
    variants = [
        {},
        {"revenue": NAN},
        {"revenue": 0.0},
        {"details": ""},
        {"operating_system": "ios"},
    ]
    assert (
        compute_features_by_user(
            spark,
            [make_event(1, "01-01", "01-01") | overrides for overrides in variants],
        )[1].paywall_freq
        == 4
    )


def test_events_with_null_name_count_toward_revenue_but_not_activity(spark):
    rows = [
        make_event(1, "01-01", "01-02", None, revenue=3.0),
        make_event(1, "01-01", "01-03", "other"),
    ]
    actual = compute_features_by_user(
        spark, [*rows, make_event(2, "01-01", "01-02", None)]
    )
    assert list(actual) == [1]
    assert (actual[1].two_week_revenue, actual[1].day_1, actual[1].day_2) == (3.0, 0, 1)


def test_conflicting_user_attributes_resolve_to_earliest_event(spark):
    rows = [
        make_event(1, "01-01", "01-05", country="AA", label=1.0),
        make_event(1, "01-02", "01-03", country="ZZ", label=2.0),
        make_event(1, "01-02", "01-03", country="DE", label=3.0),
    ]
    user = compute_features_by_user(spark, rows)[1]
    assert (user.first_event_date, user.country, user.first_year_revenue) == (
        date(2024, 1, 2),
        "DE",
        3.0,
    )


def test_supports_custom_feature_spec_and_as_of_date(spark):
    spec = FeatureSpec(
        last_day=3,
        day_intervals=((1, 2),),
        events=("open", "buy"),
        event_pairs=(("open", "buy"),),
    )
    rows = [
        make_event(1, "01-01", f"01-0{day}", name)
        for day, name in [(3, "open"), (4, "buy"), (5, "buy")]
    ]
    actual = compute_features_by_user(
        spark,
        [*rows, make_event(2, "01-02", "01-02")],
        spec=spec,
        as_of=date(2024, 1, 5),
    )
    assert list(actual) == [1]
    assert [actual[1][name] for name in spec.features] == [
        0,
        1,
        1,
        1,
        2,
        2,
        1,
        1,
        1,
        1,
        1,
        0.0,
    ]


def test_log_with_string_ids_and_timestamps_uses_elapsed_days(spark, tmp_path):
    signup = datetime(2024, 1, 1, 22)
    timestamps = [
        datetime(2024, 1, 1, 21),
        datetime(2024, 1, 2, 1),
        datetime(2024, 1, 2, 2),
        datetime(2024, 1, 3, 23),
    ]
    timestamps.append(datetime(2024, 3, 1))
    rows = [
        make_event("u1", "01-01", "01-01", event_date=ts, first_event_date=signup)
        for ts in timestamps
    ]
    schema_ddl = "user_id string, event_date timestamp_ntz, first_event_date timestamp_ntz, event_name string"
    path = write_rows(
        tmp_path / "log",
        rows,
        StructType.fromDDL(f"{schema_ddl}, country string, revenue float"),
    )
    (user,) = preparation.write_scoring_features(
        spark, path, str(tmp_path / "users")
    ).collect()
    assert (user.user_id, user.first_event_date) == ("u1", date(2024, 1, 1))
    assert (user.paywall_freq, user.day_1, user.day_2) == (3, 0, 1)


def test_feature_plan_shuffles_events_once_then_only_aggregates_and_has_no_python_udfs(
    spark, log_path
):
    plan = get_physical_plan(
        user_features(read_event_log(spark, log_path, labelled=True), labelled=True)
    )
    shuffle_inputs = [
        subplan.splitlines()[1]
        for subplan in plan.split("Exchange hashpartitioning")[1:]
    ]
    assert ["partial_bit_or" in node for node in shuffle_inputs] == [True, True, False]
    assert "IsNotNull(country)" in plan and "Python" not in plan and "Join" not in plan
