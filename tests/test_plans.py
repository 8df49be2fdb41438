"""Test the physical plans of queries over the event log, the largest table."""

import re
from datetime import date

import pytest

from cohortvalue.operators.cleaning import with_parsed_dates
from cohortvalue.operators.features import user_features
from cohortvalue.queries import event_log, inputs
from tests.compare import assert_same_rows, executed_plans, get_physical_plan


def test_events_are_hash_aggregated_before_any_sort(spark, small_dir):
    features = user_features(inputs.app_events(spark, small_dir), labelled=True)
    for result in (features, event_log.user_dimension(spark, small_dir)):
        pre_sort_plan = get_physical_plan(result).rpartition("Sort")[2]
        assert re.search(
            r"HashAggregate\(keys=\[user_id.*partial_min\(event_date", pre_sort_plan
        )


@pytest.mark.parametrize("typed", [False, True])
def test_backfill_pushes_signup_date_filter_down_to_scan(
    spark, small_dir, tmp_path, typed
):
    raw_events = inputs.app_events(spark, small_dir).distinct()
    (with_parsed_dates(raw_events) if typed else raw_events).write.parquet(
        f"{tmp_path}/log"
    )
    with executed_plans(spark) as plans:
        users = user_features(
            spark.read.parquet(f"{tmp_path}/log"),
            labelled=True,
            as_of=date(2024, 3, 16),
        ).collect()
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(first_event_date,2024-03-01\)", plans[-1]
    )

    early_signup_events = raw_events.filter(
        "try_to_date(first_event_date) <= '2024-03-01'"
    )
    assert_same_rows(
        users, user_features(early_signup_events, labelled=True, as_of=date(2030, 1, 1))
    )
