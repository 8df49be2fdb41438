from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from cohortvalue.operators.matrix import prepare_scoring, prepare_training
from cohortvalue.operators.sampling import sample_users
from cohortvalue.operators.splits import TRAIN, SplitDates
from cohortvalue.queries import feature_tables, inputs
from cohortvalue.settings import PRODUCTION_SETTINGS, TargetSettings
from cohortvalue.sources.tables import InputError
from tests.compare import assert_same_rows, get_physical_plan
from tests.samples import START_DATE


@pytest.fixture(scope="module")
def users(spark, awkward_dir):
    return inputs.labelled_users(spark, awkward_dir)


def test_90_day_range_splits_at_days_62_and_75(users):
    assert SplitDates.of(users) == SplitDates(
        START_DATE + timedelta(62), START_DATE + timedelta(75)
    )


def test_single_signup_date_yields_only_test_split_and_null_prior(users):
    data = prepare_training(
        users.withColumn("first_event_date", F.lit(date(2024, 5, 1)))
    )
    assert_same_rows(
        data.rows.select("split", "class_weight", "country_avg_revenue").distinct(),
        [("test", 1.0, None)],
    )
    with pytest.raises(
        InputError, match="the train split has no users; the val split has no users"
    ):
        data.require(users=["train", "val", "test"])


def test_train_only_cap_prevents_label_leakage(users):
    settings = replace(
        PRODUCTION_SETTINGS, target=TargetSettings(cap_on_train_only=True)
    )
    before = prepare_training(users, settings)
    perturbed_label = F.when(
        before.dates.holds(TRAIN), F.col("first_year_revenue")
    ).otherwise(1e6)
    after = prepare_training(
        users.withColumn("first_year_revenue", perturbed_label), settings
    )
    assert_same_rows(after.split(TRAIN), before.split(TRAIN))
    assert "Exchange hashpartitioning" not in get_physical_plan(before.split(TRAIN))


def test_error_lists_missing_feature_columns(users):
    incomplete_df = users.drop("day_3", "refund_freq")
    with pytest.raises(InputError, match="day_3, refund_freq"):
        prepare_training(incomplete_df)
    with pytest.raises(InputError, match="day_3, refund_freq"):
        prepare_scoring(incomplete_df, PRODUCTION_SETTINGS.stored_features, None)


def test_sample_selects_smallest_hashes_regardless_of_partitioning(spark):
    users = spark.range(20_000).select(F.col("id").alias("user_id"))
    expected = users.orderBy(F.xxhash64(F.lit(314), "user_id")).limit(300).collect()
    assert_same_rows(sample_users(users.repartition(7), 300), expected)
    assert set(sample_users(users, 300, seed=1).collect()) != set(expected)
    assert sample_users(users.where("user_id < 40"), 300).count() == 40


def test_user_sample_is_representative(spark, medium_dir):
    all_users = inputs.labelled_users(spark, medium_dir).toArrow().to_pandas()
    sample = feature_tables.sample_users(spark, medium_dir).toArrow().to_pandas()
    assert sample.user_id.nunique() == len(sample.merge(all_users)) == 5000
    for column in ("user_id", "first_event_date", "first_year_revenue"):
        median = sorted(all_users[column])[len(all_users) // 2]
        assert (sample[column] > median).mean() == pytest.approx(
            (all_users[column] > median).mean(), abs=0.03
        )
