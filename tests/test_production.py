"""Train a model once, then test every scoring path that uses the saved model."""

import json
import subprocess
import sys
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from cohortvalue import cli
from cohortvalue.models.bundle import ModelBundle
from cohortvalue.models.hurdle import ValueEstimator
from cohortvalue.plans import refresh, scoring
from cohortvalue.queries import feature_tables, inputs, live, production
from cohortvalue.settings import PRODUCTION_SETTINGS, TargetSettings
from cohortvalue.sources.schemas import (
    LABEL_REPORTS_SCHEMA,
    LABELLED_EVENTS_SCHEMA,
    build_user_schema,
)
from cohortvalue.sources.tables import InputError
from cohortvalue.streaming.job import read_file_stream
from cohortvalue.streaming.users import LiveScoringJob
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    reference_roc_auc,
    run_sql,
)
from tests.samples import START_DATE, generate_edge_case_events, make_event, write_rows


def run_sql_as_pandas(sql, data_dir):
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=columns)


def assert_valid_scores(users, gate=0.007):
    assert (
        users.payer_probability.between(0, 1).all()
        and (users.conditional_revenue >= 0).all()
    )
    ungated_ltv = users.payer_probability * users.conditional_revenue
    np.testing.assert_array_equal(
        users.predicted_ltv, ungated_ltv.where(users.payer_probability >= gate, 0.0)
    )


@pytest.fixture(scope="module")
def metrics(spark, medium_dir):
    return production.train_value_model(
        spark, medium_dir, PRODUCTION_SETTINGS.with_tree_limit(10)
    ).first()


@pytest.fixture(scope="module")
def model_path(spark, medium_dir, metrics):
    return production.resolve_model_path(spark, medium_dir)


@pytest.fixture(scope="module")
def from_events(spark, medium_dir, model_path):
    return production.score_raw_events(spark, medium_dir)


@pytest.fixture(scope="module")
def from_features(spark, medium_dir, model_path):
    return production.score_ready_features(spark, medium_dir)


def test_model_beats_mean_baseline_on_held_out_users(metrics, medium_dir):
    users = run_sql_as_pandas(
        feature_tables.BUILD_TRAINING_FEATURES_SQL, medium_dir
    ).sort_values("first_event_date")
    targets = users.first_year_revenue_capped
    train = targets[: metrics.train_users]
    test = targets[metrics.train_users + metrics.val_users :]
    assert (metrics.test_users, metrics.true_total_revenue) == (
        len(test),
        pytest.approx(test.sum()),
    )
    assert metrics.clf_auc > 0.85 and metrics.rmse < 0.9 * np.sqrt(
        ((test - train.mean()) ** 2).mean()
    )


def test_manifest_contains_inputs_settings_and_metrics(model_path, metrics):
    (manifest,) = (
        json.loads(path.read_text())
        for path in Path(model_path).glob("*/manifest.json")
    )
    assert manifest["metrics"] == metrics.asDict() and manifest["inputs"] == list(
        PRODUCTION_SETTINGS.inputs
    )
    assert (
        manifest["settings"]["gate"],
        manifest["settings"]["classifier"]["max_depth"],
    ) == (0.007, 5)


def test_raw_event_scores_match_stored_feature_scores(
    spark, medium_dir, model_path, from_events, tmp_path
):
    assert_valid_scores(from_events.toArrow().to_pandas())
    cli.main(
        [
            "features",
            f"{medium_dir}/scoring_events.parquet",
            f"{tmp_path}/features",
            "--unlabelled",
        ]
    )
    cli.main(["score", model_path, f"{tmp_path}/features", str(tmp_path)])
    users = pd.read_parquet(tmp_path / "user_predictions")
    assert_same_rows(from_events.select(*users.columns), users.itertuples(index=False))
    cohorts = pd.read_parquet(tmp_path / "cohort_predictions").itertuples(index=False)
    assert_same_rows(
        cohorts, users.groupby("first_event_date").predicted_ltv.mean().items()
    )


def test_cohort_forecast_is_mean_of_user_predictions(spark, medium_dir, from_events):
    cohorts = (
        from_events.toArrow()
        .to_pandas()
        .groupby("first_event_date")
        .predicted_ltv.agg(["size", "mean"])
    )
    assert_same_rows(
        production.forecast_cohort_value(spark, medium_dir), cohorts.itertuples()
    )


def test_scores_every_row_despite_missing_values(
    spark, awkward_dir, model_path, tmp_path
):
    input_df = inputs.ready_users(spark, awkward_dir)
    model = ModelBundle.load(spark, model_path).model
    scored = model.transform(input_df)
    users = scored.toArrow().to_pandas()
    assert_valid_scores(users)
    assert (
        len(users) == 45
        and (
            users.country_avg_revenue[users.country.isna()] == model.prior.global_mean
        ).all()
    )
    assert_same_rows(
        model.transform(input_df.select(input_df.columns[::-1])).select(scored.columns),
        scored,
    )
    assert "Python" not in get_physical_plan(
        scored
    ) and "Exchange hashpartitioning" not in get_physical_plan(scored)
    with pytest.raises(InputError, match="day_2, renewal"):
        model.transform(input_df.drop("day_2", "renewal"))


def test_backtest_matches_reference_metrics(spark, medium_dir, from_events):
    labels = run_sql_as_pandas(
        feature_tables.ATTACH_SETTLED_LABELS_SQL, medium_dir
    ).query("usable")
    users = from_events.toArrow().to_pandas().merge(labels, on="user_id")
    actual = production.backtest_saved_model(spark, medium_dir).first()
    assert (actual.scored_users, actual.evaluated_users) == (
        from_events.count(),
        len(users),
    )
    assert actual.mae == pytest.approx(
        (users.predicted_ltv - users.first_year_revenue).abs().mean()
    )
    assert actual.clf_auc == pytest.approx(
        reference_roc_auc(users.payer_probability, users.first_year_revenue > 0)
    )


def test_streaming_scores_match_batch_scores(spark, medium_dir, from_features):
    assert_same_rows(live.stream_score_users(spark, medium_dir), from_features)


def test_streaming_job_fails_on_missing_feature_column(
    spark, awkward_dir, model_path, tmp_path
):
    inputs.ready_users(spark, awkward_dir).drop("day_5").write.parquet(
        f"{tmp_path}/in box/1"
    )
    stream = read_file_stream(
        spark, f"{tmp_path}/in box", build_user_schema(labelled=False)
    )
    with pytest.raises(Exception, match="lacks required columns: day_5"):
        LiveScoringJob(spark, str(tmp_path), model_path).catch_up(stream)


def test_incremental_refresh_matches_full_scoring(
    spark, medium_dir, model_path, from_events, tmp_path
):
    users = refresh.refresh_predictions(
        spark, model_path, f"{medium_dir}/scoring_events.parquet", str(tmp_path)
    )
    assert_same_rows(users, from_events.select(users.columns))
    cohort_means = from_events.groupBy("first_event_date").avg("predicted_ltv")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/{scoring.COHORT_TABLE}"), cohort_means
    )


def test_refresh_after_retraining_or_correction_matches_full_scoring(
    spark, model_path, tmp_path
):
    model_dir = f"{tmp_path}/model"
    log_dir = tmp_path / "log"
    store_dir = f"{tmp_path}/store"

    def refresh_and_verify():
        users = refresh.refresh_predictions(spark, model_dir, str(log_dir), store_dir)
        expected = scoring.score(
            spark, model_dir, str(log_dir), f"{tmp_path}/whole", raw_events=True
        )
        assert_same_rows(users, expected.users)
        assert_same_rows(
            spark.read.parquet(f"{store_dir}/{scoring.COHORT_TABLE}"), expected.cohorts
        )
        return dict(users.select("user_id", "predicted_ltv").collect())

    initial_bundle = ModelBundle.load(spark, model_path)
    initial_bundle.save(spark, model_dir)
    january = [
        make_event(1, "01-01", "01-02", "subscribe", revenue=9.0),
        make_event(2, "01-02", "01-02"),
    ]
    write_rows(
        log_dir / "january.parquet",
        [*january, make_event(3, "01-03", "01-03")],
        LABELLED_EVENTS_SCHEMA,
    )
    write_rows(
        log_dir / "february.parquet",
        [make_event(4, "02-01", "02-01")],
        LABELLED_EVENTS_SCHEMA,
    )
    assert refresh_and_verify()[1] > 0

    # User 2 moves to another cohort and user 3 is deleted, which leaves two cohorts empty.
    write_rows(
        log_dir / "january.parquet",
        [january[0], make_event(2, "01-01", "01-02")],
        LABELLED_EVENTS_SCHEMA,
    )
    assert set(refresh_and_verify()) == {1, 2}

    ModelBundle(initial_bundle.model.adjusted(gate=1.1), {}).save(spark, model_dir)
    assert refresh_and_verify() == {1: 0, 2: 0}


def test_subscriber_with_missing_revenue_scores_as_likely_payer(
    spark, medium_dir, model_path
):
    model = ModelBundle.load(spark, model_path).model
    users = inputs.ready_users(spark, medium_dir)
    payers = users.where("subscribe = 1 AND two_week_revenue > 0")

    def compute_mean_scores(**overrides):
        scored = model.transform(
            payers.withColumns(
                {name: F.lit(value).cast("double") for name, value in overrides.items()}
            )
        )
        return scored.agg(F.avg("payer_probability"), F.avg("predicted_ltv")).first()

    baseline = compute_mean_scores()
    assert (
        compute_mean_scores(two_week_revenue=None)
        == compute_mean_scores(two_week_revenue=np.nan)
        == pytest.approx(baseline, rel=0.3)
    )
    assert compute_mean_scores(two_week_revenue=None, subscribe=None)[0] > 0.9


def test_missing_feature_impact_matches_scoring_with_null_or_zero(
    spark, medium_dir, model_path, metrics
):
    impacts = {
        row.feature: row
        for row in production.missing_feature_impact(spark, medium_dir).collect()
    }
    assert set(impacts) == set(PRODUCTION_SETTINGS.stored_features)
    assert [row.rmse_intact for row in impacts.values()] == pytest.approx(
        [metrics.rmse] * 36
    )

    users = run_sql_as_pandas(
        feature_tables.BUILD_TRAINING_FEATURES_SQL, medium_dir
    ).sort_values("first_event_date")
    test_df = spark.createDataFrame(users[-metrics.test_users :])
    model = ModelBundle.load(spark, model_path).model
    for feature in ("two_week_revenue", "free_trial_freq"):
        for scenario, value in (("missing", None), ("zero", 0)):
            ablated_df = test_df.withColumns(
                {"affected": F.col(feature) != 0, feature: F.lit(value).cast("double")}
            )
            scored, row = (
                model.transform(ablated_df).toArrow().to_pandas(),
                impacts[feature],
            )
            rmse = np.sqrt(
                ((scored.predicted_ltv - scored.first_year_revenue_capped) ** 2).mean()
            )
            expected = (
                scored.affected.sum(),
                rmse,
                scored.payer_probability[scored.affected].mean(),
            )
            assert (
                row.affected_users,
                row[f"rmse_{scenario}"],
                row[f"probability_{scenario}"],
            ) == pytest.approx(expected)
    revenue = impacts["two_week_revenue"]
    assert (
        revenue.probability_missing > 0.8 * revenue.probability_intact
        and revenue.rmse_missing < revenue.rmse_zero
    )


def test_final_validation_curve_points_match_saved_model_metrics(
    spark, medium_dir, model_path, metrics
):
    users = run_sql_as_pandas(
        feature_tables.BUILD_TRAINING_FEATURES_SQL, medium_dir
    ).sort_values("first_event_date")
    val = spark.createDataFrame(users[metrics.train_users : -metrics.test_users])
    val = ModelBundle.load(spark, model_path).model.transform(val).toArrow().to_pandas()
    payers = val[val.first_year_revenue > 0]
    rmse = np.sqrt(
        ((payers.conditional_revenue - payers.first_year_revenue_capped) ** 2).mean()
    )
    auc = reference_roc_auc(val.raw_score, val.first_year_revenue > 0)
    curves = production.saved_validation_curves(spark, medium_dir)
    expected = [
        ("classifier", 10, 10, len(val), auc),
        ("regressor", 10, 10, len(payers), rmse),
    ]
    assert_same_rows(curves.where("boost_round = trees"), expected)
    assert curves.count() == 20


def test_feature_contributions_sum_to_saved_model_scores(
    spark, awkward_dir, model_path, tmp_path
):
    production.explain_saved_model(
        spark, awkward_dir, model_path, f"{tmp_path}/contributions"
    )
    contributions = pd.read_parquet(tmp_path / "contributions")
    input_df = inputs.ready_users(spark, awkward_dir)
    scored = (
        ModelBundle.load(spark, model_path)
        .model.transform(input_df)
        .toArrow()
        .to_pandas()
    )
    assert len(contributions) == len(scored) * 2 * 37
    assert (
        contributions.feature_value.isna().sum()
        == 2 * scored[list(PRODUCTION_SETTINGS.inputs)].isna().to_numpy().sum()
        > 0
    )

    groups = contributions.drop_duplicates().groupby(["stage", "user_id"])
    totals = groups.contribution.sum() + groups.base_value.first()
    users = scored.groupby("user_id").first()
    np.testing.assert_allclose(totals, groups.model_output.first(), atol=1e-9)
    np.testing.assert_allclose(1 / (1 + np.exp(-totals["classifier"])), users.raw_score)
    np.testing.assert_allclose(
        totals["regressor"].clip(lower=0), users.conditional_revenue
    )


def test_separate_process_reuses_saved_model_and_overwrites_both_tables(
    spark, medium_dir, from_features
):
    output = Path(inputs.output_path(spark, medium_dir, "feature_scores"))
    old_files = set(output.rglob("*.parquet"))
    manifests = set(output.parent.rglob("manifest.json"))
    script = f"""
from cohortvalue.queries import production
from cohortvalue.session import build_session
production.train_value_model = None
spark = build_session("local[2]", {{"spark.cohortvalue.output.dir": "{output.parents[1]}"}})
production.score_ready_features(spark, "{medium_dir}")
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(cli.__file__).parents[1],
        check=True,
        timeout=600,
    )
    assert len(old_files) >= 2 and not any(path.exists() for path in old_files)
    assert set(output.parent.rglob("manifest.json")) == manifests
    users = spark.read.parquet(str(output / scoring.USER_TABLE))
    assert_same_rows(users, from_features.select(users.columns))
    cohort_means = (
        users.dropna(subset="first_event_date")
        .groupBy("first_event_date")
        .avg("predicted_ltv")
    )
    assert_same_rows(
        spark.read.parquet(str(output / scoring.COHORT_TABLE)), cohort_means
    )


def test_retraining_publishes_better_model_and_failed_run_preserves_it(
    spark, medium_dir, model_path, tmp_path
):
    original_files = set(Path(model_path).rglob("*"))
    rows = production.retrain_and_promote(
        spark, medium_dir, output=str(tmp_path)
    ).collect()
    current, candidate = rows
    assert (current.model, candidate.model) == ("current", "candidate") and current[
        2:6
    ] == candidate[2:6]
    assert (candidate.published, current.published) == (
        candidate.rmse < current.rmse,
        candidate.rmse >= current.rmse,
    )
    assert (
        sum(current[2:5])
        == run_sql_as_pandas(
            feature_tables.ATTACH_SETTLED_LABELS_SQL, medium_dir
        ).usable.sum()
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/comparison"), rows)
    assert (
        ModelBundle.load(spark, f"{tmp_path}/candidate").metrics["rmse"]
        == candidate.rmse
    )
    assert set(Path(model_path).rglob("*")) == original_files

    log_path = f"{medium_dir}/scoring_events.parquet"
    empty_labels_path = write_rows(tmp_path / "labels", [], LABEL_REPORTS_SCHEMA)
    with pytest.raises(SystemExit, match="the train split has no users"):
        cli.main(["retrain", model_path, log_path, empty_labels_path, str(tmp_path)])
    best_model_path = f"{tmp_path}/candidate" if candidate.published else model_path
    assert ModelBundle.load(
        spark, f"{tmp_path}/published"
    ).curves == ModelBundle.load_curves(spark, best_model_path)


def test_model_with_custom_estimators_scores_identically_after_reload(
    spark, small_dir, tmp_path
):
    features = ("two_week_revenue", "paywall_freq")
    settings = replace(
        PRODUCTION_SETTINGS,
        features=features,
        target=TargetSettings(log=True),
        calibration="sigmoid",
        gate=0.3,
    )
    users = inputs.labelled_users(spark, small_dir)
    model = ValueEstimator(
        settings, DecisionTreeClassifier(maxDepth=2), DecisionTreeRegressor(maxDepth=2)
    ).fit(users)
    with pytest.raises(FileNotFoundError, match="no saved model"):
        ModelBundle.load(spark, str(tmp_path))
    ModelBundle(model, {"mae": 1.5}).save(spark, str(tmp_path))
    (tmp_path / "99990101T000000000000" / "classifier").mkdir(parents=True)

    loaded = ModelBundle.load(spark, str(tmp_path))
    assert (loaded.model.settings, loaded.metrics) == (settings, {"mae": 1.5})
    input_df = users.select("user_id", "country", *features)
    before, after = (
        fitted.transform(input_df).toArrow().to_pandas()
        for fitted in (model, loaded.model)
    )
    pd.testing.assert_frame_equal(before, after, check_exact=True)
    assert_valid_scores(after, gate=0.3)
    assert after.conditional_revenue.max() > 10


def test_reloaded_model_recovers_synthetic_signal_from_dirty_log_with_early_stopping(
    spark, tmp_path
):
    """Add 1,500 users to the edge-case events. Every fifth subscribes and pays 80 in the US, 20 elsewhere."""
    events = generate_edge_case_events(3)
    for user_id in range(1500):
        day = f"{START_DATE + timedelta(user_id % 59):%m-%d}"
        country = ["US", "DE"][user_id % 2]
        event_name, label = (
            ("paywall", 0.0)
            if user_id % 5
            else ("subscribe", {"US": 80.0, "DE": 20.0}[country])
        )
        events.append(
            make_event(
                user_id,
                day,
                day,
                event_name,
                country,
                revenue=label and 99.0,
                label=label,
            )
        )
    path = write_rows(tmp_path / "log", events, LABELLED_EVENTS_SCHEMA)
    tree_params = {"trees": 3, "max_depth": 3, "patience": 1, "column_sample": 1}
    cli.main(
        [
            "train",
            path,
            f"{tmp_path}/model",
            "--settings",
            json.dumps({"classifier": tree_params, "regressor": tree_params}),
        ]
    )

    scores = scoring.score(
        spark, f"{tmp_path}/model", path, str(tmp_path), raw_events=True
    ).scores
    users = (
        scores.where("user_id < 1500 AND first_event_date > '2024-02-22'")
        .toArrow()
        .to_pandas()
    )
    subscribers = users[users.user_id % 5 == 0]
    assert subscribers.groupby(
        "country"
    ).predicted_ltv.mean().to_dict() == pytest.approx({"US": 80, "DE": 20}, rel=0.1)
    assert users.drop(subscribers.index).predicted_ltv.max() < 1
