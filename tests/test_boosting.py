"""Test training, early stopping and feature attribution for the classifier and regressor stages."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from cohortvalue.models import boosting, curves, hurdle
from cohortvalue.models.attribution import (
    attribution_summary,
    attributions,
    top_features,
)
from cohortvalue.models.trees import truncate_ensemble, output_weights, load_tree_nodes
from cohortvalue.models.vectors import training_set
from cohortvalue.operators.matrix import prepare_training
from cohortvalue.operators.splits import VAL
from cohortvalue.queries import inputs
from cohortvalue.settings import (
    EXPERIMENT_SETTINGS,
    PRODUCTION_SETTINGS,
    TargetSettings,
    TreeSettings,
)
from cohortvalue.sources.tables import InputError
from tests.compare import reference_roc_auc
from tests.test_shapley import reference_shapley_value

SETTINGS = replace(
    EXPERIMENT_SETTINGS,
    features=("two_week_revenue", "free_trial_freq", "total_active_days_14"),
    classifier=TreeSettings(trees=4, max_depth=3, learning_rate=0.3, patience=50),
    regressor=TreeSettings(trees=3, max_depth=2, learning_rate=0.3, patience=50),
)


@pytest.fixture(scope="module")
def data(spark, medium_dir):
    return prepare_training(inputs.labelled_users(spark, medium_dir), SETTINGS)


@pytest.fixture(scope="module")
def classifier(data):
    return boosting.fit_classifier(data, SETTINGS)


@pytest.fixture(scope="module")
def regressor(data):
    return boosting.fit_regressor(data, SETTINGS)


@pytest.mark.parametrize(
    "scores, best",
    [
        ([1], 1),
        ([1, 3, 3, 2], 2),
        ([1, 3, 2, 4, 1], 4),
        ([1, 3, 2, 2, 9], 2),
        ([1, 2, 3, 4], 4),
    ],
)
def test_best_round_is_first_maximum_before_early_stopping(scores, best):
    assert boosting.best_round(scores, patience=2) == best


def test_auc_curve_matches_truncated_ensemble_scores(spark, data, classifier):
    assert (
        len(classifier.curve) == 4
        and classifier.best_metric == max(classifier.curve) > 0.85
    )
    assert classifier.model.getNumTrees == classifier.best_round
    for num_trees in (1, classifier.best_round):
        scored_df = hurdle.with_raw_score(
            data.split(VAL),
            truncate_ensemble(spark, classifier.model, num_trees),
            SETTINGS,
        )
        scores_pdf = scored_df.select("raw_score", "is_payer").toArrow().to_pandas()
        assert classifier.curve[num_trees - 1] == pytest.approx(
            reference_roc_auc(scores_pdf.raw_score, scores_pdf.is_payer > 0)
        )


def test_auc_curve_is_independent_of_block_boundaries(data, classifier, monkeypatch):
    no_early_stop_settings = replace(
        SETTINGS, classifier=replace(SETTINGS.classifier, patience=None)
    )
    monkeypatch.setattr(curves, "TREES_PER_BLOCK", 2)
    auc_curve = boosting.classifier_curve(
        data,
        SETTINGS,
        boosting.fit_classifier(data, no_early_stop_settings).model,
        skip=1,
    )
    assert tuple(auc_curve) == pytest.approx(classifier.curve[1:])


def test_rmse_curve_is_in_dollars_on_validation_payers(data, regressor):
    payers_pdf = (
        hurdle.with_conditional_revenue(data.payers(VAL), regressor.model, SETTINGS)
        .toArrow()
        .to_pandas()
    )
    assert regressor.best_metric == min(regressor.curve)
    assert regressor.best_metric == pytest.approx(
        np.sqrt(((payers_pdf.conditional_revenue - payers_pdf.target) ** 2).mean())
    )


def test_early_stopping_across_refits_matches_single_fit(spark, monkeypatch):
    """Each stump learns one of features a, b, c and d. The effect of d is reversed in the validation split."""
    users_df = spark.range(16 * 21).selectExpr(
        "id AS user_id",
        "date_add(DATE '2024-01-01', int(id DIV 16)) AS first_event_date",
        "'US' AS country",
        *(f"getbit(id, {bit}) AS {name}" for bit, name in enumerate("abcd")),
        "20D + 8 * a + 4 * b + 2 * c + if(id DIV 16 < 14, d, -d) AS first_year_revenue",
    )
    tree_settings = TreeSettings(
        trees=500,
        max_depth=1,
        learning_rate=0.5,
        row_sample=1,
        column_sample=1,
        patience=1,
    )
    settings = replace(
        SETTINGS, features=tuple("abcd"), country_prior=None, regressor=tree_settings
    )
    calls = []
    original_rmse_by_round = boosting.rmse_by_round

    def spy_rmse_by_round(model, skip, df):
        calls.append((skip, original_rmse_by_round(model, 0, df)))
        return original_rmse_by_round(model, skip, df)

    monkeypatch.setattr(boosting, "rmse_by_round", spy_rmse_by_round)
    monkeypatch.setattr(boosting, "GROWTH", 2)
    stage = boosting.fit_regressor(prepare_training(users_df, settings), settings)
    (_, first_curve), (skipped_rounds, second_curve) = calls
    assert first_curve == pytest.approx(second_curve[:2]) and skipped_rounds == 2
    assert np.square(stage.curve) == pytest.approx([6.25, 2.25, 1.25, 2.0])
    assert stage.model.getNumTrees == stage.best_round == 3


@pytest.mark.parametrize("name", ["classifier", "regressor"])
def test_attributions_sum_to_model_output_and_match_reference_shapley_values(
    spark, request, data, name
):
    model = request.getfixturevalue(name).model
    features = list(SETTINGS.inputs)
    attributions_df = attributions(model, data.payers(VAL), features)
    pdf = attributions_df.toArrow().to_pandas()
    by_user = pdf.groupby("user_id")
    assert (
        len(pdf) == data.sizes[VAL].payers * len(features)
        and pdf.base_value.nunique() == 1
    )
    totals = by_user.contribution.sum() + by_user.base_value.first()
    np.testing.assert_allclose(totals, by_user.model_output.first(), atol=1e-9)

    user_pdf = pdf[pdf.user_id == pdf.user_id.max()].set_index("feature").loc[features]
    trees = list(zip(load_tree_nodes(spark, model), output_weights(model)))
    for feature_index, contribution in enumerate(user_pdf.contribution):
        expected = sum(
            weight
            * reference_shapley_value(
                nodes, list(user_pdf.feature_value), feature_index
            )
            for nodes, weight in trees
        )
        assert contribution == pytest.approx(expected, abs=1e-9)

    top_importances = pdf.contribution.abs().groupby(pdf.feature).mean().nlargest(2)
    expected_ranking = [
        (rank, feature, pytest.approx(mean))
        for rank, (feature, mean) in enumerate(top_importances.items(), start=1)
    ]
    assert [
        tuple(row)
        for row in top_features(attribution_summary(attributions_df), 2).collect()
    ] == expected_ranking


def test_regressor_learns_rare_high_value_segment_in_large_dataset(spark):
    users_df = spark.range(1_500_000).selectExpr(
        "id AS user_id",
        "date_add(DATE '2024-01-01', int(id % 101)) AS first_event_date",
        "'US' AS country",
        "int(id < 60) AS rare",
        "if(id < 60, 500D, 10D) AS first_year_revenue",
    )
    settings = replace(
        PRODUCTION_SETTINGS,
        features=("rare",),
        country_prior=None,
        target=TargetSettings(cap_quantile=None),
    )
    data = prepare_training(users_df, settings)
    model = boosting.fit_regressor(data, settings.with_tree_limit(1)).model
    scored_df = hurdle.with_conditional_revenue(
        data.rows.where("user_id IN (0, 60)"), model, settings
    )
    assert data.sizes["train"].payers > 1_000_000
    assert dict(
        scored_df.select("rare", "conditional_revenue").collect()
    ) == pytest.approx({1: 500, 0: 10})


def test_model_is_independent_of_cluster_size(spark, medium_dir, monkeypatch):
    replicated_df = inputs.labelled_users(spark, medium_dir).withColumn(
        "copy", F.explode(F.lit(list(range(6))))
    )
    data = prepare_training(
        replicated_df.withColumn("user_id", F.expr("user_id * 6 + copy")), SETTINGS
    )

    def fit_trees(parallelism):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        model = boosting.fit_classifier(
            data, replace(SETTINGS, classifier=TreeSettings(trees=2, max_depth=3))
        ).model
        return load_tree_nodes(spark, model)

    assert fit_trees(2) == fit_trees(64)


def test_training_set_is_independent_of_input_partitioning(spark):
    users_df = spark.range(500).selectExpr("id AS user_id", "id AS a")
    results = [
        training_set(df, ["a"], F.lit(0), F.lit(1.0), 500).collect()
        for df in (users_df, users_df.repartition(7))
    ]
    assert results[0] == results[1]


def test_fit_without_payers_raises_input_error(spark, small_dir):
    users_df = inputs.labelled_users(spark, small_dir).withColumn(
        "first_year_revenue", F.lit(0.0)
    )
    with pytest.raises(InputError, match="the train split has no payers"):
        hurdle.ValueEstimator(SETTINGS).fit(users_df)
