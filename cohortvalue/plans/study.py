"""Model selection study: select the features, gate threshold and target in turn, then explain and evaluate the model.

All selection uses the validation split. The test split is scored once, by the selected model.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from json import dumps

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortvalue.columns import TARGET
from cohortvalue.models.attribution import top_features
from cohortvalue.operators.gates import COARSE_GATES, format_gate, sweep_gates
from cohortvalue.operators.splits import TEST, VAL
from cohortvalue.plans import experiments
from cohortvalue.plans.experiments import Experiment
from cohortvalue.session import run_concurrently
from cohortvalue.settings import EXPERIMENT_SETTINGS, ModelSettings
from cohortvalue.sources.tables import read_users, create_local_df, write_table
from cohortvalue.sources.workspace import materialize

FINE_GATE_STEPS = 10
# Maximum relative error in predicted total revenue for a target to be acceptable for budgeting.
REVENUE_TOLERANCE = 0.1


@dataclass(frozen=True)
class StudyResult:
    """The selected settings and all supporting metrics as ``(step, candidate, chosen, metric, value)`` rows."""

    settings: ModelSettings
    findings: DataFrame


def run_study(
    spark: SparkSession,
    users_path: str,
    output_dir: str,
    base_settings: ModelSettings = EXPERIMENT_SETTINGS,
) -> StudyResult:
    """Run all study steps, writing each step's table under ``output_dir``.

    Selects the feature set with the lowest RMSE, then the gate threshold that best matches total revenue, then the
    target with the lowest normalised MAE among those within ``REVENUE_TOLERANCE`` of total revenue.
    """
    users = read_users(spark, users_path, labelled=True, settings=base_settings)

    def write_output(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{output_dir}/{name}")

    scenarios = experiments.fit_variants(
        users, experiments.build_feature_scenarios(base_settings)
    )
    scenario_metrics = write_output(
        "scenarios", experiments.compare_experiments(scenarios, "scenario", VAL)
    )
    best_scenario = _select_best_candidate(scenario_metrics, lambda row: row.rmse)
    best_experiment = scenarios[best_scenario]

    def select_gate_and_target() -> tuple[Experiment, dict[str, DataFrame]]:
        best_gate, gate_metrics = _tune_gate(materialize(best_experiment.scores(VAL)))
        target_variants = _fit_target_variants(users, best_experiment, best_gate)
        target_metrics = write_output(
            "targets", experiments.compare_experiments(target_variants, "variant", VAL)
        )
        best_target = _select_best_candidate(
            target_metrics,
            lambda row: (
                max(_revenue_ratio_error(row), REVENUE_TOLERANCE),
                row.nmae or 0.0,
            ),
        )
        gate_results = _unpivot_results(
            write_output("gates", gate_metrics), format_gate(best_gate)
        )
        return target_variants[best_target], {
            "gate": gate_results,
            "target": _unpivot_results(target_metrics, best_target),
        }

    def explain_model() -> dict[str, DataFrame]:
        return {
            f"{stage}_features": _unpivot_results(
                top_features(write_output(f"{stage}_features", summary)).drop(
                    "feature_rank"
                )
            )
            for stage, summary in best_experiment.attribution_summaries().items()
        }

    (final_experiment, selection_results), explanations = run_concurrently(
        spark, [select_gate_and_target, explain_model]
    )
    reports = experiments.write_test_reports(final_experiment.scores(TEST), output_dir)
    results_by_step = {
        "features": _unpivot_results(scenario_metrics, best_scenario),
        **selection_results,
        **explanations,
        "final_metrics": _unpivot_results(reports["metrics"]),
        "final_capture": _unpivot_results(reports["capture"]),
    }
    write_output(
        "settings",
        create_local_df(
            spark,
            [{"json": dumps(asdict(final_experiment.model.settings))}],
            "json string",
        ),
    )
    return StudyResult(
        final_experiment.model.settings,
        write_output(
            "findings", experiments.union_with_source_column(results_by_step, "step")
        ),
    )


def _select_best_candidate(
    candidates: DataFrame, loss_fn: Callable[[Row], object]
) -> str:
    """Collect a small table and return the name (first column) of the row with the lowest loss; break ties by name."""
    return min(candidates.collect(), key=lambda row: (loss_fn(row), row[0]))[0]


def _revenue_ratio_error(row: Row) -> float:
    return float("inf") if row.revenue_ratio is None else abs(row.revenue_ratio - 1)


def _tune_gate(scores: DataFrame) -> tuple[float | None, DataFrame]:
    """Run a coarse-to-fine grid search over gate thresholds, and return the best threshold and all results."""
    coarse_names = [format_gate(gate) for gate in COARSE_GATES]
    best_index = coarse_names.index(
        _select_best_candidate(
            sweep_gates(scores, TARGET, COARSE_GATES), _revenue_ratio_error
        )
    )
    neighbours = [
        gate or 0.0 for gate in COARSE_GATES[max(best_index - 1, 0) : best_index + 2]
    ]
    fine_gates = (
        np.linspace(neighbours[0], neighbours[-1], FINE_GATE_STEPS + 1)[1:-1]
        .round(9)
        .tolist()
    )
    gates_by_name = {format_gate(gate): gate for gate in (*COARSE_GATES, *fine_gates)}
    gate_metrics = sweep_gates(scores, TARGET, list(gates_by_name.values()))
    return (
        gates_by_name[_select_best_candidate(gate_metrics, _revenue_ratio_error)],
        gate_metrics,
    )


def _fit_target_variants(
    users: DataFrame, experiment: Experiment, gate: float | None
) -> Mapping[str, Experiment]:
    """Refit ``experiment`` for each target at the given gate threshold, reusing the existing fit for its own target."""
    experiment, targets = experiment.regated(gate), experiments.TARGET_CHOICES
    jobs = [
        partial(experiment.retargeted, users, target) for target in targets.values()
    ]
    return dict(zip(targets, run_concurrently(users.sparkSession, jobs)))


def _unpivot_results(df: DataFrame, chosen: str | None = None) -> DataFrame:
    """Unpivot a table whose first column names the candidates. The ``chosen`` column is null if none is selected."""
    name_column, *metric_columns = df.columns
    candidate = F.col(name_column).cast("string")
    wide_df = df.select(
        candidate.alias("candidate"),
        (candidate == F.lit(chosen)).alias("chosen"),
        *(F.col(metric).cast("double") for metric in metric_columns),
    )
    return wide_df.unpivot(["candidate", "chosen"], metric_columns, "metric", "value")
