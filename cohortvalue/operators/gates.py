"""Tuning of the gate: the payer probability threshold below which predicted revenue is set to zero.

Both operators take rows with ``payer_probability`` and ``conditional_revenue``, so gates are evaluated without refitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import CONDITIONAL_REVENUE, PAYER_PROBABILITY
from cohortvalue.functions.numeric import array_literal
from cohortvalue.functions.value import EPSILON, expected_value
from cohortvalue.operators.errors import error_aggregates
from cohortvalue.operators.ordering import with_running_totals
from cohortvalue.sources.workspace import materialize

# Candidate thresholds to sweep; None disables gating.
DEFAULT_GATES = (None, 0.0, 0.001, 0.003, 0.005, 0.01, 0.02)
COARSE_GATES = (None, 0.001, 0.003, 0.005, 0.01, 0.02, 0.03, 0.04)
FINE_GATES = (0.005, 0.006, 0.007, 0.008, 0.009, 0.01)
SWEEP_METRICS = (
    "mae",
    "rmse",
    "pred_total_revenue",
    "revenue_ratio",
    "total_pred_on_true_zeros",
)


def format_gate(gate: float | None) -> str:
    return "none" if gate is None else f"{gate:.12g}"


def sweep_gates(
    scores_df: DataFrame,
    actual: str,
    gates: Sequence[float | None] = DEFAULT_GATES,
    metrics: Sequence[str] = SWEEP_METRICS,
) -> DataFrame:
    """Compute the gated user count and error metrics per gate in a single scan, shuffling one row per gate and task."""
    candidates = [
        {"gate": format_gate(gate), "level": gate} for gate in dict.fromkeys(gates)
    ]
    exploded_df = scores_df.select(
        "*", F.inline(array_literal(candidates, "struct<gate: string, level: double>"))
    )
    probability = F.col(PAYER_PROBABILITY)
    threshold = F.col("level")
    predicted = expected_value(probability, F.col(CONDITIONAL_REVENUE), threshold)
    return exploded_df.groupBy("gate").agg(
        F.count_if(probability < threshold).alias("gated_users"),
        *error_aggregates(F.col(actual), predicted, metrics),
    )


def find_revenue_matching_gate(scores_df: DataFrame, actual: str) -> DataFrame:
    """Find the smallest gate, among observed probabilities, that brings predicted total revenue closest to actual."""
    # Decimal sums are order-independent, so gates with the same predicted revenue tie exactly.
    decimal_type = "decimal(27, 10)"
    gate_totals_df = scores_df.groupBy(F.col(PAYER_PROBABILITY).alias("gate")).agg(
        F.count("*").alias("users"),
        F.sum(F.col(PAYER_PROBABILITY) * F.col(CONDITIONAL_REVENUE))
        .cast(decimal_type)
        .alias("value"),
        F.sum(actual).cast(decimal_type).alias("revenue"),
    )
    measures = {name: F.col(name) for name in ("users", "value", "revenue")}
    cumulative_df = with_running_totals(
        materialize(gate_totals_df), [-F.col("gate")], measures
    )
    predicted_total = F.col("cum_value").cast("double")
    true_total = F.col("total_revenue").cast("double")
    return (
        cumulative_df.orderBy(F.abs(predicted_total - true_total), "gate")
        .limit(1)
        .select(
            "gate",
            (F.col("total_users") - F.col("cum_users")).alias("gated_users"),
            predicted_total.alias("pred_total_revenue"),
            true_total.alias("true_total_revenue"),
            F.try_divide(predicted_total, true_total + EPSILON).alias("revenue_ratio"),
        )
    )
