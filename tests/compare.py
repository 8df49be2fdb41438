"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "app_events",
    "scoring_events",
    "settled_labels",
    "labelled_users",
    "ready_users",
    "model_scores",
)


def _values_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_rows(rows) -> list[tuple]:
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]

    def sort_key(row):
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows in any order. Each is a DataFrame or a list of tuples."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_close, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert result.columns == columns
    assert_same_rows(result, rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query run in the block, including writes and checkpoints.

    The yielded list is populated on exit.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_latest_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    plans, previous_id = [], get_latest_execution_id()
    yield plans
    executions = map(
        status_store.execution, range(previous_id + 1, get_latest_execution_id() + 1)
    )
    plans.extend(
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )


def reference_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    """Compute ROC AUC by brute force, as the fraction of positive/negative pairs that the scores rank correctly."""
    score_diffs = (
        scores[is_positive].to_numpy()[:, None] - scores[~is_positive].to_numpy()
    )
    return float((np.sign(score_diffs).mean() + 1) / 2)
