"""Command-line interface for running the batch jobs from a shell or a scheduler."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.plans import (
    experiments,
    exploration,
    preparation,
    refresh,
    retraining,
    scoring,
    study,
    training,
)
from cohortvalue.session import build_session
from cohortvalue.settings import EXPERIMENT_SETTINGS, PRODUCTION_SETTINGS
from cohortvalue.sources.tables import InputError, read_users

PREVIEW_ROWS = 10


def clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the clean, typed event log."""
    return preparation.write_clean_log(
        spark, args.log, args.output, labelled=not args.unlabelled
    )


def features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the feature table of an event log."""
    settings = PRODUCTION_SETTINGS.updated(args.settings)
    if args.unlabelled:
        return preparation.write_scoring_features(
            spark, args.log, args.output, settings.spec, args.as_of
        )
    cap_quantile = settings.target.cap_quantile
    return preparation.write_training_features(
        spark, args.log, args.output, settings.spec, cap_quantile, args.as_of
    )


def explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write all reports on a labelled event log, and the feature table for experiments."""
    return exploration.run_exploration(
        spark, args.log, args.output, PRODUCTION_SETTINGS.updated(args.settings).spec
    )


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the value model on a labelled event log and save it."""
    bundle = training.train(
        spark, args.log, args.model, PRODUCTION_SETTINGS.updated(args.settings)
    )
    return training.build_metrics_table(spark, bundle.metrics)


def score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write user and cohort predictions for a feature table or a raw event log."""
    options = {
        "raw_events": args.raw_events,
        "extra_columns": args.carry,
        "as_of": args.as_of,
    }
    return scoring.score(spark, args.model, args.input, args.output, **options).cohorts


def backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Measure a saved model against settled labels."""
    return training.build_metrics_table(
        spark, scoring.run_backtest(spark, args.model, args.log, args.labels)
    )


def explain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write what each feature contributes to a saved model's scores for a feature table."""
    return scoring.explain_predictions(spark, args.model, args.input, args.output)


def retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a candidate on settled labels, and publish it if it beats the saved model."""
    return retraining.retrain_and_promote(
        spark, args.log, args.labels, args.model, args.output
    )


def walk_forward(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replay quarterly retraining through a labelled feature table."""
    settings = EXPERIMENT_SETTINGS.updated(args.settings)
    return retraining.run_walk_forward_validation(
        read_users(spark, args.users, labelled=True, settings=settings), settings
    )


def experiment(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit one model on a labelled feature table and write its test reports."""
    return experiments.run_experiment(
        spark, args.users, args.output, EXPERIMENT_SETTINGS.updated(args.settings)
    )


def select_model(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Choose features, gate and target on a labelled feature table."""
    return study.run_study(
        spark, args.users, args.output, EXPERIMENT_SETTINGS.updated(args.settings)
    ).findings.filter("chosen")


def refresh_features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the new months of an event log into stored features."""
    spec = PRODUCTION_SETTINGS.updated(args.settings).spec
    return refresh.refresh_features(
        spark, args.log, args.store, labelled=not args.unlabelled, spec=spec
    )


def refresh_predictions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the new months of an event log into stored predictions."""
    return refresh.refresh_predictions(spark, args.model, args.log, args.store)


ARGUMENTS = {
    "log": {"help": "Parquet event log"},
    "users": {"help": "Parquet feature table with labels"},
    "labels": {"help": "Parquet table of billing reports"},
    "input": {"help": "Parquet feature table, or event log with --raw-events"},
    "model": {"help": "folder of the model bundle"},
    "output": {"help": "where to write; earlier tables there are replaced"},
    "store": {"help": "folder of the tables that are kept up to date"},
    "--settings": {
        "type": json.loads,
        "default": {},
        "help": 'JSON changes to the settings, e.g. {"gate": null}',
    },
    "--unlabelled": {
        "action": "store_true",
        "help": "the log has no first-year revenue",
    },
    "--raw-events": {
        "action": "store_true",
        "help": "build the features from an event log",
    },
    "--carry": {
        "nargs": "+",
        "default": [],
        "metavar": "COLUMN",
        "help": "further columns for the user table",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "take maturity as of this day, not the log's latest",
    },
}
COMMANDS = {
    clean: ("log", "output", "--unlabelled"),
    features: ("log", "output", "--unlabelled", "--as-of", "--settings"),
    explore: ("log", "output", "--settings"),
    train: ("log", "model", "--settings"),
    score: ("model", "input", "output", "--raw-events", "--carry", "--as-of"),
    backtest: ("model", "log", "labels"),
    explain: ("model", "input", "output"),
    retrain: ("model", "log", "labels", "output"),
    walk_forward: ("users", "--settings"),
    experiment: ("users", "output", "--settings"),
    select_model: ("users", "output", "--settings"),
    refresh_features: ("log", "store", "--unlabelled", "--settings"),
    refresh_predictions: ("model", "log", "store"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortvalue", description="Customer lifetime value jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cohortvalue").setLevel(logging.INFO)
    try:
        result_df = args.job(build_session(), args)
    except (InputError, FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"cohortvalue: {error}") from None
    result_df.show(PREVIEW_ROWS, vertical=args.job in (explore, train, backtest))
