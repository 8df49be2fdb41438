"""Save a fitted model in the training job and load it in the scoring jobs.

A bundle is a directory of versions. Each version contains the three stages in Spark ML format, the country prior as
Parquet, and a manifest with settings, imputation values, validation curves and test metrics. The manifest is written
last as a commit marker, and loading picks the latest version that has one, so scoring never reads a partially written
model. Existing versions are never overwritten.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from importlib import import_module

from pyspark.ml import Transformer
from pyspark.sql import SparkSession

from cohortvalue.models.fills import ImputationValues
from cohortvalue.models.hurdle import ValueModel
from cohortvalue.operators.priors import CountryPrior
from cohortvalue.session import run_concurrently
from cohortvalue.settings import PRODUCTION_SETTINGS
from cohortvalue.sources import files

MANIFEST_FILE = "manifest.json"
PRIOR_DIR = "country_prior"
STAGES = ("classifier", "calibrator", "regressor")

_SPARK_ML_PREFIX = "pyspark.ml."


@dataclass(frozen=True)
class ValidationCurve:
    """A stage's validation metric per boosting round, and the number of users it was evaluated on."""

    users: int
    metrics: Sequence[float | None]


@dataclass(frozen=True)
class ModelBundle:
    """A fitted model with the split sizes, test metrics and validation curves from its training run."""

    model: ValueModel
    metrics: Mapping[str, float | None]
    curves: Mapping[str, ValidationCurve] = field(default_factory=dict)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this model as a new version of the bundle at ``path``."""
        version_dir = files.new_version_path(path)
        stages = {name: getattr(self.model, name) for name in STAGES}
        writes = [
            partial(stage.write().session(spark).save, f"{version_dir}/{name}")
            for name, stage in stages.items()
        ]
        if self.model.prior:
            writes.append(
                partial(
                    self.model.prior.to_table().hint("rebalance").write.parquet,
                    f"{version_dir}/{PRIOR_DIR}",
                )
            )
        run_concurrently(spark, writes)
        manifest = {
            "inputs": self.model.settings.inputs,
            "settings": asdict(self.model.settings)
            | {"features": self.model.settings.stored_features},
            "stages": {
                name: f"{type(stage).__module__}.{type(stage).__name__}"
                for name, stage in stages.items()
            },
            "metrics": dict(self.metrics),
            "curves": {stage: asdict(curve) for stage, curve in self.curves.items()},
            "fills": asdict(self.model.fills),
        }
        files.write_text(
            spark, f"{version_dir}/{MANIFEST_FILE}", json.dumps(manifest, indent=2)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: str | None = None
    ) -> ModelBundle:
        """Load a version of the bundle at ``path``, defaulting to the latest."""
        version_dir, manifest = _read_manifest(spark, path, version)
        settings = PRODUCTION_SETTINGS.updated(manifest["settings"])

        def load_prior() -> CountryPrior | None:
            return settings.country_prior and CountryPrior.from_table(
                spark.read.parquet(f"{version_dir}/{PRIOR_DIR}")
            )

        stage_loaders = [
            partial(
                _load_stage, spark, manifest["stages"][name], f"{version_dir}/{name}"
            )
            for name in STAGES
        ]
        imputation_values = ImputationValues(**manifest.get("fills", {}))
        model = ValueModel(
            settings,
            imputation_values,
            *run_concurrently(spark, [load_prior, *stage_loaders]),
        )
        return cls(model, manifest["metrics"], _parse_curves(manifest))

    @staticmethod
    def load_curves(
        spark: SparkSession, path: str, version: str | None = None
    ) -> dict[str, ValidationCurve]:
        """Return the validation curves by stage, without loading the model."""
        return _parse_curves(_read_manifest(spark, path, version)[1])


def get_latest_version(spark: SparkSession, path: str) -> str | None:
    """Return the latest committed version of a bundle, or None if there is none."""
    return next(files.list_committed_dirs(spark, path, MANIFEST_FILE), None)


def _read_manifest(
    spark: SparkSession, path: str, version: str | None
) -> tuple[str, dict]:
    version = version or get_latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"{path} holds no saved model")
    return f"{path}/{version}", json.loads(
        files.read_text(spark, f"{path}/{version}/{MANIFEST_FILE}")
    )


def _parse_curves(manifest: Mapping) -> dict[str, ValidationCurve]:
    return {
        stage: ValidationCurve(**curve)
        for stage, curve in manifest.get("curves", {}).items()
    }


def _load_stage(spark: SparkSession, class_name: str, path: str) -> Transformer:
    if not class_name.startswith(_SPARK_ML_PREFIX):
        raise ValueError(f"{path} is not a Spark ML stage: {class_name}")
    module, _, name = class_name.rpartition(".")
    return getattr(import_module(module), name).read().session(spark).load(path)
