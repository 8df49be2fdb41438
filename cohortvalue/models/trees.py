"""The parts of Spark ML's boosted ensembles that their Python classes do not expose."""

from __future__ import annotations

import json
import time
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession

from cohortvalue.sources import files
from cohortvalue.sources.tables import create_local_df
from cohortvalue.sources.workspace import create_scratch_dir

Booster = GBTClassifier | GBTRegressor
BoostedTrees = GBTClassificationModel | GBTRegressionModel

_TREE_METADATA_SCHEMA = "_1 int, _2 string, _3 double"
_NODE_DATA_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount long, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


@dataclass
class Node:
    """A node's training rows: their number, weight, and weighted sum and sum of squares. A leaf has no children."""

    rows: float
    weight: float
    total: float
    squares: float
    gain: float = -1.0
    feature: int = -1
    threshold: float | None = None
    children: tuple[Node, ...] = ()
    # Spark ML saves an impurity of -1 where it looked for a split and found none.
    splittable: bool = True

    @property
    def prediction(self) -> float:
        return self.total / self.weight if self.weight else 0.0

    @property
    def impurity(self) -> float:
        return (
            (self.squares - self.total * self.total / self.weight) / self.weight
            if self.weight
            else 0.0
        )


def output_weights(model: BoostedTrees) -> list[float]:
    """What each tree's prediction is multiplied by. A classifier's log-odds are twice Spark's margin."""
    scale = 2.0 if isinstance(model, GBTClassificationModel) else 1.0
    return [scale * weight for weight in model.treeWeights]


def leaf_outputs(spark: SparkSession, model: BoostedTrees) -> list[list[float]]:
    """What each leaf adds to the model's output, by tree and from left to right, as ``leafCol`` numbers them."""
    return [
        [
            weight * node.prediction
            for _, node in sorted(nodes.items())
            if node.leftChild < 0
        ]
        for nodes, weight in zip(
            load_tree_nodes(spark, model), output_weights(model), strict=True
        )
    ]


def load_tree_nodes(spark: SparkSession, model: BoostedTrees) -> list[dict[int, Row]]:
    """Every tree's nodes by id, 0 being the root. Only the saved form of a model holds their training weights."""
    folder = f"{create_scratch_dir(spark, 'trees')}/model"
    model.write().session(spark).save(folder)
    trees = defaultdict(dict)
    for tree, node in (
        spark.read.parquet(f"{folder}/data").select("treeID", "nodeData").collect()
    ):
        trees[tree][node.id] = node
    return [trees[tree] for tree in sorted(trees)]


def truncate_ensemble(
    spark: SparkSession, model: BoostedTrees, count: int
) -> BoostedTrees:
    """The model as it was after ``count`` trees."""
    if count == model.getNumTrees:
        return model
    full = model._java_obj
    constructor = getattr(spark._jvm, full.getClass().getName())
    shortened = constructor(
        full.uid(), full.trees()[:count], full.treeWeights()[:count]
    )
    copy = model._copyValues(type(model)(shortened))
    copy._transfer_params_to_java()
    return copy


def find_candidate_splits(
    booster: Booster, train: DataFrame
) -> tuple[list[np.ndarray], int]:
    """The thresholds that Spark ML would try for each feature, and how many features it samples for a node."""
    jvm = train.sparkSession._jvm
    ml = jvm.org.apache.spark.ml
    mllib = jvm.org.apache.spark.mllib
    datasets = getattr(getattr(ml.util, "DatasetUtils$"), "MODULE$")
    forest = getattr(getattr(ml.tree.impl, "RandomForest$"), "MODULE$")
    booster._transfer_params_to_java()
    rows = datasets.extractInstances(
        booster._java_obj, train._jdf, jvm.scala.Option.empty()
    )
    strategy = mllib.tree.configuration.Strategy.defaultStrategy("Regression")
    strategy.setMaxBins(booster.getMaxBins())
    shape = ml.tree.impl.DecisionTreeMetadata.buildMetadata(
        rows, strategy, 1, booster.getFeatureSubsetStrategy()
    )
    by_feature = forest.findSplits(rows, shape, booster.getSeed())
    return [
        np.array([split.threshold() for split in splits]) for splits in by_feature
    ], shape.numFeaturesPerNode()


def iter_feature_subsets(
    spark: SparkSession, seed: int, features: int, per_node: int
) -> Iterator[list[int]]:
    """The features that Spark ML would offer to one node after another of the tree with this seed."""
    seeds = spark._jvm.java.util.Random(seed)
    generator = spark._jvm.org.apache.spark.util.random.XORShiftRandom
    while True:
        sample = list(range(per_node))
        draws = generator(seeds.nextLong())
        for feature in range(per_node, features):
            place = int(draws.nextDouble() * (feature + 1))
            if place < per_node:
                sample[place] = feature
        yield sample


def ensemble(
    spark: SparkSession,
    booster: Booster,
    roots: Sequence[Node],
    weights: Sequence[float],
    features: int,
) -> BoostedTrees:
    """Weighted trees as the model of ``booster``, by way of the saved form."""
    kind = (
        GBTClassificationModel
        if isinstance(booster, GBTClassifier)
        else GBTRegressionModel
    )
    params = {param.name: value for param, value in booster.extractParamMap().items()}

    def metadata(name: str, uid: str, params: dict, **sizes: int) -> str:
        origin = {
            "class": f"org.apache.spark.{name}",
            "timestamp": int(1000 * time.time()),
            "uid": uid,
        }
        settings = {
            "sparkVersion": spark.version,
            "paramMap": params,
            "defaultParamMap": {},
            "numFeatures": features,
        }
        return json.dumps(origin | settings | sizes)

    folder = create_scratch_dir(spark, "ensemble")
    name = f"{kind.__module__.removeprefix('pyspark.')}.{kind.__name__}"
    files.write_text(
        spark,
        f"{folder}/metadata/part-00000",
        metadata(name, booster.uid, params, numTrees=len(roots)),
    )
    trees = (
        {
            "_1": tree,
            "_2": metadata(
                "ml.regression.DecisionTreeRegressionModel", f"dtr_{tree}", {}
            ),
            "_3": weight,
        }
        for tree, weight in enumerate(weights)
    )
    nodes = (
        {"treeID": tree, "nodeData": node}
        for tree, root in enumerate(roots)
        for node in _flatten_nodes(root, 0)
    )
    create_local_df(spark, trees, _TREE_METADATA_SCHEMA).write.parquet(
        f"{folder}/treesMetadata"
    )
    create_local_df(spark, nodes, _NODE_DATA_SCHEMA).write.parquet(f"{folder}/data")
    return kind.read().session(spark).load(folder)


def _flatten_nodes(node: Node, number: int) -> list[dict]:
    """A node and all below it, numbered depth first."""
    below, children = [], []
    for child in node.children:
        children.append(number + 1 + len(below))
        below += _flatten_nodes(child, children[-1])
    left, right = children or (-1, -1)
    thresholds = [node.threshold] if children else []
    saved = {
        "id": number,
        "prediction": node.prediction,
        "impurity": node.impurity if node.splittable else -1.0,
        "impurityStats": [node.weight, node.total, node.squares],
        "rawCount": int(node.rows),
        "gain": node.gain,
        "leftChild": left,
        "rightChild": right,
        "split": {
            "featureIndex": node.feature,
            "leftCategoriesOrThreshold": thresholds,
            "numCategories": -1,
        },
    }
    return [saved, *below]
