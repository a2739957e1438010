"""A random forest trained with MLlib and exported to NumPy arrays for inference inside Spark tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from airledger.session import new_scratch_folder


@dataclass(frozen=True)
class RandomForest:
    """The nodes of all trees, stored in flat arrays. Leaves have a negative feature index."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    shares: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1: the positive fraction in its leaf, averaged over the trees."""
        nodes = np.tile(self.roots, (len(samples), 1))
        row_indices = np.arange(len(samples))[:, None]
        while (is_internal := self.features[nodes] >= 0).any():
            above_threshold = (
                samples[row_indices, self.features[nodes]] > self.thresholds[nodes]
            )
            nodes = np.where(
                is_internal, self.children[nodes, above_threshold.astype(int)], nodes
            )
        return self.shares[nodes].mean(axis=1)


def fit_random_forest(
    train_df: DataFrame, num_trees: int, max_depth: int, seed: int = 0
) -> RandomForest:
    """Train a random forest on ``features`` (an array) and ``label`` (0 or 1). Requires at least one row."""
    spark = train_df.sparkSession
    estimator = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    model = estimator.fit(train_df.withColumn("features", array_to_vector("features")))

    # PySpark doesn't expose the tree nodes, so save the model and read them back from Parquet.
    scratch_folder = new_scratch_folder(spark, "forest")
    model.save(scratch_folder.path)
    nodes_df = spark.read.parquet(f"{scratch_folder.path}/data").select(
        "treeID", "nodeData.*"
    )
    nodes = sorted(nodes_df.collect(), key=lambda node: (node.treeID, node.id))
    scratch_folder.remove()

    roots = np.flatnonzero([node.id == 0 for node in nodes])
    return RandomForest(
        roots,
        np.array([node.split.featureIndex for node in nodes]),
        np.array(
            [next(iter(node.split.leftCategoriesOrThreshold), 0.0) for node in nodes]
        ),
        np.array(
            [roots[node.treeID] + (node.leftChild, node.rightChild) for node in nodes]
        ),
        np.array(
            [
                sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1)
                for node in nodes
            ]
        ),
    )
