"""Gradient-boosted trees as flat arrays, for scoring many rows at once with numpy."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import GBTClassificationModel


def flat_trees(model: GBTClassificationModel) -> list[tuple[np.ndarray, ...]]:
    """Feature, threshold, left child, right child and value of each node, tree by tree.

    Leaves have feature -1 and a value; the values of all trees add up to the margin.
    """
    trees = []
    for tree, weight in zip(model.trees, model.treeWeights):
        nodes = [tree._java_obj.rootNode()]
        table = []
        for node in nodes:
            if node.subtreeDepth():
                table.append((node.split().featureIndex(), node.split().threshold(), len(nodes), len(nodes) + 1, 0.0))
                nodes += [node.leftChild(), node.rightChild()]
            else:
                table.append((-1, 0.0, 0, 0, node.prediction() * weight))
        feature, threshold, left, right, value = zip(*table)
        trees.append((np.array(feature), np.array(threshold), np.array(left), np.array(right), np.array(value)))
    return trees


def tree_chances(trees: list[tuple[np.ndarray, ...]], features: np.ndarray) -> np.ndarray:
    """Probability of the label 1 for each row; all rows go down a tree level by level."""
    rows, margin = np.arange(len(features)), np.zeros(len(features))
    for feature, threshold, left, right, value in trees:
        node = np.zeros(len(features), np.int64)
        while (feature[node] >= 0).any():
            inner = feature[node] >= 0
            step = np.where(features[rows, feature[node]] <= threshold[node], left[node], right[node])
            node = np.where(inner, step, node)
        margin += value[node]
    return 1 / (1 + np.exp(-2 * margin))
