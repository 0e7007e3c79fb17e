"""Shallower forests read off a deeper one.

Trees grow level by level, and the draws of a level do not depend on how deep
the tree may become. With the same seed and number of trees, a forest of depth
5 is therefore the top of one of depth 10, and needs no fit of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from scorewright.workspace import run_dir

LEAVES = "leaves"


def saved_trees(model: RandomForestClassificationModel, df: DataFrame) -> list[list[Row]]:
    """The nodes of every tree of the model, parents before children and left before right."""
    path = f"{run_dir(df.sparkSession, 'forests')}/model"
    model.write().save(path)
    trees = [[] for _ in range(model.getNumTrees)]
    nodes = df.sparkSession.read.parquet(f"{path}/data").select(
        "treeID", *[f"nodeData.{c}" for c in ("id", "prediction", "impurityStats", "leftChild", "rightChild")]
    )
    for node in nodes.collect():
        trees[node.treeID].append(node)
    return [sorted(tree, key=lambda node: node.id) for tree in trees]


def leaf_votes(tree: Sequence[Row], depth: int) -> list[float]:
    """Share of class 1 that each leaf of ``tree`` votes for when the tree ends at ``depth``."""
    level, prediction = [0] * len(tree), [node.prediction for node in tree]
    for node in tree:
        if node.leftChild >= 0:
            level[node.leftChild] = level[node.rightChild] = level[node.id] + 1
    ends = [node.leftChild < 0 or level[node.id] >= depth for node in tree]
    for node in reversed(tree):
        left, right = node.leftChild, node.rightChild
        # Like a fitted tree, the shorter one has no pair of leaves that predict the same class.
        if not ends[node.id] and ends[left] and ends[right] and prediction[left] == prediction[right]:
            ends[node.id], prediction[node.id] = True, prediction[left]
    end_of = list(range(len(tree)))
    for node in tree:
        if node.leftChild >= 0 and ends[end_of[node.id]]:
            end_of[node.leftChild] = end_of[node.rightChild] = end_of[node.id]
    counts = [tree[end_of[node.id]].impurityStats for node in tree if node.leftChild < 0]
    return [c[1] / sum(c) if sum(c) else 0.0 for c in counts]


def votes_at_depth(trees: Sequence[Sequence[Row]], depth: int) -> Column:
    """Votes for class 1 of the forest cut at ``depth``, from the leaves that a row reaches in the whole forest."""
    votes = [np.array(leaf_votes(tree, depth)) for tree in trees]

    @F.pandas_udf("double")
    def total(leaves: pd.Series) -> pd.Series:
        if leaves.empty:
            return pd.Series([], dtype="float64")
        reached = np.stack(leaves.to_numpy()).astype(np.int64)
        found = np.zeros(len(reached))
        for of_tree, leaf in zip(votes, reached.T):
            found += of_tree[leaf]
        return pd.Series(found)

    return total(vector_to_array(F.col(LEAVES)))
