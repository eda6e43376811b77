"""Exact path-dependent tree attributions (SHAP values) of a random forest, on Spark.

For one tree, the path-dependent expectation of the prediction given the
features in a set S is a sum over leaves: each leaf contributes its value
times, for every split on its path, either the indicator that the row goes
that way (split feature in S) or the share of training cover that went that
way (feature not in S). With a_k the row's indicator and b_k the cover share,
each multiplied over the splits on feature k, a leaf gives feature j

    value * (a_j - b_j) * integral over t from 0 to 1 of
        prod_{k != j} ((1 - t) b_k + t a_k)

since the integrals of t^s (1 - t)^(m-s-1) are the Shapley weights. The product is a
polynomial in t, so a few Gauss points give the integral exactly. Each tree is
walked once: the product is carried down, the leaves' terms are summed on the
way up, and every split adds what its feature gains or loses there. The work
grows with the nodes, whatever their depth. The attributions add up to
prediction minus the expected value (Lundberg, Erion and Lee, 2018).

The forest's nodes (a structure bounded by the model, not the data) are
broadcast; rows are processed in Arrow batches by ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows walked through a tree together.
ROW_BLOCK = 1024


@dataclass
class Tree:
    """Nodes by number, the root first; a leaf has no children and ``feature`` -1."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray


def forest_trees(spark: SparkSession, forest, path: str, label_class: int = 1) -> list[Tree]:
    """The trees of a fitted forest, saved under ``path`` to read them.

    A regressor's leaf is worth its prediction, a classifier's the share of
    class ``label_class`` in it, so attributions add up to that class's
    predicted probability.
    """
    classifier = hasattr(forest, "numClasses")
    forest.write().save(path)
    columns = ["treeID", "id", "prediction", "impurityStats", "leftChild", "rightChild", "split.featureIndex",
               F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")]
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").select(*columns).toPandas()
    trees = []
    for _, tree in nodes.sort_values(["treeID", "id"]).groupby("treeID"):
        stats = np.stack(tree["impurityStats"].to_numpy())
        cover = stats.sum(axis=1) if classifier else stats[:, 0]
        children = tree[["leftChild", "rightChild"]].to_numpy(np.int64)
        trees.append(Tree(np.where(children[:, 0] < 0, -1, tree["featureIndex"]).astype(np.int64),
                          tree["threshold"].to_numpy(float), children,
                          stats[:, label_class] / cover if classifier else tree["prediction"].to_numpy(float), cover))
    return trees


def expected_value(trees: list[Tree]) -> float:
    """The forest's prediction with no feature known: cover-weighted leaf mean, averaged."""
    leaves = [tree.feature < 0 for tree in trees]
    return float(np.mean([tree.value[at] @ tree.cover[at] / tree.cover[0] for tree, at in zip(trees, leaves)]))


def _most_features(tree: Tree) -> int:
    """The largest number of distinct features on a path."""
    most, stack = 1, [(0, frozenset())]
    while stack:
        node, seen = stack.pop()
        if tree.feature[node] < 0:
            most = max(most, len(seen))
        else:
            stack += [(child, seen | {tree.feature[node]}) for child in tree.children[node]]
    return most


def _walk(tree: Tree, x: np.ndarray, phi: np.ndarray) -> None:
    """Add one tree's attributions of the rows ``x`` to ``phi`` (features x rows)."""
    points, weights = np.polynomial.legendre.leggauss(-(-_most_features(tree) // 2))
    known, unknown = ((1 + points) / 2)[:, None], ((1 - points) / 2)[:, None]
    weights = weights / 2
    whole = np.ones(x.shape[1])

    def below(node: int, product: np.ndarray, splits: dict) -> np.ndarray:
        """Sum over the leaves below ``node`` of their value times the product of their path's factors."""
        feature = tree.feature[node]
        if feature < 0:
            return tree.value[node] * product
        goes_left = x[feature] <= tree.threshold[node]
        a, b, factor = splits.get(feature, (whole, 1.0, None))
        old_gain = 0.0 if factor is None else (a - b) / factor
        before = product if factor is None else product / factor
        total = 0.0
        for child, goes in zip(tree.children[node], (goes_left, ~goes_left)):
            own, share = a * goes, b * tree.cover[child] / tree.cover[node]
            new = unknown * share + known * own
            leaves = below(child, before * new, {**splits, feature: (own, share, new)})
            phi[feature] += weights @ (leaves * ((own - share) / new - old_gain))
            total = total + leaves
        return total

    below(0, np.ones((len(points), x.shape[1])), {})


def attributions(trees: list[Tree], x: np.ndarray, n_features: int) -> np.ndarray:
    """Exact attributions (rows x features) of the forest for the rows of ``x``."""
    phi = np.zeros((n_features, len(x)))
    for start in range(0, len(x), ROW_BLOCK):
        rows = slice(start, start + ROW_BLOCK)
        block, part = np.ascontiguousarray(x[rows].T), np.zeros((n_features, len(x[rows])))
        for tree in trees:
            _walk(tree, block, part)
        phi[:, rows] = part / len(trees)
    return phi.T


def explain_rows(spark: SparkSession, trees: list[Tree], rows: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add ``base_value``, ``effects`` (one attribution per feature) and ``prediction``, their sum, to every row."""
    shared = spark.sparkContext.broadcast((trees, expected_value(trees)))

    @F.pandas_udf("base_value double, effects array<double>, prediction double")
    def explain(features: pd.DataFrame) -> pd.DataFrame:
        forest, base = shared.value
        phi = attributions(forest, features.to_numpy(float), features.shape[1])
        return pd.DataFrame({"base_value": base, "effects": list(phi), "prediction": base + phi.sum(axis=1)})

    return (rows.withColumn("_explained", explain(F.struct(*feature_cols)))
            .select(*rows.columns, "_explained.*"))


def mean_abs_attribution(spark: SparkSession, trees: list[Tree], rows: DataFrame,
                         feature_cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """(feature, position, mean |attribution|) over every row of ``rows``."""
    shared = spark.sparkContext.broadcast(trees)
    n = len(feature_cols)
    cols = list(feature_cols)

    def batch_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = shared.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[cols].to_numpy(dtype=float)
            phi = attributions(forest, x, n)
            yield pd.DataFrame({"position": np.arange(n, dtype="int32"), "abs_sum": np.abs(phi).sum(axis=0),
                                "rows": np.full(n, len(pdf), dtype="int64")})

    sums = rows.select(*cols).mapInPandas(batch_sums, "position int, abs_sum double, rows bigint")
    totals = sums.groupBy("position").agg((F.sum("abs_sum") / F.sum("rows")).alias("mean_abs_attribution"))
    labels = spark.createDataFrame(list(enumerate(names)), "position int, feature string")
    return labels.join(totals, "position", "left").select(
        "position", "feature", F.coalesce("mean_abs_attribution", F.lit(0.0)).alias("mean_abs_attribution"))


def top_attributions(table: DataFrame, k: int = 10) -> DataFrame:
    w = Window.orderBy(F.col("mean_abs_attribution").desc(), F.col("position").asc())
    return (table.orderBy(F.col("mean_abs_attribution").desc(), F.col("position").asc()).limit(k)
            .select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_abs_attribution"))
