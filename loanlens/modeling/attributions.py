"""Per-loan additive attributions of boosted-tree predictions.

Each tree's output is split along the path a loan takes: the root's value
goes to a bias term and every split's change in node value goes to the
split's feature (path attribution). Summed over the weighted trees and
doubled to the log-odds scale, bias plus attributions equals the model's
log-odds for that loan exactly. The node table is the fitted model itself
(at most trees x 2^depth nodes), so it is broadcast; the loans stay
partitioned and are walked through the trees in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.modeling.gbt import FittedModel, fill_missing, tree_nodes

BIAS = "_bias"


def _tree_arrays(nodes: pd.DataFrame) -> list[dict]:
    """Per tree: node arrays indexed by position, with categorical splits as a lookup table."""
    trees = []
    for _, t in nodes.groupby("tree", sort=True):
        t = t.sort_values("node")
        pos = {nid: i for i, nid in enumerate(t["node"].tolist())}
        n = len(pos)
        left = np.array([pos.get(x, -1) for x in t["left"]], dtype=np.int64)
        right = np.array([pos.get(x, -1) for x in t["right"]], dtype=np.int64)
        n_cat = np.array([nc if nc and nc > 0 else 0 for nc in t["num_categories"]], dtype=np.int64)
        is_cat = n_cat > 0
        thr = np.full(n, np.nan)
        width = int(n_cat.max()) + 1 if is_cat.any() else 1
        goes_left = np.zeros((n, width), dtype=bool)
        for i, (th, nc) in enumerate(zip(t["thresholds"], n_cat)):
            values = [] if th is None else list(th)
            if nc > 0:
                goes_left[i, [int(v) for v in values if 0 <= int(v) < width]] = True
            elif values:
                thr[i] = float(values[0])
        root = pos[0] if 0 in pos else 0
        trees.append({"pred": t["prediction"].to_numpy(float), "feat": t["feature"].to_numpy(np.int64),
                      "left": left, "right": right, "thr": thr, "is_cat": is_cat,
                      "goes_left": goes_left, "root": root})
    return trees


def _attribute(x: list[np.ndarray], trees: list[dict], weights: np.ndarray, n_feat: int) -> np.ndarray:
    """``(rows, n_feat + 1)`` attributions on the log-odds scale for inputs ``x``; last column is the bias.

    What a leaf's path adds to each feature is the same for all its rows, so a tree needs the rows' leaves
    and one lookup for each feature that it splits on.
    """
    out = np.zeros((n_feat + 1, len(x[0])))
    for t, w in zip(trees, weights):
        added = np.zeros((n_feat + 1, len(t["pred"])))

        def leaves(node: int) -> np.ndarray:
            left, right, f = t["left"][node], t["right"][node], t["feat"][node]
            if left < 0:
                return np.intp(node)
            for child in (left, right):
                added[:, child] = added[:, node]
                added[f, child] += w * (t["pred"][child] - t["pred"][node])
            if t["is_cat"][node]:
                width = t["goes_left"].shape[1]
                is_right = ~t["goes_left"][node][np.clip(np.nan_to_num(x[f], nan=0.0).astype(np.int64), 0, width - 1)]
            else:
                is_right = ~(x[f] <= t["thr"][node])
            at_left, at_right = leaves(left), leaves(right)
            return at_left + (at_right - at_left) * is_right

        leaf = leaves(t["root"])
        for f in np.unique(t["feat"][t["left"] >= 0]):
            out[f] += added[f][leaf]
        out[n_feat] += w * t["pred"][t["root"]]
    return out.T * 2.0


def attributions(model: FittedModel, model_path: str, df: DataFrame, key: str = "id") -> DataFrame:
    """``(key, row, feature, attribution)``: a row per loan and input, and one for the ``_bias``.

    The attributions of a loan sum to ``log(pd / (1 - pd))`` of the model. ``row`` tells loans with
    the same key apart.
    """
    spark = df.sparkSession
    nodes = tree_nodes(spark, model, model_path).toPandas()
    trees = _tree_arrays(nodes)
    weights = np.asarray(model.classifier.treeWeights, dtype=float)
    names = list(model.feature_names)
    n_feat = len(names)
    *prep, assembler = model.pipeline.stages[:-1]
    inputs = fill_missing(df, model.fill_values)
    for stage in prep:
        inputs = stage.transform(inputs)
    inputs = inputs.select(F.col(key).cast("string").alias(key), F.monotonically_increasing_id().alias("row"),
                           *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(assembler.getInputCols())])
    bc = spark.sparkContext.broadcast((trees, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t, w = bc.value
        for b in batches:
            a = _attribute([c.to_numpy(zero_copy_only=False) for c in b.columns[2:]], t, w, n_feat)
            lists = pa.ListArray.from_arrays(np.arange(len(a) + 1, dtype=np.int32) * (n_feat + 1), a.ravel())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), lists], [key, "row", "attribution"])

    found = inputs.mapInArrow(run, f"{key} string, row long, attribution array<double>")
    labels = F.array(*map(F.lit, [*names, BIAS])).alias("feature")
    return found.select(key, "row", F.inline(F.arrays_zip(labels, "attribution")).alias("feature", "attribution"))
