"""Boosted trees that learn from sums per bin.

Rows are kept as one byte per input, the number of the bin that a value falls into, in blocks that stay spread over
the executors. For each level of a tree, every partition adds up residuals and weights per node, input and bin; only
these sums come together, and the best splits follow from them. Of two sister nodes only the smaller one is added up,
the other is the rest of their parent. The fitted trees become a usual MLlib model.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from dataclasses import dataclass
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.session import checkpoint_root, new_run_id

BINS = 256
ROWS_PER_BLOCK = 65_536
# A pass takes about as long to start in a task as it needs for this many rows.
ROWS_PER_TASK = 20_000
# Up to this many partitions, the driver adds up their sums itself; more are first added up in groups.
SUMS_AT_ONCE = 32
# Rows keep their score so far, which is brought up to date after this many trees.
TREES_PER_UPDATE = 8
# Weights are added up for several inputs together while their bins make no more combinations than this, which stay in a core's cache.
MAX_COMBINATIONS = 4096
# Gains below this share of a node's mean square are rounding errors.
LEAST_GAIN = 1e-12

# Bins by input and row, outcome (-1 or 1), weight (or None), and score so far.
Block = tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray]


@dataclass
class Tree:
    """Nodes in heap order: those below node ``n`` are ``2n + 1`` and ``2n + 2``. Leaves have feature -1."""

    feature: np.ndarray
    goes_left: np.ndarray       # per node and bin
    value: np.ndarray
    weight: np.ndarray
    gain: np.ndarray

    @classmethod
    def of_depth(cls, depth: int) -> Tree:
        n = 2 ** (depth + 1) - 1
        return cls(np.full(n, -1), np.zeros((n, BINS), bool), np.zeros(n), np.zeros(n), np.full(n, -1.0))

    def leaves(self, bins: np.ndarray, node: int = 0) -> np.ndarray:
        """For every row, the leaf that it ends in."""
        f, goes_left = self.feature[node], self.goes_left[node]
        if f < 0:
            return np.min_scalar_type(len(self.feature)).type(node)
        n_left = int(goes_left.sum())
        if goes_left[:n_left].all():
            is_right = bins[f] >= n_left
        else:
            is_right = np.frombuffer(bins[f].tobytes().translate((~goes_left).tobytes()), bool)
        left, right = self.leaves(bins, 2 * node + 1), self.leaves(bins, 2 * node + 2)
        return left + (right - left) * is_right     # much faster than np.where


def choose_cuts(rows: DataFrame, n_rows: int, numeric: list[str], weight: str | None, max_bins: int, seed: int) -> list[np.ndarray]:
    """Per numeric input, the ascending upper bounds of all bins but the last.

    Up to ``max_bins`` values get a bin each, more are cut into bins of similar weight. A random sample of about
    ``max_bins`` squared rows (all, if there are fewer) decides on the bounds; the trees learn from every row.
    """
    share = min(1.0, max(max_bins ** 2, 10_000) / max(1, n_rows))
    sample = rows.sample(False, share, seed) if share < 1 else rows
    values = (sample.select(F.posexplode(F.array(*numeric)).alias("input", "value"), (F.col(weight) if weight else F.lit(1)).alias("n"))
              .groupBy("input", "value").agg(F.sum("n").cast("double").alias("n")))

    def cut(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("value")
        v, reached = group["value"].to_numpy(), group["n"].to_numpy().cumsum()
        between = (v[:-1] + v[1:]) / 2
        if len(between) >= max_bins:
            step = reached[-1] / max_bins
            chosen, target = [], step
            for i in range(len(between)):
                if abs(reached[i] - target) < abs(reached[i + 1] - target):
                    chosen.append(i)
                    target += step
            between = between[chosen[:max_bins - 1]]
        return pd.DataFrame({"input": [group["input"].iloc[0]], "cuts": [between]})

    found = {r.input: np.array(r.cuts, float) for r in values.groupBy("input").applyInPandas(cut, "input int, cuts array<double>").collect()}
    return [found.get(i, np.zeros(0)) for i in range(len(numeric))]


def _blocks(rows: DataFrame, inputs: list[str], cuts: list[np.ndarray], label: str, weight: str | None) -> RDD:
    """The rows as blocks of bins, with a score of 0. Inputs without cuts are category numbers."""
    columns = [*inputs, label, *([weight] if weight else [])]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0

        def block() -> pa.RecordBatch:
            joined = [np.concatenate(parts, axis=-1) for parts in zip(*waiting)]
            return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in joined], ["bins", "label", "weight"])

        for batch in batches:
            column = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            bins = np.empty((len(inputs), batch.num_rows), np.uint8)
            for i in range(len(inputs)):
                bins[i] = np.searchsorted(cuts[i], column[i]) if i < len(cuts) else column[i]
            waiting.append((bins, np.where(column[len(inputs)] > 0, 1, -1).astype(np.int8), column[-1].astype(float) if weight else np.zeros(0)))
            n += batch.num_rows
            if n >= ROWS_PER_BLOCK:
                yield block()
                waiting, n = [], 0
        if n:
            yield block()

    def unpack(row) -> Block:
        y = np.frombuffer(row.label, np.int8)
        return (np.frombuffer(row.bins, np.uint8).reshape(len(inputs), -1), y, np.frombuffer(row.weight) if weight else None,
                np.zeros(len(y)))

    return rows.select(*columns).mapInArrow(pack, "bins binary, label binary, weight binary").rdd.map(unpack)


def _updated(block: Block, trees: list[Tree]) -> Block:
    bins, label, weight, score = block
    for tree in trees:
        score = score + tree.value[tree.leaves(bins)]
    return bins, label, weight, score


def _together(n_bins: list[int]) -> list[list[int]]:
    """The inputs in groups whose bins make at most ``MAX_COMBINATIONS`` combinations."""
    groups: list[tuple[int, list[int]]] = []
    for i in sorted(range(len(n_bins)), key=lambda i: -n_bins[i]):
        k = next((k for k, (size, _) in enumerate(groups) if size * n_bins[i] <= MAX_COMBINATIONS), None)
        if k is None:
            groups.append((n_bins[i], [i]))
        else:
            groups[k] = groups[k][0] * n_bins[i], [*groups[k][1], i]
    return [group for _, group in groups]


def _residuals(label: np.ndarray, score: np.ndarray) -> np.ndarray:
    """How far each row's outcome is from its score."""
    out = 2.0 * label
    out *= score
    with np.errstate(over="ignore"):
        np.exp(out, out=out)
    out += 1
    return np.divide(4.0 * label, out, out=out)


def _sums(blocks: Iterator[Block], trees: list[Tree], tree: Tree, nodes: list[int], n_inputs: int, first: bool,
          n_bins: list[int] | None = None) -> Iterator[np.ndarray]:
    """Sums of residuals and of weights, by node, input and bin. ``trees`` are those that the scores still lack.

    The root's weights are the same in every tree, so only the ``first`` one adds them up. Weights are whole numbers,
    whose sums are exact in any order, so they are added up for several inputs together. Residuals are not: rounding
    would then decide otherwise between inputs that split the rows equally well.
    """
    n_bins = n_bins or [BINS] * n_inputs
    groups = _together(n_bins)
    shapes = [[n_bins[i] for i in group] for group in groups]
    weights = [np.zeros((len(nodes), int(np.prod(shape)))) for shape in shapes]
    out = np.zeros((len(nodes), 2, n_inputs, BINS))
    for block in blocks:
        bins, label, weight, score = _updated(block, trees)
        at = tree.leaves(bins)
        for k, node in enumerate(nodes):
            b, y, w, s = bins, label, weight, score
            if node:
                rows = np.flatnonzero(at == node)
                b = [column.take(rows) for column in bins]
                y, w, s = (None if a is None else a.take(rows) for a in (label, weight, score))
            residual = y.astype(float) if first else _residuals(y, s)
            if w is not None:
                residual *= w
            for i in range(n_inputs):
                out[k, 0, i] += np.bincount(b[i], residual, BINS)
            if not node and not first:
                continue
            for group, shape, found in zip(groups, shapes, weights):
                together = b[group[0]]
                for i, size in zip(group[1:], shape[1:]):
                    together = together * np.uint16(size) + b[i]
                found[k] += np.bincount(together, w, found.shape[1])
    for group, shape, found in zip(groups, shapes, weights):
        found = found.reshape(len(nodes), *shape)
        for k, i in enumerate(group):
            out[:, 1, i, :n_bins[i]] = found.sum(axis=tuple(1 + other for other in range(len(group)) if other != k))
    yield out


def _split(tree: Tree, node: int, sums: np.ndarray, n_numeric: int, least: float) -> bool:
    """Split a node where that lowers the variance of the residuals most, if it does and both sides weigh enough."""
    total, weight = sums[:, 0].sum(axis=1)
    tree.value[node], tree.weight[node] = total / max(weight, 1e-300), weight
    order = np.tile(np.arange(BINS), (sums.shape[1], 1))
    # Categories go by their mean residual, those without rows last.
    some = sums[1, n_numeric:] > 0
    mean = np.divide(sums[0, n_numeric:], sums[1, n_numeric:], out=np.full(some.shape, np.inf), where=some)
    order[n_numeric:] = np.argsort(mean, axis=1, kind="stable")
    left, left_weight = np.take_along_axis(sums, order[None], axis=2).cumsum(axis=2)
    right, right_weight = total - left, weight - left_weight
    fits = (left_weight >= least) & (right_weight >= least)
    if not fits.any():
        return False
    lw, rw = np.where(fits, left_weight, 1), np.where(fits, right_weight, 1)
    gain = np.where(fits, (left ** 2 / lw + right ** 2 / rw - total ** 2 / weight) / weight, -np.inf)
    i, b = np.unravel_index(gain.argmax(), gain.shape)
    if gain[i, b] <= LEAST_GAIN * max(1e-300, (left[i, b] ** 2 / lw[i, b] + right[i, b] ** 2 / rw[i, b]) / weight):
        return False
    tree.feature[node], tree.gain[node] = i, gain[i, b]
    tree.goes_left[node, order[i, :b + 1]] = True
    for child, s, w in ((2 * node + 1, left[i, b], lw[i, b]), (2 * node + 2, right[i, b], rw[i, b])):
        tree.value[child], tree.weight[child] = s / w, w
    return True


def fit_trees(rows: DataFrame, numeric: list[str], sizes: dict[str, int], classifier: GBTClassifier, least: float,
              weight: str | None = None) -> GBTClassificationModel:
    """Fit ``classifier``'s number and depth of trees on all rows; each leaf holds rows of weight ``least`` or more.

    ``numeric`` inputs have no missing values. ``sizes`` names the inputs that are category numbers from 0, with the
    number of categories.
    """
    max_bins, depth = classifier.getMaxBins(), classifier.getMaxDepth()
    wide = [c for c, n in sizes.items() if n > max_bins]
    if wide:
        raise ValueError(f"more than {max_bins} categories in {wide}")
    inputs = [*numeric, *sizes]
    n_rows = rows.count()
    cuts = choose_cuts(rows, n_rows, numeric, weight, max_bins, classifier.getSeed()) if numeric else []
    n_tasks = max(1, min(rows.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK))
    blocks = _blocks(rows, inputs, cuts, classifier.getLabelCol(), weight).coalesce(n_tasks).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    n_bins = [*(len(c) + 1 for c in cuts), *sizes.values()]
    levels = 1 if n_tasks <= SUMS_AT_ONCE else 2
    trees: list[Tree] = []
    waiting: list[Tree] = []
    outdated = root_weights = None
    for m in range(classifier.getMaxIter()):
        if len(waiting) == TREES_PER_UPDATE:
            outdated, done = blocks, waiting
            blocks = blocks.map(lambda block, done=done: _updated(block, done)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
            waiting = []
        tree, sums, level, smaller = Tree.of_depth(depth), {}, [0], [0]
        for _ in range(depth):
            def add_up(part, state=(list(waiting), tree, smaller, len(inputs), m == 0, n_bins)):
                return _sums(part, *state)

            for node, found in zip(smaller, blocks.mapPartitions(add_up).treeReduce(add, levels)):
                sums[node] = found
                if not node:
                    root_weights = found[1] = found[1] if m == 0 else root_weights
                if node:
                    sums[node + 1 if node % 2 else node - 1] = sums[(node - 1) // 2] - found
            if outdated is not None:
                outdated.unpersist()
                outdated = None
            split = [n for n in level if _split(tree, n, sums[n], len(numeric), least)]
            level = [child for n in split for child in (2 * n + 1, 2 * n + 2)]
            smaller = [min(2 * n + 1, 2 * n + 2, key=lambda c: tree.weight[c]) for n in split]
            if not split:
                break
        trees.append(tree)
        step = classifier.getStepSize() if m else 1.0
        waiting.append(Tree(tree.feature, tree.goes_left, tree.value * step, tree.weight, tree.gain))
    blocks.unpersist()
    return _as_model(rows, trees, cuts, list(sizes.values()), classifier)


def _node_rows(tree: Tree, cuts: list[np.ndarray], sizes: list[int]) -> list[tuple]:
    """A tree's nodes as MLlib saves them, each before those below it. The variance within a node isn't kept."""
    out: list = []

    def visit(node: int) -> int:
        number, f = len(out), int(tree.feature[node])
        out.append(None)
        left, right = (visit(2 * node + 1), visit(2 * node + 2)) if f >= 0 else (-1, -1)
        split = (-1, [], -1)
        if f >= len(cuts):
            size = sizes[f - len(cuts)]
            split = (f, np.flatnonzero(tree.goes_left[node, :size]).astype(float).tolist(), size)
        elif f >= 0:
            split = (f, [float(cuts[f][tree.goes_left[node].sum() - 1])], -1)
        value, weight = float(tree.value[node]), float(tree.weight[node])
        out[number] = (number, value, 0.0, [weight, weight * value, weight * value ** 2], round(weight), float(tree.gain[node]),
                       left, right, split)
        return number

    visit(0)
    return out


def _as_model(rows: DataFrame, trees: list[Tree], cuts: list[np.ndarray], sizes: list[int], classifier: GBTClassifier) -> GBTClassificationModel:
    """The trees as an MLlib model, by way of a saved one."""
    spark = rows.sparkSession
    path = f"{checkpoint_root(spark)}/boosted-trees/{new_run_id()}"

    def about(kind: str, uid: str, params: dict, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
                           "uid": uid, "paramMap": params, "defaultParamMap": {}, **more})

    params = {p.name: v for p, v in classifier.extractParamMap().items()}
    info = about("classification.GBTClassificationModel", classifier.uid, params, numFeatures=len(cuts) + len(sizes), numTrees=len(trees))
    spark.createDataFrame([(info,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    each = [(k, about("regression.DecisionTreeRegressionModel", f"{classifier.uid}_{k}", {"impurity": "variance"}),
             classifier.getStepSize() if k else 1.0) for k in range(len(trees))]
    spark.createDataFrame(each, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    nodes = [(k, node) for k, tree in enumerate(trees) for node in _node_rows(tree, cuts, sizes)]
    spark.createDataFrame(nodes, "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
                                 "rawCount: long, gain: double, leftChild: int, rightChild: int, split: struct<featureIndex: int, "
                                 "leftCategoriesOrThreshold: array<double>, numCategories: int>>").coalesce(1).write.parquet(f"{path}/data")
    return GBTClassificationModel.load(path)
