"""Trees learned from sums per bin are those that MLlib learns row by row."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from loanlens.modeling import boosting, gbt

NUMERIC, TEXT = ["amount", "grade_points"], ["purpose"]


@pytest.fixture(scope="module")
def loans(spark):
    """Made-up loans: an input with more values than bins, one with few and some missing, and one of text."""
    r = np.random.default_rng(5)
    n = 4_000
    amount, points, purpose = r.normal(size=n), r.integers(0, 9, n).astype(float), r.choice(list("abcdef"), n)
    odds = amount - points / 4 + np.isin(purpose, ["b", "e"]) * 1.5
    rows = pd.DataFrame({"amount": amount, "grade_points": np.where(r.random(n) < 0.1, np.nan, points), "purpose": purpose,
                         "default_flag": (odds + r.logistic(size=n) > 0.5).astype(int), "copies": r.integers(1, 4, n)})
    return spark.createDataFrame(rows).repartition(3).checkpoint()


def test_same_predictions_as_mllib(loans):
    model = gbt.fit_classifier(loans, NUMERIC, TEXT, n_trees=12)
    prepared = gbt.fill_missing(loans, model.fill_values).withColumn("default_flag", F.col("default_flag").cast("double"))
    for stage in model.pipeline.stages[:-1]:
        prepared = stage.transform(prepared)
    plain = GBTClassifier(featuresCol=gbt.FEATURES, labelCol="default_flag", maxIter=12, stepSize=gbt.LEARNING_RATE, seed=gbt.SEED,
                          maxDepth=gbt.MAX_DEPTH, minInstancesPerNode=gbt.MIN_ROWS_PER_LEAF, maxBins=gbt.MAX_BINS).fit(prepared)
    both = model.classifier.transform(prepared).select(vector_to_array("probability")[1].alias("got"), gbt.FEATURES)
    both = plain.transform(both).select("got", vector_to_array("probability")[1].alias("want")).toPandas()
    assert both["want"].nunique() > 50
    assert np.abs(both["got"] - both["want"]).max() < 1e-9
    assert model.classifier.featureImportances.toArray() == pytest.approx(plain.featureImportances.toArray())


def test_a_counted_row_is_worth_its_copies(loans):
    counted = gbt.fit_classifier(loans, NUMERIC, TEXT, n_trees=7, weight="copies")
    repeated = loans.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    plain = gbt.fit_classifier(repeated, NUMERIC, TEXT, n_trees=7)
    got, want = (gbt.score(m, loans).toPandas()["pd"] for m in (counted, plain))
    assert np.abs(got - want).max() < 1e-9


def test_rows_are_kept_as_one_byte_per_input(loans):
    rows = loans.select("amount", F.lit(2.0).alias("level"), "default_flag")
    cuts = boosting.choose_cuts(rows, rows.count(), ["amount"], None, gbt.MAX_BINS, gbt.SEED)
    blocks = boosting._blocks(rows, ["amount", "level"], cuts, "default_flag", None).collect()
    assert sum(b[0].nbytes for b in blocks) == 2 * loans.count()
    sizes = np.bincount(np.concatenate([b[0][0] for b in blocks]))
    assert len(sizes) == gbt.MAX_BINS and sizes.max() <= 2 * sizes.mean()
    assert all((b[0][1] == 2).all() for b in blocks)


def test_sums_cover_the_rows_of_each_leaf():
    r = np.random.default_rng(7)
    sizes, n = [255, 3, 12, 7, 255, 2, 90], 5_000
    bins = np.stack([r.integers(0, k, n) for k in sizes]).astype(np.uint8)
    label, score = np.where(r.random(n) < 0.3, 1.0, -1.0), r.normal(size=n)
    tree = boosting.Tree.of_depth(2)
    tree.feature[0], tree.goes_left[0, [1, 4, 6]] = 3, True       # a set of categories
    tree.feature[2], tree.goes_left[2, :100] = 0, True            # a range of numbers
    leaf = np.where(np.isin(bins[3], [1, 4, 6]), 1, np.where(bins[0] < 100, 5, 6))
    assert (tree.leaves(bins) == leaf).all()
    sums, = boosting._sums(iter([(bins, label, None, score)]), [], tree, [1, 6], len(sizes), False)
    residual = 4 * label / (1 + np.exp(2 * label * score))
    for k, node in enumerate([1, 6]):
        for i in range(len(sizes)):
            rows = leaf == node
            assert sums[k, 0, i] == pytest.approx(np.bincount(bins[i][rows], residual[rows], boosting.BINS))
            assert (sums[k, 1, i] == np.bincount(bins[i][rows], minlength=boosting.BINS)).all()


def test_inputs_weighed_together_have_the_sums_of_each_alone():
    r = np.random.default_rng(11)
    sizes, n = [255, 3, 12, 7, 255, 2, 90], 5_000
    bins = np.stack([r.integers(0, k, n) for k in sizes]).astype(np.uint8)
    label, copies, score = np.where(r.random(n) < 0.3, 1, -1).astype(np.int8), r.integers(1, 9, n).astype(float), r.normal(size=n)
    tree = boosting.Tree.of_depth(1)
    tree.feature[0], tree.goes_left[0, :100] = 0, True
    rows = bins[0] < 100
    assert len(boosting._together(sizes)) < len(sizes)
    for weight in (None, copies):
        sums, = boosting._sums(iter([(bins, label, weight, score)]), [], tree, [1], len(sizes), False, sizes)
        w = np.ones(n) if weight is None else weight
        residual = 4.0 * label[rows] / (1 + np.exp(2.0 * label[rows] * score[rows])) * w[rows]
        for i in range(len(sizes)):
            assert (sums[0, 0, i] == np.bincount(bins[i][rows], residual, boosting.BINS)).all()
            assert (sums[0, 1, i] == np.bincount(bins[i][rows], w[rows], boosting.BINS)).all()


def test_derived_inputs_are_computed_once(spark, loans):
    derived = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def ratio(amount):
        derived.add(1)
        return amount / 2

    gbt.fit_classifier(loans.withColumn("ratio", ratio("amount")), ["ratio", "grade_points"], TEXT, n_trees=2)
    assert derived.value == loans.count()
