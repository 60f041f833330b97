"""Exact ranking helpers against brute force, and the stratified split's quotas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlens.operators.ranking import exact_quantiles, pack_groups, prefix_totals, roc_auc


def brute_auc(y, s):
    pos, neg = s[y == 1], np.sort(s[y == 0])
    lo = np.searchsorted(neg, pos, "left")
    hi = np.searchsorted(neg, pos, "right")
    return (lo + (hi - lo) / 2).sum() / (len(pos) * len(neg))


def test_auc_small_case(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double")
    assert roc_auc(df, "y", "s").first()["auc"] == 0.875


def test_auc_matches_brute_force_with_ties_and_groups(spark):
    rng = np.random.default_rng(7)
    n = 5000
    g = rng.integers(0, 3, n)
    s = rng.normal(size=n).round(1)
    y = (rng.random(n) < 1 / (1 + np.exp(-s))).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"g": g, "s": s, "y": y}))
    got = {r.g: r.auc for r in roc_auc(df, "y", "s", "g").collect()}
    for k in range(3):
        assert got[k] == pytest.approx(brute_auc(y[g == k], s[g == k]), abs=1e-12)


def test_auc_one_class_is_null_and_scale_free(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.5)], "y int, s double")
    assert roc_auc(df, "y", "s").first()["auc"] is None
    df2 = spark.createDataFrame([(0, 1.0), (1, 2.0), (0, 3.0)], "y int, s double")
    a = roc_auc(df2, "y", "s").first()["auc"]
    b = roc_auc(df2.withColumn("s", F.col("s") * 1000), "y", "s").first()["auc"]
    assert a == b == 0.5


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.lognormal(10, 1, 3000).round(0)
    x[::10] = x[0]  # a heavily repeated value
    df = spark.createDataFrame(pd.DataFrame({"v": x}))
    probs = [0.0, 0.005, 0.25, 0.5, 0.9, 0.995, 1.0]
    row = exact_quantiles(df, "v", probs).first()
    assert row["n"] == len(x)
    assert [row[f"q{i}"] for i in range(len(probs))] == pytest.approx(np.quantile(x, probs), rel=1e-12)


def test_quantiles_over_many_ranges_with_groups_and_a_hot_value(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", None], 4000), "v": rng.normal(size=4000)})
    pdf.loc[::3, "v"] = 0.5
    probs = [0.0, 0.3, 0.5, 0.77, 1.0]
    got = {r["g"]: r for r in exact_quantiles(spark.createDataFrame(pdf, "g string, v double"), "v", probs, "g",
                                              keys_per_range=100).collect()}
    assert len(got) == 3
    for g, part in pdf.groupby("g", dropna=False):
        row = got[g if isinstance(g, str) else None]
        assert (row["n"], row["n_distinct"]) == (len(part), part["v"].nunique())
        assert [row[f"q{i}"] for i in range(len(probs))] == pytest.approx(np.quantile(part["v"], probs), rel=1e-12)


def test_running_totals_over_many_ranges(spark):
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame({"a": rng.integers(0, 3, 3000), "b": rng.permutation(3000), "w": rng.integers(0, 9, 3000)})
    keys = pack_groups(spark.createDataFrame(pdf), None)
    got = prefix_totals(keys, ["a", "b"], "w", keys_per_range=100).toPandas().sort_values(["a", "b"])
    assert len(got) == 3000
    assert (got["w_before"] == got["w"].cumsum() - got["w"]).all()


def test_ranking_nothing(spark):
    df = spark.createDataFrame([], "y int, s double")
    assert tuple(roc_auc(df, "y", "s").first()) == (0, 0, None)
    assert exact_quantiles(df, "s", [0.5]).count() == 0
