"""The scorecard's table and pairwise correlations against pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlens.modeling.scorecard import fit_scorecard, score_loans
from loanlens.operators.correlation import pairwise_correlations
from loanlens.operators.features import engineer_features
from loanlens.plans.features import split_cohort
from loanlens.plans.profiles import feature_collinearity
from loanlens.plans.scorecard import default_scorecard
from loanlens.sources.tables import TableStore
from tests.conftest import sf_dir


def bin_of(card: pd.DataFrame, feature: str, value) -> pd.Series:
    """Look a value up in the table, as a person would."""
    rows = card[card["feature"] == feature]
    for _, row in rows[~rows["is_rest"]].iterrows():
        if value is None or value != value:
            break
        if row["levels"] is not None:
            if value in row["levels"]:
                return row
        elif (row["lower"] != row["lower"] or value >= row["lower"]) and (row["upper"] != row["upper"] or value < row["upper"]):
            return row
    return rows[rows["is_rest"]].iloc[0]


def test_scorecard_counts_and_scores(spark, scratch_dir):
    card = default_scorecard(spark, sf_dir(), TableStore(spark, scratch_dir))
    table = card.toPandas()
    split = engineer_features(split_cohort(spark, sf_dir())).toPandas()
    train = split[split["split"] == "train"]
    assert (table.groupby("feature")["n_train"].sum() == len(train)).all()
    assert (table.groupby("feature")["n_defaults"].sum() == train["default_flag"].sum()).all()
    assert (table.groupby("feature")["is_rest"].sum() == 1).all()
    for feature in ("annual_inc", "addr_state", "mths_since_last_delinq"):
        found = train[feature].map(lambda v: bin_of(table, feature, v)["bin"]).value_counts()
        assert found.to_dict() == {r.bin: r.n_train for r in table[table["feature"] == feature].itertuples() if r.n_train}

    test = engineer_features(split_cohort(spark, sf_dir())).where("split = 'test'")
    scored = score_loans(test, card).toPandas()
    for _, loan in scored.head(20).iterrows():
        assert loan["score"] == sum(bin_of(table, f, loan[f])["points"] for f in set(table["feature"]))
        assert loan["pd"] == pytest.approx(1 / (1 + 50 * 2 ** ((loan["score"] - 600) / 20)))
    assert abs(scored["pd"].mean() - scored["default_flag"].mean()) < 0.05


def test_scorecard_of_odd_columns(spark):
    rows = [(i, float(i % 5) if i % 7 else None, None, 3.0, "x" if i % 2 else None, int(i % 5 == 0 and i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "i int, a double, nothing double, same double, t string, default_flag int")
    card = fit_scorecard(table, ["a", "nothing", "same"], ["t"]).toPandas()
    sizes = {f: part["n_train"].tolist() for f, part in card.groupby("feature")}
    assert sizes["nothing"] == [600] and sizes["same"] == [600, 0] and sizes["t"] == [300, 300] and sum(sizes["a"]) == 600
    worst = card[card["feature"] == "a"].sort_values("points").iloc[0]
    assert worst["upper"] == 1.0 or worst["lower"] == 0.0


def test_correlations_equal_pandas(spark):
    random = np.random.default_rng(1)
    x = random.normal(size=(500, 5)) * [1, 1e-6, 1e9, 5, 1] + [0, 1, 1e12, 0, 0]
    x[:, 3] = -2 * x[:, 0]
    x[random.random(x.shape) < 0.3] = np.nan
    frame = pd.DataFrame(x, columns=list("edcba")).assign(same=2.0, none=np.nan)
    frame.loc[3:, "none"] = np.nan
    frame.loc[:0, "none"] = 1.0
    table = spark.createDataFrame([tuple(None if v != v and i % 2 else v for v in r) for i, r in enumerate(frame.itertuples(index=False))],
                                  ", ".join(f"{c} double" for c in frame)).repartition(3)
    got = pairwise_correlations(table, list(frame)).collect()
    assert [(r.column_a, r.column_b) for r in got] == [(a, b) for a in sorted(frame) for b in sorted(frame) if a < b]
    for r in got:
        both = frame[[r.column_a, r.column_b]].dropna()
        assert r.n_rows == len(both)
        if len(both) < 2 or both.nunique().min() < 2:
            assert r.correlation is None
        else:
            assert math.isclose(r.correlation, both.corr().iloc[0, 1], abs_tol=1e-6)
    assert pairwise_correlations(table.limit(0), ["a", "b"]).first().n_rows == 0


def test_collinear_origination_columns(spark):
    got = feature_collinearity(spark, sf_dir())
    assert got.where(F.col("column_a") >= F.col("column_b")).isEmpty() and got.count() == 59 * 58 // 2
    assert got.where("column_a = 'fico_range_high' AND column_b = 'fico_range_low'").first().correlation == pytest.approx(1)
