"""Out-of-time and walk-forward validation counts, and feature drift, against pandas.

The models here use 5 trees to keep the test short; the jobs' default is 200.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from loanlens.plans import drift, models
from tests.conftest import sf_dir

ROOT = sf_dir("sf0.01")


@pytest.fixture(scope="module")
def cohort():
    raw = pd.read_parquet(os.path.join(ROOT, "accepted_loans.parquet"))
    raw = raw[raw["loan_amnt"].notna()]
    month = pd.to_datetime(raw["issue_d"], format="%b-%Y", errors="coerce")
    keep = (raw["term"].str.strip() == "36 months") & raw["loan_status"].isin(["Fully Paid", "Charged Off"]) \
        & (month >= "2012-01-01") & (month <= "2015-09-30")
    c = raw[keep].copy()
    c["default_flag"] = (c["loan_status"] == "Charged Off").astype(int)
    c["vintage"] = month[keep].dt.to_period("Q").dt.start_time
    return c


def test_out_of_time_counts(spark, cohort):
    got = [tuple(r) for r in models.out_of_time_validation(spark, ROOT, n_trees=5).collect()]
    later = cohort[cohort["vintage"] >= "2014-07-01"]
    want = later.groupby("vintage").agg(n=("default_flag", "size"), d=("default_flag", "sum")).reset_index()
    assert [(g[0], g[1], g[2]) for g in got] == [
        (v.to_pydatetime(), n, d) for v, n, d in want.itertuples(index=False)]
    assert all(0.3 < g[3] < 0.95 for g in got)


def test_walk_forward_counts(spark, cohort):
    got = [tuple(r) for r in models.rolling_vintage_backtest(spark, ROOT, n_trees=5).collect()]
    quarters = sorted(cohort["vintage"].unique())
    sizes = cohort.groupby("vintage").size()
    want = [(pd.Timestamp(q).to_pydatetime(), int(sizes[sizes.index < q].sum()), int(sizes[q]))
            for q in quarters[4:]]
    assert [g[:3] for g in got] == want
    assert all(g[3] is None or 0.2 < g[3] < 0.95 for g in got)


def test_feature_drift_shape(spark, cohort):
    out = drift.feature_drift_by_vintage(spark, ROOT).toPandas()
    sizes = cohort.groupby("vintage").size()
    for feature, g in out.groupby("feature"):
        assert list(g["n"]) == list(sizes.values)
        assert (g["psi"] >= 0).all()
        if feature in cohort.columns:
            want = cohort[feature].isna().groupby(cohort["vintage"]).mean().values
            assert np.allclose(g["null_share"].values, want)
            if pd.api.types.is_numeric_dtype(cohort[feature]):
                means = cohort[feature].astype(float).groupby(cohort["vintage"]).mean().values
                assert np.allclose(g["mean"].values.astype(float), means, equal_nan=True)
            else:
                assert g["mean"].isna().all()
    assert {"purpose", "addr_state", "annual_inc"} <= set(out["feature"])
    assert out["is_baseline"].sum() == 4 * out["feature"].nunique()
