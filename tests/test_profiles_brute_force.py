"""Profiles, screens and portfolio sums against brute-force pandas versions."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from loanlens.plans import catalog_checks, profiles, screening
from tests.conftest import sf_dir

ROOT = sf_dir("sf0.01")


@pytest.fixture(scope="module")
def raw():
    df = pd.read_parquet(os.path.join(ROOT, "accepted_loans.parquet"))
    return df[df["loan_amnt"].notna()].reset_index(drop=True)


@pytest.fixture(scope="module")
def cohort(raw):
    term = raw["term"].str.strip()
    month = pd.to_datetime(raw["issue_d"], format="%b-%Y", errors="coerce")
    keep = (term == "36 months") & raw["loan_status"].isin(["Fully Paid", "Charged Off"]) \
        & (month >= "2012-01-01") & (month <= "2015-09-30")
    c = raw[keep].copy()
    c["default_flag"] = (c["loan_status"] == "Charged Off").astype(int)
    c["issue_date"] = month[keep]
    return c.reset_index(drop=True)


def test_column_summary_exact(spark, raw):
    got = {r.column_name: r for r in profiles.column_summary(spark, ROOT).collect()}
    assert list(got) == list(raw.columns)
    for name in raw.columns:
        s, r = raw[name], got[name]
        assert r["count"] == len(s)
        assert r.null_percentage == pytest.approx(100 * s.isna().sum() / len(s))
        assert r.approx_unique == s.dropna().nunique()
        if s.dtype.kind == "f":
            v = s.dropna()
            if len(v):
                assert float(r.min) == v.min() and float(r.max) == v.max()
                assert r.avg == pytest.approx(v.mean())
                assert [r.q25, r.q50, r.q75] == pytest.approx(np.quantile(v, [0.25, 0.5, 0.75]))
            if len(v) > 1:
                assert r.std == pytest.approx(v.std(ddof=1))
        else:
            v = s.dropna()
            if len(v):
                assert r.min == min(v) and r.max == max(v)


def test_approx_column_summary_within_bounds(spark, raw):
    got = {r.column_name: r for r in profiles.approx_column_summary(spark, ROOT).collect()}
    for name in raw.columns:
        v, r = raw[name].dropna(), got[name]
        exact = v.nunique()
        assert abs(r.approx_unique - exact) <= 0.05 * exact
        if raw[name].dtype.kind == "f" and len(v):
            sv = np.sort(v.to_numpy())
            for q, p in [(r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)]:
                lo, hi = np.searchsorted(sv, q, "left"), np.searchsorted(sv, q, "right")
                target = p * (len(sv) - 1)
                assert lo - 0.01 * len(sv) <= target <= hi + 0.01 * len(sv)


def test_missingness_and_cardinality(spark, cohort):
    miss = [(r.column_name, r.missing_share) for r in profiles.cohort_missingness_top40(spark, ROOT).collect()]
    share = cohort.isna().mean()
    want = sorted(share.items(), key=lambda kv: (-kv[1], kv[0]))[:40]
    assert [m[0] for m in miss] == [w[0] for w in want]
    assert [m[1] for m in miss] == pytest.approx([w[1] for w in want])
    card = [(r.column_name, r.n_distinct) for r in profiles.string_cardinality_top15(spark, ROOT).collect()]
    text = [c for c in cohort.columns if cohort[c].dtype == object and c != "issue_date"]
    want = sorted(((c, cohort[c].dropna().nunique()) for c in text), key=lambda kv: (-kv[1], kv[0]))[:15]
    assert card == want


def test_income_quantiles_by_grade(spark, raw):
    exact = {r.grade: r for r in profiles.exact_income_deciles_by_grade(spark, ROOT).collect()}
    approx = {r.grade: r for r in profiles.approx_income_quantiles_by_grade(spark, ROOT).collect()}
    for grade, g in raw[raw["annual_inc"].notna()].groupby("grade", dropna=False):
        key = None if pd.isna(grade) else grade
        v = np.sort(g["annual_inc"].to_numpy())
        e, a = exact[key], approx[key]
        assert e.n == a.n == len(v)
        assert [e.p10, e.p50, e.p90] == pytest.approx(np.quantile(v, [0.1, 0.5, 0.9]))
        for q, p in [(a.p10, 0.1), (a.p50, 0.5), (a.p90, 0.9)]:
            assert q in set(v)
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            assert lo - 0.01 * len(v) <= p * (len(v) - 1) <= hi + 0.01 * len(v)


def test_distinct_titles_by_state(spark, raw):
    got = {r.addr_state: r for r in profiles.approx_distinct_titles_by_state(spark, ROOT).collect()}
    keys = raw["emp_title"].str.replace(r"\s+", " ", regex=True).str.strip().str.lower()
    keys = keys.where(keys != "")
    for state, g in keys.groupby(raw["addr_state"].fillna("<null>")):
        r = got[None if state == "<null>" else state]
        exact = g.dropna().nunique()
        assert r.n_rows == len(g)
        assert abs(r.approx_titles - exact) <= max(0.05 * exact, 0)


def test_univariate_screen(spark, cohort):
    def auc(y, s):
        pos, neg = s[y == 1], np.sort(s[y == 0])
        if len(pos) == 0 or len(neg) == 0:
            return None
        lo, hi = np.searchsorted(neg, pos, "left"), np.searchsorted(neg, pos, "right")
        return (lo + (hi - lo) / 2).sum() / (len(pos) * len(neg))

    got = {r.column_name: r for r in screening.univariate_auc_screen(spark, ROOT).collect()}
    doubles = [c for c in cohort.columns if cohort[c].dtype.kind == "f" and cohort[c].notna().any()]
    assert set(got) == set(doubles)
    for c in doubles:
        m = cohort[c].notna()
        want = auc(cohort.loc[m, "default_flag"].to_numpy(), cohort.loc[m, c].to_numpy())
        assert got[c].n_used == m.sum()
        assert (got[c].auc is None and want is None) or got[c].auc == pytest.approx(want)


def test_model_tables_columns(spark, cohort):
    a = catalog_checks.model_a_feature_table(spark, ROOT)
    b = catalog_checks.model_b_feature_table(spark, ROOT)
    assert a.columns[:2] == ["id", "default_flag"] and "tot_coll_amt" in a.columns
    assert b.columns[-3:] == ["int_rate", "grade", "sub_grade"] and b.columns[:-3] == a.columns
    assert a.count() == len(cohort)
    leaky = catalog_checks.leaky_numeric_matrix(spark, ROOT)
    assert leaky.columns[0] == "default_flag" and "default_flag" not in leaky.columns[1:]


def _brute_expected_loss(scored: pd.DataFrame, train: pd.DataFrame) -> dict:
    def amounts(df):
        ead = df["funded_amnt"] - df["total_rec_prncp"]
        rec = df["recoveries"] - df["collection_recovery_fee"]
        return ead, rec, ead.notna() & rec.notna() & (ead > 0)

    out = {}
    ead_t, rec_t, ok_t = amounts(train)
    ead_s, rec_s, ok_s = amounts(scored)
    for g in pd.unique(scored["grade"]):
        in_s = scored["grade"].isna() if pd.isna(g) else scored["grade"] == g
        in_t = (train["grade"].isna() if pd.isna(g) else train["grade"] == g) & (train["default_flag"] == 1) & ok_t
        lgd = ead_sh = None
        if in_t.any():
            lgd = 1 - rec_t[in_t].sum() / ead_t[in_t].sum()
            ead_sh = ead_t[in_t].sum() / train["funded_amnt"][in_t].sum()
        s = scored[in_s]
        pd_funded = (s["pd"] * s["funded_amnt"]).sum()
        hit = in_s & (scored["default_flag"] == 1) & ok_s
        out[None if pd.isna(g) else g] = {
            "n_loans": len(s), "n_defaults": int((s["default_flag"] == 1).sum()),
            "lgd": lgd, "ead_share": ead_sh,
            "expected_loss": None if lgd is None else pd_funded * ead_sh * lgd,
            "realised_loss": float((ead_s[hit] - rec_s[hit]).sum()),
        }
    return out


def test_expected_loss_matches_brute_force(spark):
    from loanlens.operators.aggregates import expected_loss_by

    schema = ("grade string, default_flag int, pd double, funded_amnt double, total_rec_prncp double, "
              "recoveries double, collection_recovery_fee double")
    train_rows = [
        ("A", 1, None, 10000.0, 4000.0, 600.0, 100.0),
        ("A", 1, None, 5000.0, 1000.0, 0.0, 0.0),
        ("A", 0, None, 8000.0, 8000.0, 0.0, 0.0),
        ("B", 1, None, 12000.0, 2000.0, None, 10.0),   # unknown recovery: left out
        ("B", 1, None, 9000.0, 3000.0, 900.0, 90.0),
        ("B", 1, None, 7000.0, 7000.0, 0.0, 0.0),      # nothing owed: left out
        (None, 1, None, 4000.0, 500.0, 50.0, 5.0),
        ("D", 0, None, 3000.0, 3000.0, 0.0, 0.0),      # no defaults: no parameters
    ]
    scored_rows = [
        ("A", 1, 0.30, 10000.0, 2500.0, 400.0, 40.0),
        ("A", 0, 0.05, 6000.0, 6000.0, 0.0, 0.0),
        ("A", 0, 0.10, 6000.0, 6000.0, 0.0, 0.0),      # repeated row
        ("A", 0, 0.10, 6000.0, 6000.0, 0.0, 0.0),
        ("B", 1, 0.40, 9000.0, None, 0.0, 0.0),        # unknown principal: no realised loss
        ("B", 0, 0.20, None, None, None, None),
        (None, 1, 0.50, 2000.0, 100.0, 20.0, 2.0),
        ("D", 0, 0.15, 3000.0, 3000.0, 0.0, 0.0),
        ("E", 1, 0.60, 1000.0, 0.0, 0.0, 0.0),         # grade unseen in training
    ]
    train = spark.createDataFrame(train_rows, schema)
    scored = spark.createDataFrame(scored_rows, schema)
    got = {r["grade"]: r for r in expected_loss_by(scored, train, "grade").collect()}
    want = _brute_expected_loss(scored.toPandas(), train.toPandas())
    assert set(got) == set(want)
    for g, w in want.items():
        r = got[g]
        assert (r.n_loans, r.n_defaults) == (w["n_loans"], w["n_defaults"])
        for k in ("lgd", "ead_share", "expected_loss"):
            assert (r[k] is None) == (w[k] is None), (g, k)
            if w[k] is not None:
                assert r[k] == pytest.approx(w[k])
        assert r.realised_loss == pytest.approx(w["realised_loss"])
    assert got["A"].realised_loss == pytest.approx(10000 - 2500 - 360)


def _newton_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    X = np.column_stack([np.ones_like(x), x])
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ w))
        step = np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
        w += step
        if np.abs(step).max() < 1e-12:
            break
    return w
