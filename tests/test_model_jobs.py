"""Model jobs end to end with few trees: row counts and figures against pandas, and importance against trees counted by hand."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlens.modeling import gbt
from loanlens.operators.features import DERIVED_COLUMNS
from loanlens.plans import catalog_checks, experiments, features, models, servicing
from loanlens.sources.tables import TableStore
from tests.conftest import expected_cohort, sf_dir

TREES = 5
CUTOFF = "2014-07-01"


@pytest.fixture(scope="module")
def loans() -> pd.DataFrame:
    return expected_cohort(sf_dir())


def auc(label, score) -> float:
    """Probability that a default scores higher than another loan, over all pairs."""
    label, score = np.asarray(label), np.asarray(score, float)
    bad, good = score[label == 1][:, None], score[label == 0][None]
    return ((bad > good) + (bad == good) / 2).mean()


def test_leakage_exhibit_separates_defaults(spark, loans):
    got = models.leakage_exhibit_auc(spark, sf_dir(), n_trees=TREES).first()
    assert got.n_train + got.n_test == len(loans) and got.n_test == -(-len(loans) // 5)
    leaky = pd.read_parquet(f"{sf_dir()}/feature_lists.parquet").query("list_name == 'leaky'")["column_name"]
    assert got.n_features == sum(c in loans and pd.api.types.is_numeric_dtype(loans[c]) and c != "default_flag" for c in set(leaky))
    assert got.auc > 0.98
    top = models.leakage_feature_importance(spark, sf_dir(), top=3, n_trees=TREES).toPandas()
    assert set(top["feature"]) <= set(leaky) and top["importance"].is_monotonic_decreasing and len(top) == 3


def test_importance_equals_splits_counted_by_hand(spark, scratch_dir):
    # Default only if a is 1 and b is above 2, so the first tree splits once on a and once on b.
    rows = [(a, float(b), 1.0 * (i % 2), int(a == 1 and b > 2)) for i in range(40) for a in (0, 1, 1) for b in range(8)]
    table = spark.createDataFrame(rows, "a int, b double, c double, default_flag int")
    for n_trees in (1, 3):
        model = gbt.fit_classifier(table, ["a", "b", "c"], n_trees=n_trees, max_depth=2)
        path = gbt.save_model(model, f"{scratch_dir}/{n_trees}")
        counts = {r.feature: r.importance for r in gbt.split_counts(spark, model, path).collect()}
        shown = re.findall(r"If \(feature (\d)", model.classifier.toDebugString)
        assert counts == {"abc"[int(i)]: shown.count(i) for i in set(shown)}
        if n_trees == 1:
            assert counts == {"a": 1, "b": 1}


def test_column_audit_measures_null_shares(spark, loans):
    got = catalog_checks.column_audit(spark, sf_dir()).toPandas().set_index("column_name")
    assert list(got.index) == list(loans.columns)
    catalog = pd.read_parquet(f"{sf_dir()}/column_catalog.parquet").set_index("column_name")
    for name, row in got.iterrows():
        share = loans[name].isna().mean()
        kind = catalog["classification"].get(name)
        assert row["null_share"] == pytest.approx(share) and (row["classification"] or None) == kind
        assert row["empty_mismatch"] == (kind == "Empty" and share < 0.95 or share == 1 and kind != "Empty")


def test_holdouts_score_every_test_loan(spark, loans):
    for job, least in ((models.default_model_a_holdout, 0.55), (models.default_model_b_holdout, 0.55)):
        got = job(spark, sf_dir(), n_trees=TREES).toPandas()
        assert len(got) == -(-len(loans) // 5) and got["pd"].between(0, 1).all()
        assert set(got["id"]) <= set(loans["id"]) and least < auc(got["default_flag"], got["pd"]) < 0.85
    deciles = models.calibration_by_decile(spark, sf_dir(), n_trees=TREES).toPandas()
    assert deciles["n"].sum() == len(got) and deciles["mean_pd"].is_monotonic_increasing
    assert (deciles["n"] * deciles["observed_rate"]).sum() == pytest.approx(got["default_flag"].sum())
    profit = models.profit_vs_lender_grades(spark, sf_dir(), n_trees=TREES).toPandas()
    held_out = loans[loans["id"].isin(got["id"])]
    every = profit.iloc[-1].filter(like="profit").astype(float)
    if held_out["id"].is_unique:
        assert every.tolist() == pytest.approx([(held_out["total_pymnt"] - held_out["funded_amnt"]).sum()] * len(every))
    attributed = models.feature_attributions(spark, sf_dir(), n_trees=TREES).groupBy("id", "row").agg(F.sum("attribution").alias("x"))
    assert attributed.count() == len(got)


def test_stored_features_and_state_columns(spark, loans, scratch_dir):
    store = TableStore(spark, scratch_dir)
    table = features.train_feature_table(spark, sf_dir(), store).toPandas()
    assert len(table) == len(loans) and set(DERIVED_COLUMNS) < set(table.columns)
    caps = {r.column_name: r for r in store.load("feature_caps").collect()}
    income = loans.merge(table[["id", "split"]].drop_duplicates(), on="id").query("split == 'train'").drop_duplicates("id")["annual_inc"]
    assert caps["annual_inc"].upper == pytest.approx(income.quantile(0.995), rel=0.05) and table["annual_inc"].max() <= caps["annual_inc"].upper
    wide = features.state_one_hot(spark, sf_dir()).toPandas().filter(like="state_")
    assert (wide.sum(axis=1) == 1).all() and len(wide) == len(loans)
    gaps = {r.column_name for r in catalog_checks.model_feature_gaps(spark, sf_dir()).where("list_name = 'model_a'").collect()}
    listed = pd.read_parquet(f"{sf_dir()}/feature_lists.parquet").query("list_name == 'model_a'")["column_name"]
    assert gaps == {c for c in listed.replace("tot_coll_amnt", "tot_coll_amt") if c not in loans}


def test_random_and_time_ordered_validation(spark, loans):
    got = {r.scheme: r for r in experiments.random_vs_time_validation(spark, sf_dir(), folds=2, n_trees=TREES).collect()}
    early = loans["issue_date"] < CUTOFF
    for scheme, part in (("random_folds", loans[early]), ("later_loans", loans[~early])):
        assert (got[scheme].n_loans, got[scheme].n_defaults) == (len(part), part["default_flag"].sum())
        assert 0.5 < got[scheme].auc < 0.85 and 0.2 < got[scheme].log_loss < 0.7


def test_experiment_log_keeps_earlier_runs(spark, loans, scratch_dir):
    store = TableStore(spark, scratch_dir)
    got = experiments.model_a_experiment_log(spark, sf_dir(), store, trials=((2, 2), (TREES, 3))).collect()
    experiments.model_a_experiment_log(spark, sf_dir(), store, trials=((2, 2),))
    issued = loans["issue_date"]
    assert {(r.n_train, r.n_valid) for r in got} == {((issued < "2014-01-01").sum(), ((issued >= "2014-01-01") & (issued < CUTOFF)).sum())}
    best = max(got, key=lambda r: (r.valid_auc, -r.trial))
    assert [r.trial for r in got if r.chosen] == [best.trial] == [r.trial for r in got if r.test_auc is not None]
    log = store.load(experiments.EXPERIMENT_LOG)
    assert log.count() == 3 and log.select("run").distinct().count() == 2
    assert store.current_version("models/model_a-tuned") is not None


def test_models_compared_on_the_same_loans(spark, loans):
    got = {r.feature_set: r for r in experiments.pd_model_comparison(spark, sf_dir(), n_trees=TREES).collect()}
    later = loans[loans["issue_date"] >= CUTOFF]
    assert {k: r.n_features for k, r in got.items()} == {"accepted_only": 30, "model_a": 64, "model_b": 67, "lender_rate": 1}
    assert {(r.n_test, r.n_defaults) for r in got.values()} == {(len(later), later["default_flag"].sum())}
    assert got["lender_rate"].auc == pytest.approx(auc(later["default_flag"], later["int_rate"])) and got["lender_rate"].brier is None
    assert all(0 < r.brier < 0.2 and r.auc > 0.5 for k, r in got.items() if k != "lender_rate")


def test_twelve_month_backtest_against_pandas(spark):
    got = servicing.twelve_month_default_backtest(spark, sf_dir(), n_trees=TREES).toPandas().set_index("id")
    raw = pd.read_parquet(f"{sf_dir()}/accepted_loans.parquet")
    raw = raw[raw["loan_amnt"].notna() & raw["id"].notna() & (raw["term"].str.strip() == "36 months")].drop_duplicates()
    raw = raw[~raw["id"].duplicated(keep=False)]            # copies with different states are resolved elsewhere
    month = lambda c: pd.to_datetime(raw[c], format="%b-%Y").dt.year * 12 + pd.to_datetime(raw[c], format="%b-%Y").dt.month
    age = 2015 * 12 + 10 - month("issue_d")
    lasted = (month("last_pymnt_d") - month("issue_d")).clip(lower=0).fillna(0)
    bad = raw["loan_status"].str.endswith("Charged Off")
    running = (age > 0) & ~((bad | raw["loan_status"].str.endswith("Fully Paid")) & (lasted < age))
    assert set(raw["id"][running]) <= set(got.index) and not set(raw["id"][~running]) & set(got.index)
    expected = (bad & (lasted < age + 12)).astype(int)[running]
    assert got.loc[raw["id"][running], "defaulted_12m"].tolist() == expected.tolist()
    assert got.loc[raw["id"][running], "months_on_book"].tolist() == age[running].tolist()
    assert abs(got["pd_12m"].mean() - got["defaulted_12m"].mean()) < 0.03 and got["pd_12m"].between(0, 1).all()
