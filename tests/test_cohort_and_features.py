"""Edge cases of the cohort filter and the derived features, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlens.operators import features as FT
from loanlens.operators.cohort import build_cohort

COHORT_COLS = "id string, loan_amnt double, term string, loan_status string, issue_d string"


def test_cohort_boundaries(spark):
    rows = [
        ("1", 1.0, " 36 months", "Fully Paid", "Jan-2012"),
        ("2", 1.0, "36 months ", "Charged Off", "Sep-2015"),
        ("3", 1.0, "36 months", "Fully Paid", "Dec-2011"),
        ("4", 1.0, "36 months", "Charged Off", "Oct-2015"),
        ("5", 1.0, " 60 months", "Charged Off", "Mar-2014"),
        ("6", 1.0, "36 months", "Default", "Mar-2014"),
        ("7", 1.0, "36 months", "charged off", "Mar-2014"),
        ("8", 1.0, None, "Fully Paid", "Mar-2014"),
        ("9", 1.0, "36 months", "Fully Paid", None),
        ("10", None, "36 months", "Fully Paid", "Mar-2014"),
    ]
    out = build_cohort(spark.createDataFrame(rows, COHORT_COLS)).orderBy("id").collect()
    assert [(r.id, r.default_flag, r.issue_date) for r in out] == [
        ("1", 0, dt.datetime(2012, 1, 1)), ("2", 1, dt.datetime(2015, 9, 1))]
    assert build_cohort(spark.createDataFrame(rows, COHORT_COLS)).columns[-2:] == ["default_flag", "issue_date"]


def test_junk_issue_month_fails(spark):
    # A made-up row with a deliberately unreadable issue month.
    rows = [("1", 1.0, "36 months", "Fully Paid", "junk")]
    with pytest.raises(Exception):
        build_cohort(spark.createDataFrame(rows, COHORT_COLS)).collect()


FEATURE_COLS = ("emp_length string, annual_inc double, earliest_cr_line string, loan_amnt double, "
                "installment double, revol_bal double, fico_range_low double, fico_range_high double, "
                "issue_date timestamp_ntz")


def test_engineered_features(spark):
    issue = dt.datetime(2014, 3, 1)
    rows = [(e, inc, ecl, 10000.0, 300.0, 5000.0, 700.0, 704.0, issue) for e, inc, ecl in [
        ("10+ years", 50000.0, "Mar-2004"), ("< 1 year", 0.0, "Mar-2014"),
        ("n/a", None, "junk"), (None, -50000.0, "Apr-2014")]]
    out = FT.engineer_features(spark.createDataFrame(rows, FEATURE_COLS)).collect()
    got = [tuple(r[c] for c in FT.DERIVED_COLUMNS) for r in out]
    assert got[0][:3] == (10, 0, 702.0)
    assert got[0][3:6] == pytest.approx((0.2, 0.072, 0.1))
    assert got[0][6] == pytest.approx(3653 / 365.25) or got[0][6] == pytest.approx(3652 / 365.25)
    assert got[1] == (0, 0, 702.0, None, None, None, 0.0)
    assert got[2] == (None, 1, 702.0, None, None, None, None)
    assert got[3][:2] == (None, 1)
    assert got[3][3:6] == pytest.approx((-0.2, -0.072, -0.1))
    assert got[3][6] == pytest.approx(-31 / 365.25)


def test_credit_history_days_are_exact(spark):
    issue = dt.datetime(2014, 3, 1)
    df = spark.createDataFrame([("x", 1.0, "Mar-2004", 1.0, 1.0, 1.0, 1.0, 1.0, issue)], FEATURE_COLS)
    value = FT.engineer_features(df).first()["credit_hist_yrs"]
    assert value == (dt.date(2014, 3, 1) - dt.date(2004, 3, 1)).days / 365.25


def test_fit_caps_interpolates(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (30.0,), (1000.0,), (None,)], "annual_inc double")
    caps = FT.collect_caps(FT.fit_caps(df))
    assert caps["annual_inc"] == pytest.approx((10.15, 985.45), abs=1e-9)
    assert caps["revol_util"] == (0.0, 120.0)


def test_apply_caps_either_order_and_idempotent(spark):
    df = spark.createDataFrame([(-5.0,), (50.0,), (120.0,), (130.0,), (None,)], "revol_util double")
    for bounds in [(0.0, 120.0), (120.0, 0.0)]:
        once = FT.apply_caps(df, {"revol_util": bounds})
        assert [r[0] for r in once.collect()] == [0.0, 50.0, 120.0, 120.0, None]
        twice = FT.apply_caps(once, {"revol_util": bounds})
        assert [r[0] for r in twice.collect()] == [0.0, 50.0, 120.0, 120.0, None]


def test_encode_state(spark):
    df = spark.createDataFrame([(s,) for s in ["CA", "CA", "CA", "TX", "TX", "NY", None]], "addr_state string")
    out = FT.encode_state(df, top_n=2)
    state_cols = [c for c in out.columns if c.startswith("state_")]
    assert state_cols == ["state_CA", "state_Other", "state_TX"]
    counts = out.agg(*[F.sum(F.col(c).cast("int")).alias(c) for c in state_cols]).first()
    assert tuple(counts) == (3, 2, 2)
    per_row = out.select(sum(F.col(c).cast("int") for c in state_cols).alias("k")).collect()
    assert all(r.k == 1 for r in per_row)
    small = FT.encode_state(spark.createDataFrame([("CA",), ("TX",)], "addr_state string"), top_n=2)
    assert "state_Other" not in small.columns


def test_histogram_bins_sum_to_non_null_count(spark):
    from loanlens.operators.profile import histogram
    from loanlens.plans.inputs import cohort
    from tests.conftest import sf_dir

    c = cohort(spark, sf_dir())
    cols = ["loan_amnt", "dti", "revol_util", "fico_range_low"]
    sums = {r.column_name: r.n for r in histogram(c, cols).groupBy("column_name").agg(F.sum("n").alias("n"))
            .collect()}
    counts = c.agg(*[F.count(x).alias(x) for x in cols]).first().asDict()
    assert sums == counts
