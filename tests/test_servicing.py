"""Control totals, default timing, stored checks and risk of open and declined loans."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loanlens.operators import checks, servicing
from loanlens.plans import catalog_checks, models
from loanlens.plans import servicing as jobs
from loanlens.plans.inputs import cohort, rejected
from loanlens.sources.tables import TableStore
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import sf_dir


def test_control_totals_find_a_lost_loan(spark):
    # Made-up export rows: two loans and a line per policy code, one more loan without a code.
    rows = [("1", 10.0, 100.4, 1.0), ("2", 10.0, 200.0, 1.0), ("3", 5.0, 5.0, 2.0), ("4", 7.0, None, None),
            (" total amount funded in POLICY code 1: 300 ", None, None, None),
            ("Total amount funded in policy code 2: 50", None, None, None), ("Loans issued", None, None, None),
            (None, None, None, None)]
    df = spark.createDataFrame(rows, "id string, loan_amnt double, funded_amnt double, policy_code double")
    got = [tuple(r) for r in servicing.control_totals(df).collect()]
    assert [(r[0], r[1], r[2], r[3], r[6]) for r in got] == [
        (1.0, 1, 300.0, 2, True), (2.0, 1, 50.0, 1, False), (None, 0, 0.0, 1, True)]
    assert [r[5] for r in got] == pytest.approx([0.4, -45.0, 0.0])
    assert servicing.control_totals(df.limit(0)).count() == 0


def test_control_totals_match_sql(spark, duck):
    got = rows_of_spark(jobs.control_total_reconciliation(spark, sf_dir()))
    assert got
    assert_same_rows(got, rows_of_duck(duck, jobs.CONTROL_TOTAL_RECONCILIATION_SQL), ordered=True, rel=1e-9)


def test_default_incidence_counts_open_loans_as_unfinished(spark):
    rows = [("36 months", "Jan-2014", "Mar-2014", "Charged Off"), (" 36 months", "Jan-2014", "Feb-2014", "Fully Paid"),
            ("36 months", "May-2014", "Jun-2014", "Current"), ("36 months", "Jan-2014", "Apr-2014", "Charged Off"),
            ("36 months", "Jan-2015", None, "Charged Off"), ("36 months", "Jan-2015", "Dec-2014", None),
            ("60 months", "Jan-2014", "Mar-2014", "Charged Off"), ("36 months", "x", "Mar-2014", "Charged Off")]
    df = spark.createDataFrame(rows, "term string, issue_d string, last_pymnt_d string, loan_status string")
    got = [tuple(r) for r in servicing.default_incidence(df).collect()]
    assert [r[:5] for r in got] == [(2014, 0, 4, 0, 0), (2014, 1, 4, 0, 1), (2014, 2, 2, 1, 0), (2014, 3, 1, 1, 0),
                                    (2015, 0, 2, 1, 0)]
    # After month 1, 3/4 are left; half of these default in month 2 and the rest in month 3.
    assert [r[5] for r in got] == pytest.approx([0, 0, 0.375, 0.75, 0.5])


def test_default_incidence_ends_at_the_default_share_without_open_loans(spark):
    got = defaultdict(list)
    for r in jobs.default_incidence_by_months_on_book(spark, sf_dir()).collect():
        got[r.issue_year].append(r)
    assert got
    for months in got.values():
        assert [r.month_on_book for r in months] == list(range(len(months)))
        loans, ended = months[0].n_at_risk, sum(r.n_defaults + r.n_repaid for r in months)
        if loans == ended:
            assert months[-1].cumulative_default == pytest.approx(sum(r.n_defaults for r in months) / loans)


def test_checks_are_stored_before_the_job_fails(spark, scratch_dir, monkeypatch):
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    report = catalog_checks.cohort_validation_suite(spark, sf_dir(), store)
    assert {r.check_name for r in report.collect() if not r.passed} <= {"unique_id"}
    other = cohort(spark, sf_dir()).where("loan_status = 'Fully Paid'")
    monkeypatch.setattr(catalog_checks, "cohort", lambda *_: other)
    with pytest.raises(checks.CheckFailed, match="terminal_statuses"):
        catalog_checks.cohort_validation_suite(spark, sf_dir(), store)
    stored = {r.check_name: r for r in store.load("cohort_checks").collect()}
    assert len(stored) == 5 and stored["terminal_statuses"].n_violations == 1 and stored["term"].passed


def test_open_loans_are_scored_by_the_saved_model(spark):
    rows = jobs.open_loan_default_risk(spark, sf_dir(), n_trees=5).collect()
    assert len({r.id for r in rows}) == len(rows) > 100
    assert {r.loan_status for r in rows} <= set(servicing.OPEN_STATUSES)
    assert all(0 <= r.pd <= 1 for r in rows)


def test_every_rejected_application_is_scored(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    years = jobs.rejected_applicant_risk(spark, sf_dir(), n_trees=5, store=store).collect()
    scored, given = store.load("rejected_scored"), rejected(spark, sf_dir())
    assert scored.drop("pd").exceptAll(given).isEmpty() and scored.count() == given.count()
    assert sum(r.n_applications for r in years) == given.count()
    assert sum(r.n_without_score for r in years) == given.where("risk_score IS NULL").count()
    assert scored.where("pd IS NULL OR pd < 0 OR pd > 1").isEmpty()


def test_models_are_named_by_their_data(spark, scratch_dir):
    for name in ("accepted_loans", "feature_lists"):
        spark.range(3).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    before = models._tag(spark, scratch_dir)
    assert models._tag(spark, scratch_dir) == before
    spark.range(1).select(F.col("id") + 7).write.mode("append").parquet(os.path.join(scratch_dir, "accepted_loans.parquet"))
    assert models._tag(spark, scratch_dir) != before
