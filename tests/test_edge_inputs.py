"""Empty inputs, ties at a cut, odd number text and wide categories."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from loanlens.operators.applications import parse_dti_pct
from loanlens.operators.cohort import build_cohort
from loanlens.operators.features import one_hot
from loanlens.operators.ranking import roc_auc
from loanlens.plans.cohort_reports import raw_issue_date_range
from loanlens.plans.drift import drift_by_vintage
from loanlens.session import checkpoint_root
from tests.conftest import expected_cohort, sf_dir


def test_auc_of_no_rows_is_one_row(spark):
    empty = spark.createDataFrame([], "y int, s double")
    assert [tuple(r) for r in roc_auc(empty, "y", "s").collect()] == [(0, 0, None)]


def test_only_decimal_text_is_a_ratio(spark):
    texts = ["24.05%", " -1% ", "NaN%", "Infinity", "12d%", "", None, ".5", "7"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(parse_dti_pct(F.col("t"))).collect()]
    assert got == [24.05, -1.0, None, None, None, None, None, 0.5, 7.0]


def test_one_hot_has_a_column_for_every_level(spark):
    wide = one_hot(spark.range(1200).select(F.col("id").cast("string").alias("c")), "c", "c")
    assert len(wide.columns) == 1200


def test_issue_range_covers_the_cohort(spark):
    got = raw_issue_date_range(spark, sf_dir()).first()
    months = expected_cohort(sf_dir())["issue_date"]
    assert str(got[0])[:10] <= str(months.min())[:10] and str(got[1])[:10] >= str(months.max())[:10]


def test_checkpoint_folder_is_the_one_that_is_set(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir")


def test_unreadable_month_fails_on_any_loan(spark, scratch_dir):
    loans = "id string, loan_amnt double, term string, loan_status string, issue_d string"
    good = ("1", 5.0, " 36 months", "Fully Paid", "Mar-2014")
    not_loans = [(None,) * 5, ("Total", None, None, None, None)]
    assert build_cohort(spark.createDataFrame([good, *not_loans], loans)).count() == 1
    for i, (term, status) in enumerate([(" 60 months", "Fully Paid"), (" 36 months", "Current"), (None, None)]):
        # "junk" is made up for the test.
        path = f"{scratch_dir}/{i}"
        spark.createDataFrame([good, ("2", 5.0, term, status, "junk")], loans).write.parquet(path)
        with pytest.raises(PySparkException):
            build_cohort(spark.read.parquet(path)).collect()


def test_drift_of_a_text_feature(spark):
    # Half of the first quarter's loans rent; in the second quarter all do.
    rows = [("2014-01-01", "RENT"), ("2014-01-01", "OWN"), ("2014-04-01", "RENT"), ("2014-04-01", "RENT")]
    loans = spark.createDataFrame(rows, "d string, home string").select(F.col("d").cast("timestamp_ntz").alias("issue_date"),
                                                                        "home")
    first, second = drift_by_vintage(loans, ["home"], baseline_quarters=1).collect()
    assert first.psi == 0 and first.mean is None and first.null_share == 0
    # (1 - 0.5) ln(1 / 0.5) + (0.0001 - 0.5) ln(0.0001 / 0.5)
    assert second.psi == pytest.approx(0.5 * 0.693147 + 0.4999 * 8.517193, rel=1e-5)


def test_later_version_wins_though_the_clock_runs_behind(spark, scratch_dir, monkeypatch):
    from loanlens.sources import tables

    store = tables.TableStore(spark, scratch_dir)
    for value, clock in enumerate(("2030-b", "2030-a", "2029-z", "2031")):
        monkeypatch.setattr(tables, "new_run_id", lambda: clock)
        store.save(spark.range(value, value + 1), "numbers")
        assert store.load("numbers").first()[0] == value
