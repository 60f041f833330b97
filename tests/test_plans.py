"""Physical-plan properties: row-level steps stay in the scan stage, filters reach the scan."""

from __future__ import annotations

import re

from loanlens.operators import features as FT
from loanlens.operators.dedup import duplicate_ids
from loanlens.operators.ranking import exact_quantiles, roc_auc
from loanlens.plans.inputs import cohort
from tests.conftest import sf_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_and_features_do_not_shuffle(spark):
    c = cohort(spark, sf_dir())
    out = FT.apply_caps(FT.engineer_features(c), {"annual_inc": (1.0, 2.0), "revol_util": (0.0, 120.0)})
    text = plan_text(out)
    assert "Exchange" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_scan_reads_few_columns_and_checks_months_before_all_else(spark):
    c = cohort(spark, sf_dir()).select("id", "default_flag")
    text = plan_text(c)
    # Other filters in the scan could skip rows whose month can't be read, which must fail the job.
    assert "PushedFilters: [IsNotNull(loan_amnt)]" in text
    assert "ReadSchema: struct<id:string,loan_amnt:double,term:string" in text


def test_ranking_has_no_unpartitioned_window(spark):
    c = cohort(spark, sf_dir())
    for df in [exact_quantiles(c, "annual_inc", [0.5]), roc_auc(c, "default_flag", "int_rate")]:
        text = df._jdf.queryExecution().optimizedPlan().toString()
        windows = [line for line in text.splitlines() if "Window [" in line]
        assert windows
        for line in windows:
            assert re.search(r"\], \[_gk#", line), line


def test_snapshot_sorts_once_and_checks_share_a_scan(spark):
    from loanlens.operators.checks import validation_suite
    from loanlens.operators.dedup import latest_snapshot
    from loanlens.plans.inputs import feature_lists, raw_loans

    plan = plan_text(latest_snapshot(raw_loans(spark, sf_dir()))[0])
    assert len(re.findall(r"\bSort \[", plan)) == 1 and plan.count("Exchange hashpartitioning") == 1
    plan = plan_text(validation_suite(cohort(spark, sf_dir()), feature_lists(spark, sf_dir())))
    # Statuses, rows and repeated ids; each reads other columns of the cohort.
    assert len(re.findall(r"Scan parquet.*loan_status.*\n", plan)) <= 3


def test_repeated_ids_are_found_without_shuffling_whole_rows(spark):
    loans = spark.createDataFrame([("a", "x", None, 0.0), ("a", None, "x", 0.0), ("a", "x", None, -0.0), ("b", "x", "x", 1.0),
                                   (None, "x", "x", 1.0), (None, "x", "x", 1.0)], "id string, loan_status string, title string, dti double")
    found = duplicate_ids(loans)
    assert [tuple(r) for r in found.collect()] == [("a", 3, 2, ["x"]), (None, 2, 1, ["x"])]
    plan = plan_text(duplicate_ids(loans))
    assert "Join" not in plan and not re.search(r"HashAggregate\(keys=\[[^\]]*title", plan)
