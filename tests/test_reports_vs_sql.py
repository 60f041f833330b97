"""Each report against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from loanlens.plans import applications, catalog_checks, cohort_reports, features, loading, profiles, screening
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import sf_dir

CASES = [
    (cohort_reports.cohort_vintage_default_rates, cohort_reports.VINTAGE_DEFAULT_RATES_SQL, True),
    (cohort_reports.vintage_default_curve, cohort_reports.VINTAGE_DEFAULT_CURVE_SQL, True),
    (cohort_reports.cohort_default_rates_by_grade, cohort_reports.DEFAULT_RATES_BY_GRADE_SQL, True),
    (cohort_reports.default_rates_by_state, cohort_reports.DEFAULT_RATES_BY_STATE_SQL, True),
    (cohort_reports.default_rates_by_purpose, cohort_reports.DEFAULT_RATES_BY_PURPOSE_SQL, True),
    (cohort_reports.default_rates_by_emp_length, cohort_reports.DEFAULT_RATES_BY_EMP_LENGTH_SQL, True),
    (cohort_reports.default_rates_by_fico_band, cohort_reports.DEFAULT_RATES_BY_FICO_BAND_SQL, True),
    (cohort_reports.pricing_by_sub_grade, cohort_reports.PRICING_BY_SUB_GRADE_SQL, True),
    (cohort_reports.top_employer_titles, cohort_reports.TOP_EMPLOYER_TITLES_SQL, True),
    (cohort_reports.sub_grade_mix_by_vintage, cohort_reports.SUB_GRADE_MIX_BY_VINTAGE_SQL, True),
    (cohort_reports.realised_return_by_sub_grade, cohort_reports.REALISED_RETURN_BY_SUB_GRADE_SQL, True),
    (cohort_reports.loss_given_default_by_grade, cohort_reports.LOSS_GIVEN_DEFAULT_BY_GRADE_SQL, True),
    (cohort_reports.status_mix_by_vintage, cohort_reports.STATUS_MIX_BY_VINTAGE_SQL, False),
    (cohort_reports.raw_status_counts, cohort_reports.RAW_STATUS_COUNTS_SQL, True),
    (cohort_reports.cohort_shape, cohort_reports.COHORT_SHAPE_SQL, True),
    (profiles.loan_id_uniqueness, profiles.LOAN_ID_UNIQUENESS_SQL, True),
    (profiles.cohort_missingness_top40, profiles.COHORT_MISSINGNESS_TOP40_SQL, True),
    (profiles.revol_util_above_120, profiles.REVOL_UTIL_ABOVE_120_SQL, True),
    (profiles.top_incomes, profiles.TOP_INCOMES_SQL, True),
    (profiles.top_states, profiles.TOP_STATES_SQL, True),
    (profiles.annual_inc_describe, profiles.ANNUAL_INC_DESCRIBE_SQL, True),
    (profiles.revol_util_describe, profiles.REVOL_UTIL_DESCRIBE_SQL, True),
    (profiles.cohort_histograms, profiles.COHORT_HISTOGRAMS_SQL, True),
    (profiles.revol_util_histogram_to_120, profiles.REVOL_UTIL_HISTOGRAM_TO_120_SQL, True),
    (applications.rejected_monthly_volume, applications.REJECTED_MONTHLY_VOLUME_SQL, True),
    (applications.rejected_risk_score_by_year, applications.REJECTED_RISK_SCORE_BY_YEAR_SQL, True),
    (applications.rejected_dti_profile, applications.REJECTED_DTI_PROFILE_SQL, True),
    (applications.top_rejected_loan_titles, applications.TOP_REJECTED_LOAN_TITLES_SQL, True),
    (applications.acceptance_ratio_by_month, applications.ACCEPTANCE_RATIO_BY_MONTH_SQL, True),
    (applications.acceptance_ratio_by_state, applications.ACCEPTANCE_RATIO_BY_STATE_SQL, True),
    (catalog_checks.catalog_role_counts, catalog_checks.CATALOG_ROLE_COUNTS_SQL, True),
    (catalog_checks.feature_list_consistency, catalog_checks.FEATURE_LIST_CONSISTENCY_SQL, True),
    (catalog_checks.check_no_leakage, catalog_checks.CHECK_NO_LEAKAGE_SQL, True),
    (catalog_checks.check_terminal_statuses, catalog_checks.CHECK_TERMINAL_STATUSES_SQL, True),
    (catalog_checks.check_issue_window, catalog_checks.CHECK_ISSUE_WINDOW_SQL, True),
    (loading.non_data_row_report, loading.NON_DATA_ROW_REPORT_SQL, True),
    (loading.duplicate_loan_ids, loading.DUPLICATE_LOAN_IDS_SQL, True),
    (features.stratified_split_report, features.STRATIFIED_SPLIT_SQL, False),
    (features.income_caps, features.INCOME_CAPS_SQL, True),
    (features.capped_features, features.CAPPED_FEATURES_SQL, False),
    (features.engineered_features, features.ENGINEERED_FEATURES_SQL, False),
    (features.state_groups, features.STATE_GROUPS_SQL, False),
    (screening.int_rate_roc_auc, screening.INT_RATE_ROC_AUC_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, duck, job, sql, ordered):
    got = rows_of_spark(job(spark, sf_dir()))
    want = rows_of_duck(duck, sql)
    assert_same_rows(got, want, ordered=ordered, rel=1e-9)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, duck_odd, job, sql, ordered):
    got = rows_of_spark(job(spark, sf_dir("odd")))
    want = rows_of_duck(duck_odd, sql)
    assert_same_rows(got, want, ordered=ordered, rel=1e-9)
