"""Catalog reports, feature tables and cohort validation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import catalog as C
from loanlens.operators import checks as K
from loanlens.plans.inputs import catalog, cohort, feature_lists
from loanlens.sources.tables import TableStore

log = logging.getLogger(__name__)

# Expected terminal statuses against those present in the cohort.
CHECK_TERMINAL_STATUSES_SQL = f"""
WITH
e AS (SELECT * FROM (VALUES ('Fully Paid'), ('Charged Off')) t(loan_status)),
p AS (SELECT DISTINCT loan_status FROM cohort),
u AS (SELECT coalesce(e.loan_status, p.loan_status) AS loan_status, e.loan_status IS NOT NULL AS expected,
             p.loan_status IS NOT NULL OR (e.loan_status IS NULL) AS present
      FROM e FULL OUTER JOIN p ON e.loan_status IS NOT DISTINCT FROM p.loan_status)
SELECT loan_status, expected, present, (SELECT bool_and(expected = present) FROM u) AS passed
FROM u ORDER BY 1 NULLS LAST
"""

# Earliest and latest cohort issue date, and whether both lie in the window.
CHECK_ISSUE_WINDOW_SQL = f"""
SELECT min(issue_date) AS min_issue_date, max(issue_date) AS max_issue_date,
       coalesce(min(issue_date) >= TIMESTAMP '2012-01-01'
                AND max(issue_date) < TIMESTAMP '2015-10-01', false) AS passed
FROM cohort
"""

# Catalogued columns per classification and keep decision.
CATALOG_ROLE_COUNTS_SQL = """
SELECT classification, keep, count(*) AS n_columns FROM column_catalog GROUP BY 1, 2 ORDER BY 1, 2
"""

# Stored lists against the lists the catalog defines (symmetric difference).
FEATURE_LIST_CONSISTENCY_SQL = """
WITH stored AS (SELECT DISTINCT list_name, column_name FROM feature_lists),
expected AS (
  SELECT 'leaky' AS list_name, column_name FROM column_catalog
  WHERE classification IN ('Post-origination', 'Target')
  UNION SELECT 'model_a', column_name FROM column_catalog WHERE keep = 'Yes'
  UNION SELECT 'model_b_extra', column_name FROM column_catalog WHERE keep = 'Model B only')
SELECT coalesce(s.list_name, e.list_name) AS list_name, coalesce(s.column_name, e.column_name) AS column_name,
       s.column_name IS NOT NULL AS in_list, e.column_name IS NOT NULL AS in_catalog_role
FROM stored s FULL OUTER JOIN expected e ON s.list_name = e.list_name AND s.column_name = e.column_name
WHERE s.column_name IS NULL OR e.column_name IS NULL
ORDER BY 1, 2
"""

# Model feature names: leaky or not, catalogued or not.
CHECK_NO_LEAKAGE_SQL = """
WITH f AS (SELECT DISTINCT column_name FROM feature_lists WHERE list_name IN ('model_a', 'model_b_extra')),
l AS (SELECT DISTINCT column_name FROM feature_lists WHERE list_name = 'leaky'),
r AS (SELECT f.column_name, f.column_name IN (SELECT column_name FROM l) AS is_leaky,
             f.column_name IN (SELECT column_name FROM column_catalog) AS in_catalog FROM f)
SELECT column_name, is_leaky, in_catalog,
       (SELECT bool_and(NOT is_leaky AND in_catalog) FROM r) AS passed
FROM r ORDER BY 1
"""


def catalog_role_counts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued columns per classification and keep decision."""
    return C.role_counts(catalog(spark, root))


def feature_list_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Stored column lists that disagree with the catalog's roles (no rows: consistent)."""
    return C.list_consistency(feature_lists(spark, root), catalog(spark, root))


def column_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each cohort column's type and null share beside its catalog entry."""
    return C.column_audit(cohort(spark, root), catalog(spark, root))


def check_no_leakage(spark: SparkSession, root: str) -> DataFrame:
    """No model feature may be on the leaky list; unknown names are flagged."""
    return K.check_no_leakage(feature_lists(spark, root), catalog(spark, root))


def check_terminal_statuses(spark: SparkSession, root: str) -> DataFrame:
    """The cohort's statuses are exactly Fully Paid and Charged Off."""
    return K.check_terminal_statuses(cohort(spark, root))


def check_issue_window(spark: SparkSession, root: str) -> DataFrame:
    """Every cohort issue date lies within the matured window."""
    return K.check_issue_window(cohort(spark, root))


def cohort_validation_suite(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """All cohort checks in one job, stored as table ``cohort_checks``; then raises if one failed.

    Exports repeat loans, so repeated ids are only reported.
    """
    store = store or TableStore.default(spark)
    store.save(K.validation_suite(cohort(spark, root), feature_lists(spark, root)), "cohort_checks")
    return K.require_all_passed(store.load("cohort_checks"), reported_only=("unique_id",))


def cohort_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """All cohort checks as a report, without failing the job."""
    return K.validation_suite(cohort(spark, root), feature_lists(spark, root))


def _model_a_names(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    lists = feature_lists(spark, root)
    return C.list_names(lists, C.MODEL_A, correct=True), C.list_names(lists, C.LEAKY)


def model_a_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Cohort projected to id, label and the borrower-only model A columns."""
    names, leaky = _model_a_names(spark, root)
    table, missing = C.select_features(cohort(spark, root), names, leaky=leaky)
    if missing:
        log.warning("model A columns absent from the cohort: %s", missing)
    return table


def model_b_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Model A columns plus the lender's pricing columns."""
    names, leaky = _model_a_names(spark, root)
    extra = C.list_names(feature_lists(spark, root), C.MODEL_B_EXTRA, correct=True)
    table, missing = C.select_features(cohort(spark, root), names + [n for n in extra if n not in names],
                                       leaky=leaky)
    if missing:
        log.warning("model B columns absent from the cohort: %s", missing)
    return table


def model_feature_gaps(spark: SparkSession, root: str) -> DataFrame:
    """List entries of model A and model B that the cohort does not carry."""
    lists = feature_lists(spark, root)
    cols = set(cohort(spark, root).columns)
    rows = [(lst, name) for lst in (C.MODEL_A, C.MODEL_B_EXTRA)
            for name in C.list_names(lists, lst, correct=True) if name not in cols]
    return spark.createDataFrame(rows, "list_name string, column_name string")


def leaky_numeric_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The label and the numeric leaky columns, for the leakage exhibit."""
    leaky = C.list_names(feature_lists(spark, root), C.LEAKY)
    return C.select_leaky_numeric(cohort(spark, root), leaky, "default_flag")
