"""Jobs over the serviced loans: control totals, default timing, and risk of open and declined loans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.dates import parse_iso_date, try_parse_month
from loanlens.functions.features import employment_years
from loanlens.modeling import gbt
from loanlens.modeling.registry import ModelStore
from loanlens.modeling.survival import default_within, months_between
from loanlens.operators import servicing
from loanlens.operators.applications import parse_dti_pct
from loanlens.operators.dedup import latest_snapshot
from loanlens.plans.inputs import accepted, cohort, raw_loans, rejected
from loanlens.plans.models import (
    at_once, fit_with_features, model_inputs, with_fitted_features, with_inputs_only,
)
from loanlens.sources.tables import TableStore

# Stated and loaded funded totals per policy code.
CONTROL_TOTAL_RECONCILIATION_SQL = r"""
WITH lines AS (
  SELECT regexp_extract(id, '^\s*total amount funded in policy code ([0-9]+): ([0-9]+)\s*$', 1, 'i') AS code,
         regexp_extract(id, '^\s*total amount funded in policy code ([0-9]+): ([0-9]+)\s*$', 2, 'i') AS total
  FROM accepted_loans WHERE loan_amnt IS NULL),
both_kinds AS (
  SELECT CAST(code AS DOUBLE) AS policy_code, 1 AS line, CAST(total AS DOUBLE) AS stated, 0 AS loan, 0.0 AS funded
  FROM lines WHERE code <> ''
  UNION ALL
  SELECT policy_code, 0, 0.0, 1, coalesce(funded_amnt, 0) FROM accepted_loans WHERE loan_amnt IS NOT NULL)
SELECT policy_code, CAST(sum(line) AS BIGINT) AS n_lines, sum(stated) AS stated_total,
       CAST(sum(loan) AS BIGINT) AS n_loans, sum(funded) AS loaded_total, sum(funded) - sum(stated) AS difference,
       abs(sum(funded) - sum(stated)) <= sum(line) AS reconciled
FROM both_kinds GROUP BY 1 ORDER BY 1 NULLS LAST
"""

SHARED_NUMERIC = ["amount", "dti", "credit_score", "emp_length_yrs"]
SHARED_TEXT = ["addr_state"]
BACKTEST_DATE = "2015-10-01"
TERM_MONTHS = 36
BACKTEST_FOLDS = 4


def control_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Funded totals stated in the export's summary lines against the loans loaded, per policy code."""
    return servicing.control_totals(accepted(spark, root))


def default_incidence_by_months_on_book(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative default share by months since issue, per issue year, over one current row per loan."""
    loans = raw_loans(spark, root).select("id", "term", "issue_d", "last_pymnt_d", "loan_status")
    return servicing.default_incidence(latest_snapshot(loans)[0])


def open_loan_default_risk(spark: SparkSession, root: str, n_trees: int = gbt.N_TREES) -> DataFrame:
    """Probability of default of every open loan, from model A fitted on all matured loans.

    The model is saved with its income caps and state levels, and the open loans are scored with what
    was saved, so a loan's result doesn't depend on the other loans scored with it.
    """
    numeric, text = model_inputs(spark, root)
    models = ModelStore(TableStore.default(spark))
    model, path = models.load_from(models.save(fit_with_features(cohort(spark, root), numeric, text, n_trees),
                                               "model_a-all-matured"))
    loans = servicing.open_loans(latest_snapshot(raw_loans(spark, root))[0]).withColumn(
        "issue_date", try_parse_month("issue_d").cast("timestamp_ntz"))
    scored = gbt.score(model, with_fitted_features(loans.withColumn("owed", F.col("out_prncp")), model))
    return scored.select("id", "loan_status", F.col("owed").alias("out_prncp"), "pd")


def _shared_fields(df: DataFrame, amount: str, dti, score: str, *keep: str) -> DataFrame:
    return df.select(*keep, F.col(amount).cast("double").alias("amount"), dti.alias("dti"),
                     F.col(score).cast("double").alias("credit_score"),
                     employment_years("emp_length").alias("emp_length_yrs"), "addr_state")


def rejected_applicant_risk(spark: SparkSession, root: str, n_trees: int = gbt.N_TREES,
                            store: TableStore | None = None) -> DataFrame:
    """Default risk of declined applicants per year, from the fields that both exports record.

    The model learns from the matured loans. Every application is stored with its ``pd`` as table
    ``rejected_scored``. Applications without a readable date form a year of their own, null.
    """
    store = store or TableStore.default(spark)
    train = _shared_fields(cohort(spark, root), "loan_amnt", F.col("dti").cast("double"), "fico_range_low",
                           "default_flag").checkpoint()
    model = gbt.fit_classifier(train, SHARED_NUMERIC, SHARED_TEXT, n_trees=n_trees)
    applications = rejected(spark, root)
    fields = _shared_fields(applications, "amount_requested", parse_dti_pct(F.col("dti_pct")), "risk_score",
                            F.struct(*applications.columns).alias("application"))
    store.save(gbt.score(model, fields).select("application.*", "pd"), "rejected_scored")
    return (store.load("rejected_scored")
            .groupBy(F.year(parse_iso_date("application_date")).alias("application_year"))
            .agg(F.count(F.lit(1)).alias("n_applications"),
                 F.count_if(F.col("risk_score").isNull()).alias("n_without_score"), F.avg("pd").alias("mean_pd"))
            .orderBy(F.asc_nulls_last("application_year")))


def twelve_month_default_backtest(spark: SparkSession, root: str, date: str = BACKTEST_DATE,
                                  n_trees: int = gbt.N_TREES) -> DataFrame:
    """Loans running at ``date``: the predicted risk of default within a year, and whether it happened.

    Only what was known at ``date`` is learned from: how loans had ended by then, and that the others still ran.
    Boosted trees on model A's inputs and the age of a loan order loans by risk as if all were as old as their term,
    and a life table turns that into a probability for the year ahead. Each loan's risk comes from a model of other
    loans, as a model would remember how its own have ended.
    """
    numeric, text = model_inputs(spark, root)
    day = F.lit(date).cast("date")
    issued = try_parse_month("issue_d")
    loans = servicing.filter_term(latest_snapshot(raw_loans(spark, root))[0], servicing.TERM).where(issued < day)
    followed = months_between(issued, try_parse_month("last_pymnt_d"))
    outcome = (F.when(F.col("loan_status").endswith("Charged Off"), "default")
               .when(F.col("loan_status").endswith("Fully Paid"), "repaid"))
    loans = loans.withColumns({"issue_date": issued.cast("timestamp_ntz"), "months_on_book": months_between(issued, day),
                               "lasted": F.greatest(F.coalesce(followed, F.lit(0)), F.lit(0)), "outcome": outcome})
    over = F.col("outcome").isNotNull() & (F.col("lasted") < F.col("months_on_book"))
    loans = loans.withColumn("ended", F.when(over, F.col("outcome")))
    loans = loans.withColumn("default_flag", F.coalesce(F.col("ended") == "default", F.lit(False)).cast("int"))
    loans = with_inputs_only(loans, numeric, text, "months_on_book", "lasted", "outcome", "ended").checkpoint()
    fold = F.pmod(F.xxhash64("id", F.lit(gbt.SEED)), F.lit(BACKTEST_FOLDS))
    observed = F.when(F.col("ended").isNotNull(), F.col("lasted")).otherwise(F.col("age") - 1)

    def risk_of(k: int) -> DataFrame:
        model = fit_with_features(loans.where(fold != k), [*numeric, "months_on_book"], text, n_trees)
        of_term = loans.where(fold == k).withColumns({"age": F.col("months_on_book"), "months_on_book": F.lit(TERM_MONTHS)})
        return gbt.score(model, with_fitted_features(of_term, model), "risk").select(
            "id", "age", "lasted", "outcome", "ended", "risk", observed.alias("followed")).checkpoint()

    scored = reduce(DataFrame.unionByName, at_once(risk_of, range(BACKTEST_FOLDS)))
    soon = (F.col("outcome") == "default") & (F.col("lasted") < F.col("age") + 12)
    return default_within(scored).where("ended IS NULL").select(
        "id", F.col("age").alias("months_on_book"), F.coalesce(soon, F.lit(False)).cast("int").alias("defaulted_12m"),
        F.col("pd").alias("pd_12m"))
