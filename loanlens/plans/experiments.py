"""Studies that compare default models: by how they are validated, by settings and by what they may know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.modeling import gbt
from loanlens.modeling.registry import ModelStore
from loanlens.operators import catalog as C
from loanlens.operators.ranking import roc_auc
from loanlens.plans.inputs import cohort, feature_lists, with_bureau_attributes
from loanlens.plans.models import (
    OOT_CUTOFF, at_once, fit_with_features, model_inputs, with_fitted_features, with_inputs_only,
)
from loanlens.session import new_run_id
from loanlens.sources.tables import TableStore

FOLDS = 5
VALIDATION_START = "2014-01-01"
TRIALS = ((100, 3), (100, 5), (200, 3), (200, 5))       # number and depth of trees
EXPERIMENT_LOG = "model_a_experiments"


def _issued_before(date: str) -> Column:
    return F.col("issue_date") < F.lit(date).cast("timestamp_ntz")


def random_vs_time_validation(spark: SparkSession, root: str, cutoff: str = OOT_CUTOFF, folds: int = FOLDS,
                              n_trees: int = gbt.N_TREES) -> DataFrame:
    """AUC and log loss of model A in random cross-validation and on later loans.

    Loans issued before ``cutoff`` fall into random folds by a hash of their id, so copies of a loan are never on
    both sides, and each fold is scored by a model of the others. A model of all of them scores the later loans.
    """
    numeric, text = model_inputs(spark, root)
    fold = F.when(_issued_before(cutoff), F.pmod(F.xxhash64("id", F.lit(gbt.SEED)), F.lit(folds))).otherwise(folds)
    loans = with_inputs_only(cohort(spark, root), numeric, text).withColumn("fold", fold.cast("int")).checkpoint()

    def scored(k: int) -> DataFrame:
        model = fit_with_features(loans.where((F.col("fold") < folds) & (F.col("fold") != k)), numeric, text, n_trees)
        scheme = F.lit("later_loans" if k == folds else "random_folds").alias("scheme")
        return gbt.score(model, with_fitted_features(loans.where(F.col("fold") == k), model)).select(scheme, "default_flag", "pd")

    parts = at_once(lambda k: scored(k).checkpoint(), range(folds + 1))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    given = F.when(F.col("default_flag") == 1, F.col("pd")).otherwise(1 - F.col("pd"))
    sums = every.groupBy("scheme").agg(F.count(F.lit(1)).alias("n_loans"), F.sum("default_flag").cast("long").alias("n_defaults"),
                                       F.avg(-F.log(given)).alias("log_loss"))
    return (sums.join(roc_auc(every, "default_flag", "pd", "scheme"), "scheme", "left")
            .select("scheme", "n_loans", "n_defaults", "auc", "log_loss").orderBy("scheme"))


def model_a_experiment_log(spark: SparkSession, root: str, store: TableStore | None = None, trials=TRIALS,
                           start: str = VALIDATION_START, end: str = OOT_CUTOFF) -> DataFrame:
    """Choose model A's number and depth of trees in time order, and test only the chosen model on later loans.

    Every trial learns from loans issued before ``start`` and is validated on those up to ``end``. The one with the
    best AUC is fitted again on all loans before ``end``, saved as ``model_a-tuned`` and tested on the rest. The
    trials are added to table ``model_a_experiments``, which keeps those of earlier runs.
    """
    store = store or TableStore.default(spark)
    numeric, text = model_inputs(spark, root)
    loans = with_inputs_only(cohort(spark, root), numeric, text).checkpoint()
    early, before = loans.where(_issued_before(start)), loans.where(_issued_before(end))
    valid, test = before.where(~_issued_before(start)), loans.where(~_issued_before(end))

    def auc(model: gbt.FittedModel, rows: DataFrame) -> float | None:
        return roc_auc(gbt.score(model, with_fitted_features(rows, model)), "default_flag", "pd").first()["auc"]

    aucs = at_once(lambda trial: auc(fit_with_features(early, numeric, text, *trial), valid), trials)
    best = max(range(len(trials)), key=lambda k: (aucs[k] is not None, aucs[k] or 0.0, -k))
    model = fit_with_features(before, numeric, text, *trials[best])
    ModelStore(store).save(model, "model_a-tuned")
    n_train, n_valid, test_auc = early.count(), valid.count(), auc(model, test)
    rows = [(k + 1, *trial, n_train, n_valid, aucs[k], k == best, test_auc if k == best else None) for k, trial in enumerate(trials)]
    report = spark.createDataFrame(rows, "trial int, n_trees int, max_depth int, n_train long, n_valid long, valid_auc double, "
                                         "chosen boolean, test_auc double")
    log = report.select(F.lit(new_run_id()).alias("run"), F.lit(root).alias("source"), "*")
    if store.current_version(EXPERIMENT_LOG) is not None:
        log = store.load(EXPERIMENT_LOG).unionByName(log)
    store.save(log.coalesce(1), EXPERIMENT_LOG)
    return report.orderBy("trial")


def pd_model_comparison(spark: SparkSession, root: str, cutoff: str = OOT_CUTOFF, n_trees: int = gbt.N_TREES) -> DataFrame:
    """How well default is predicted for the same later loans, by what a model knows.

    ``accepted_only`` knows the borrower fields of the loan export, ``model_a`` the credit bureau's attributes too,
    and ``model_b`` the lender's pricing as well. ``lender_rate`` ranks loans by their interest rate, without a model.
    """
    plain = cohort(spark, root)
    loans = with_bureau_attributes(spark, root, plain)
    lists = feature_lists(spark, root)
    names = C.list_names(lists, C.MODEL_A, correct=True)
    pricing = C.list_names(lists, C.MODEL_B_EXTRA, correct=True)
    used = {"accepted_only": [c for c in names if c in plain.columns], "model_a": [c for c in names if c in loans.columns],
            "model_b": [c for c in names + pricing if c in loans.columns]}
    inputs = {"accepted_only": model_inputs(spark, root), "model_a": model_inputs(spark, root, loans=loans),
              "model_b": model_inputs(spark, root, True, loans)}
    loans = with_inputs_only(loans, *inputs["model_b"]).checkpoint()
    train, test = loans.where(_issued_before(cutoff)), loans.where(~_issued_before(cutoff))

    def scored(name: str) -> DataFrame:
        model = fit_with_features(train, *inputs[name], n_trees)
        return gbt.score(model, with_fitted_features(test, model)).select(F.lit(name).alias("feature_set"), "default_flag", "pd").checkpoint()

    every = test.select(F.lit("lender_rate").alias("feature_set"), "default_flag", F.col("int_rate").alias("pd"))
    for part in at_once(scored, used):
        every = every.unionByName(part)
    error = F.when(F.col("feature_set") != "lender_rate", F.pow(F.col("pd") - F.col("default_flag"), F.lit(2)))
    sums = every.groupBy("feature_set").agg(F.count(F.lit(1)).alias("n_test"), F.sum("default_flag").cast("long").alias("n_defaults"),
                                            F.avg(error).alias("brier"))
    sizes = spark.createDataFrame([*((k, len(v)) for k, v in used.items()), ("lender_rate", 1)], "feature_set string, n_features int")
    return (sizes.join(sums, "feature_set").join(roc_auc(every, "default_flag", "pd", "feature_set"), "feature_set", "left")
            .select("feature_set", "n_features", "n_test", "n_defaults", "auc", "brier").orderBy("feature_set"))
