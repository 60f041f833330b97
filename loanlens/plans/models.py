"""Default models: the leakage exhibit, the honest models and their validation.

All models are MLlib boosted trees (200 trees, learning rate 0.1, seed 42)
fitted on Spark. The leakage exhibit trains on columns known only after the
loan was issued and should score an almost perfect AUC; the honest model A
uses borrower attributes only, and model B adds the lender's own pricing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.dates import quarter_start
from loanlens.modeling import gbt
from loanlens.modeling.registry import ModelStore
from loanlens.operators import aggregates as agg
from loanlens.operators import catalog as C
from loanlens.operators import features as FT
from loanlens.operators.ranking import roc_auc
from loanlens.operators.split import TEST, TRAIN, stratified_split
from loanlens.plans.features import TRAIN_FEATURE_INPUTS, build_train_features, split_cohort
from loanlens.plans.inputs import cohort, feature_lists
from loanlens.sources.tables import TableStore, read_source

# Raw model A columns replaced by derived features.
REPLACED_BY_DERIVED = {"emp_length", "addr_state", "earliest_cr_line"}
PRICING_NUMERIC = ["int_rate"]
PRICING_CATEGORICAL = ["grade", "sub_grade"]
OOT_CUTOFF = "2014-07-01"
BACKTEST_FIRST_QUARTER = 5


def _data_version(spark: SparkSession, root: str) -> str:
    """Changes with the names, sizes and times of the files that models are fitted on."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    versions = (read_source(spark, root, name).select(file.alias("file")).distinct().agg(F.bit_xor("file")).first()[0]
                for name in ("accepted_loans", "feature_lists"))
    return "|".join(map(str, versions))


def _tag(spark: SparkSession, root: str, n_trees: int = gbt.N_TREES) -> str:
    """Names a saved model by the data it was fitted on and its training settings."""
    spec = (f"{root}|{_data_version(spark, root)}|{n_trees}|{gbt.LEARNING_RATE}|{gbt.MAX_DEPTH}|{gbt.MIN_ROWS_PER_LEAF}|"
            f"{gbt.MAX_BINS}|{gbt.SEED}")
    return hashlib.md5(spec.encode()).hexdigest()[:12]


def _models(spark: SparkSession) -> ModelStore:
    return ModelStore(TableStore.default(spark))


def leaky_inputs(spark: SparkSession, root: str) -> list[str]:
    leaky = C.list_names(feature_lists(spark, root), C.LEAKY)
    return C.select_leaky_numeric(cohort(spark, root), leaky).columns[1:]


def model_inputs(spark: SparkSession, root: str, with_pricing: bool = False,
                 loans: DataFrame | None = None) -> tuple[list[str], list[str]]:
    """Numeric and text inputs of model A (or B) over the engineered feature table of ``loans`` (the cohort)."""
    lists = feature_lists(spark, root)
    names = C.list_names(lists, C.MODEL_A, correct=True)
    leaky = set(C.list_names(lists, C.LEAKY))
    types = {f.name: f.dataType for f in (loans or cohort(spark, root)).schema.fields}
    numeric = [n for n in names if n in types and isinstance(types[n], T.NumericType)]
    text = [n for n in names if n in types and isinstance(types[n], T.StringType)
            and n not in REPLACED_BY_DERIVED]
    numeric += [c for c in FT.DERIVED_COLUMNS if c not in numeric]
    text += ["state_group"]
    if with_pricing:
        numeric += [c for c in PRICING_NUMERIC if c in types]
        text += [c for c in PRICING_CATEGORICAL if c in types]
    bad = [n for n in numeric + text if n in leaky]
    if bad:
        raise ValueError(f"leaky columns among model inputs: {bad}")
    return numeric, text


def _leakage_data(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    cols = leaky_inputs(spark, root)
    data = split_cohort(spark, root).select("id", "split", "default_flag", *cols).checkpoint()
    return data, cols


def _fit_leakage(spark: SparkSession, root: str, n_trees: int = gbt.N_TREES):
    data, cols = _leakage_data(spark, root)
    model = gbt.fit_classifier(data.where(F.col("split") == TRAIN), cols, n_trees=n_trees)
    path = _models(spark).save(model, f"leakage_exhibit-{_tag(spark, root, n_trees)}")
    return data, cols, model, path


def leakage_exhibit_auc(spark: SparkSession, root: str, n_trees: int = gbt.N_TREES) -> DataFrame:
    """Held-out AUC of a model trained only on post-origination columns (expect ~1)."""
    data, cols, model, _ = _fit_leakage(spark, root, n_trees)
    test = gbt.score(model, data.where(F.col("split") == TEST))
    auc = roc_auc(test, "default_flag", "pd").select("auc")
    counts = data.agg(F.count_if(F.col("split") == TRAIN).alias("n_train"),
                      F.count_if(F.col("split") == TEST).alias("n_test"))
    return counts.withColumn("n_features", F.lit(len(cols)).cast("int")).withColumn(
        "auc", F.lit(auc.first()["auc"]).cast("double"))


def leakage_feature_importance(spark: SparkSession, root: str, top: int = 8,
                               n_trees: int = gbt.N_TREES) -> DataFrame:
    """The leaky columns the exhibit model splits on most often."""
    loaded = _models(spark).load(f"leakage_exhibit-{_tag(spark, root, n_trees)}")
    if loaded is None:
        _, _, model, path = _fit_leakage(spark, root, n_trees)
    else:
        model, path = loaded
    counts = gbt.split_counts(spark, model, f"{path}/pipeline")
    return counts.orderBy(F.desc("importance"), "feature").limit(top)


def _feature_table(spark: SparkSession, root: str, with_pricing: bool, extra=()):
    """The split cohort's model inputs (fitted on its training rows) plus ``extra`` columns, materialized."""
    numeric, text = model_inputs(spark, root, with_pricing)
    keep = [c for c in extra if c not in numeric + text]
    # The split counts loans several times, so it goes over the few columns needed, not the whole export.
    loans = with_inputs_only(cohort(spark, root), numeric, text, *keep).checkpoint()
    table, caps, levels = build_train_features(stratified_split(loans))
    table = table.select("id", "split", "default_flag", *numeric, *text, *keep).checkpoint()
    return table, numeric, text, caps, levels


def _holdout(spark: SparkSession, root: str, with_pricing: bool, name: str, extra=(), reuse: bool = False,
             n_trees: int = gbt.N_TREES, prepared=None):
    """Score the held-out rows with the model fitted on the training rows.

    With ``reuse`` the current saved model for this input is used when there
    is one (reports built on a trained model); otherwise a model is fitted
    and saved as the new current one. ``prepared`` passes in a result of
    ``_feature_table`` for the same settings.
    """
    table, numeric, text, caps, levels = prepared or _feature_table(spark, root, with_pricing, extra)
    loaded = _models(spark).load(f"{name}-{_tag(spark, root, n_trees)}") if reuse else None
    if loaded is not None:
        model, path = loaded
    else:
        model = gbt.fit_classifier(table.where(F.col("split") == TRAIN), numeric, text, n_trees=n_trees)
        model.caps, model.state_levels = caps, levels
        path = _models(spark).save(model, f"{name}-{_tag(spark, root, n_trees)}")
    return gbt.score(model, table.where(F.col("split") == TEST)), model, path


def default_model_a_holdout(spark: SparkSession, root: str, n_trees: int = gbt.N_TREES) -> DataFrame:
    """Model A probability of default for each held-out loan."""
    return _holdout(spark, root, False, "model_a", n_trees=n_trees)[0].select("id", "default_flag", "pd")


def default_model_b_holdout(spark: SparkSession, root: str, n_trees: int = gbt.N_TREES) -> DataFrame:
    """Model B (with the lender's pricing) probability of default for each held-out loan."""
    return _holdout(spark, root, True, "model_b", n_trees=n_trees)[0].select("id", "default_flag", "pd")


def calibration_by_decile(spark: SparkSession, root: str, n_groups: int = 10,
                          n_trees: int = gbt.N_TREES) -> DataFrame:
    """Mean predicted PD against the observed default rate in ten risk deciles."""
    from loanlens.modeling.evaluation import calibration_table

    scored = _holdout(spark, root, False, "model_a", reuse=True, n_trees=n_trees)[0].select(
        "id", "default_flag", "pd")
    scored = scored.checkpoint()
    return calibration_table(scored, "pd", "default_flag", "id", n_groups)


def platt_calibration_summary(spark: SparkSession, root: str, n_trees: int = gbt.N_TREES) -> DataFrame:
    """Model A's held-out PD before and after cross-fitted Platt calibration.

    One row per score (``pd`` and ``pd_calibrated``): loans scored, mean PD,
    observed default rate, Brier score and log loss. Calibration rescales
    the log-odds, so the ranking, and with it the AUC, is unchanged.
    """
    from loanlens.modeling.evaluation import platt_cross_fit, score_quality

    scored = _holdout(spark, root, False, "model_a", reuse=True, n_trees=n_trees)[0].select(
        "id", "default_flag", "pd")
    calibrated = platt_cross_fit(scored, "pd", "default_flag", "id").checkpoint()
    return score_quality(calibrated, ["pd", "pd_calibrated"], "default_flag")


def profit_vs_lender_grades(spark: SparkSession, root: str, n_trees: int = gbt.N_TREES) -> DataFrame:
    """Profit of accepting the lowest-PD held-out loans versus the best-graded ones.

    Profit is the realised total payment minus the funded amount, summed over
    the accepted loans, for acceptance shares of 10% to 100%.
    """
    from loanlens.modeling.portfolio import compare_strategies

    scored, _, _ = _holdout(spark, root, False, "model_a",
                            extra=("sub_grade", "int_rate", "total_pymnt", "funded_amnt"), reuse=True,
                            n_trees=n_trees)
    scored = scored.withColumn("profit", F.col("total_pymnt") - F.col("funded_amnt")).checkpoint()
    return compare_strategies(scored)


LOSS_INPUTS = ("grade", "funded_amnt", "total_rec_prncp", "recoveries", "collection_recovery_fee")


def expected_loss_by_grade(spark: SparkSession, root: str, n_trees: int = gbt.N_TREES) -> DataFrame:
    """Model A's expected credit loss per grade on the held-out loans, next to the realised loss.

    Expected loss is PD x exposure x LGD: the held-out PD of each loan times
    its funded amount, scaled by the share still owed at default and the loss
    given default, both fitted per grade on the training rows' defaults, so
    no held-out outcome enters the estimate.
    """
    prepared = _feature_table(spark, root, False, LOSS_INPUTS)
    scored, _, _ = _holdout(spark, root, False, "model_a", reuse=True, n_trees=n_trees, prepared=prepared)
    return agg.expected_loss_by(scored, prepared[0].where(F.col("split") == TRAIN), "grade")


def feature_attributions(spark: SparkSession, root: str, n_trees: int = gbt.N_TREES) -> DataFrame:
    """Per held-out loan, additive log-odds attributions of model A to its inputs."""
    from loanlens.modeling.attributions import attributions

    scored, model, path = _holdout(spark, root, False, "model_a", reuse=True, n_trees=n_trees)
    return attributions(model, f"{path}/pipeline", scored.drop("pd"), "id")


def with_inputs_only(loans: DataFrame, numeric: list[str], text: list[str], *keep: str) -> DataFrame:
    """The columns that a model's features are made of, and those to ``keep``: a fraction of a loan's width."""
    wanted = {*TRAIN_FEATURE_INPUTS, *numeric, *text, *keep}
    return loans.select(*(c for c in loans.columns if c in wanted))


def at_once(run: Callable, cases: Iterable, parallel: int = 4) -> list:
    """The results of independent fits, run as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(run, cases))


def fit_with_features(train: DataFrame, numeric: list[str], text: list[str],
                      n_trees: int = gbt.N_TREES, max_depth: int = gbt.MAX_DEPTH) -> gbt.FittedModel:
    """Fit a model on loans as loaded; it keeps the income caps and state levels of these loans."""
    derived = FT.engineer_features(train)
    caps = FT.collect_caps(FT.fit_caps(derived))
    levels = FT.top_categories(derived, "addr_state", 10)
    model = gbt.fit_classifier(FT.state_groups(FT.apply_caps(derived, caps), levels), numeric, text, n_trees=n_trees,
                               max_depth=max_depth)
    model.caps, model.state_levels = caps, levels
    return model


def with_fitted_features(loans: DataFrame, model: gbt.FittedModel) -> DataFrame:
    """Loans with the features that ``model`` scores, by the caps and state levels it was fitted with."""
    return FT.state_groups(FT.apply_caps(FT.engineer_features(loans), model.caps), model.state_levels)


def _out_of_time_scores(spark: SparkSession, root: str, cutoff: str, n_trees: int, reuse: bool) -> DataFrame:
    """Model A fitted on loans issued before ``cutoff``, scoring every later loan (with ``vintage``).

    The fitted model is saved as the current out-of-time model for this
    input and cutoff; with ``reuse`` a saved one is used instead of a new fit.
    """
    numeric, text = model_inputs(spark, root)
    c = with_inputs_only(cohort(spark, root), numeric, text).checkpoint()
    cut = F.lit(cutoff).cast("timestamp_ntz")
    name = f"model_a_oot-{cutoff}-{_tag(spark, root, n_trees)}"
    loaded = _models(spark).load(name) if reuse else None
    if loaded is not None:
        model = loaded[0]
    else:
        model = fit_with_features(c.where(F.col("issue_date") < cut), numeric, text, n_trees)
        _models(spark).save(model, name)
    later = with_fitted_features(c.where(F.col("issue_date") >= cut), model) \
        .withColumn("vintage", quarter_start("issue_date"))
    return gbt.score(model, later)


def out_of_time_validation(spark: SparkSession, root: str, cutoff: str = OOT_CUTOFF,
                           n_trees: int = gbt.N_TREES) -> DataFrame:
    """Train model A before ``cutoff``; AUC on each later origination quarter."""
    scored = _out_of_time_scores(spark, root, cutoff, n_trees, reuse=False)
    aucs = roc_auc(scored, "default_flag", "pd", "vintage")
    counts = scored.groupBy("vintage").agg(F.count(F.lit(1)).alias("n_loans"),
                                           F.sum("default_flag").cast("bigint").alias("n_defaults"))
    return counts.join(aucs.select("vintage", "auc"), "vintage", "left").orderBy("vintage")


def out_of_time_calibration_by_vintage(spark: SparkSession, root: str, cutoff: str = OOT_CUTOFF,
                                       n_trees: int = gbt.N_TREES) -> DataFrame:
    """Mean PD of the out-of-time model A against the observed default rate per later quarter.

    Reuses the saved out-of-time model when there is one. A gap that grows
    with the quarter is drift the model does not see: ranking (AUC) can hold
    while the level of risk moves.
    """
    from loanlens.modeling.evaluation import calibration_by

    scored = _out_of_time_scores(spark, root, cutoff, n_trees, reuse=True)
    return calibration_by(scored, "vintage", "pd", "default_flag")


def out_of_time_recalibration(spark: SparkSession, root: str, cutoff: str = OOT_CUTOFF,
                              n_trees: int = gbt.N_TREES) -> DataFrame:
    """Calibration per later quarter before and after refitting only the PD level.

    The out-of-time model's trees stay as they are; a Platt scaling is fitted
    on the first quarter after ``cutoff`` and applied to every later quarter.
    Each row gives a quarter's default rate with the mean PD, gap and Brier
    score of the original and of the recalibrated PD.
    """
    from loanlens.modeling.evaluation import apply_platt, calibration_by, fit_platt

    scored = (_out_of_time_scores(spark, root, cutoff, n_trees, reuse=True)
              .select("vintage", "default_flag", "pd").checkpoint())
    first = scored.agg(F.min("vintage")).first()[0]
    a, b = fit_platt(scored.where(F.col("vintage") == F.lit(first)), "pd", "default_flag")
    later = scored.where(F.col("vintage") > F.lit(first)).withColumn("pd_recalibrated", apply_platt("pd", a, b))
    before = calibration_by(later, "vintage", "pd", "default_flag")
    after = calibration_by(later, "vintage", "pd_recalibrated", "default_flag").select(
        "vintage", F.col("mean_pd").alias("mean_pd_recalibrated"),
        F.col("calibration_gap").alias("calibration_gap_recalibrated"),
        F.col("brier").alias("brier_recalibrated"))
    return before.join(after, "vintage", "left").orderBy("vintage")


def rolling_vintage_backtest(spark: SparkSession, root: str, first: int = BACKTEST_FIRST_QUARTER,
                             parallel: int = 4, n_trees: int = gbt.N_TREES) -> DataFrame:
    """Walk forward by quarter: train on all earlier quarters, test on the next one.

    The fold models are independent, so they are fitted as concurrent Spark
    jobs from a small thread pool.
    """
    numeric, text = model_inputs(spark, root)
    c = with_inputs_only(cohort(spark, root), numeric, text).withColumn("vintage", quarter_start("issue_date")).checkpoint()
    quarters = [r[0] for r in c.select("vintage").distinct().orderBy("vintage").collect()]
    folds = quarters[first - 1:]

    def run(q):
        train = c.where(F.col("vintage") < F.lit(q))
        test = c.where(F.col("vintage") == F.lit(q))
        model = fit_with_features(train, numeric, text, n_trees)
        scored = gbt.score(model, with_fitted_features(test, model))
        auc = roc_auc(scored, "default_flag", "pd").first()
        n_train = train.count()
        n_test = test.count()
        return (q, n_train, n_test, auc["auc"] if auc else None)

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(folds)))) as pool:
        rows = list(pool.map(run, folds))
    schema = "vintage timestamp_ntz, n_train bigint, n_test bigint, auc double"
    return spark.createDataFrame(rows, schema).orderBy("vintage")
