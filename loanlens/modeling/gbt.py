"""Gradient-boosted default classifiers on MLlib.

Missing values carry signal (an empty delinquency field means no
delinquency), so rows are never dropped: each numeric input's NULLs are
filled with a value below its training minimum, which trees can separate
from every real value, and text inputs are indexed with NULL and unseen
values in their own bucket. The fill values and category levels are fitted
on training rows only and kept in the pipeline.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.modeling.boosting import fit_trees
from loanlens.session import ensure_checkpoint_dir

N_TREES = 200
LEARNING_RATE = 0.1
SEED = 42
MAX_DEPTH = 3
MIN_ROWS_PER_LEAF = 20
MAX_BINS = 255
FEATURES = "features"


@dataclass
class FittedModel:
    """A fitted pipeline with the input names in vector order.

    ``caps`` and ``state_levels`` are what its features were prepared with.
    """

    pipeline: PipelineModel
    feature_names: list[str]
    fill_values: dict = field(default_factory=dict)
    label: str = "default_flag"
    caps: dict = field(default_factory=dict)
    state_levels: list = field(default_factory=list)

    @property
    def classifier(self):
        return self.pipeline.stages[-1]


def fit_fill_values(train: DataFrame, numeric: list[str]) -> dict:
    """Per numeric input, a fill value one below its training minimum (or 0 when all NULL)."""
    if not numeric:
        return {}
    row = train.agg(*[F.min(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))).alias(c)
                      for c in numeric]).first()
    return {c: (float(row[c]) - 1.0 if row[c] is not None else None) for c in numeric}


def fill_missing(df: DataFrame, fill_values: dict) -> DataFrame:
    return df.withColumns({
        c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(v))
        for c, v in fill_values.items() if v is not None})


def spread_evenly(df: DataFrame) -> DataFrame:
    """The rows in partitions of one size, as many as keep all cores busy to the end.

    Every level of every tree waits for its slowest task, so with one partition more than cores it takes twice as long.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(-(-max(1, df.rdd.getNumPartitions()) // cores) * cores)


def fit_classifier(train: DataFrame, numeric: list[str], categorical: list[str] | None = None,
                   label: str = "default_flag", n_trees: int = N_TREES, step_size: float = LEARNING_RATE,
                   seed: int = SEED, max_depth: int = MAX_DEPTH, weight: str | None = None) -> FittedModel:
    """Fit a boosted-tree binary classifier on the training rows.

    ``weight`` names a column of repeat counts when equal rows are already counted.

    Numeric inputs that are NULL on every training row are dropped (they
    carry no information and cannot be filled below a minimum).
    """
    categorical = categorical or []
    ensure_checkpoint_dir(train.sparkSession)
    # Several steps go over these rows, whose features may be costly to derive.
    inputs = spread_evenly(train.select(*dict.fromkeys([*numeric, *categorical, label, *([weight] if weight else [])]))).persist()
    fills = fit_fill_values(inputs, numeric)
    usable = [c for c in numeric if fills.get(c) is not None]
    indexed = [f"{c}__idx" for c in categorical]
    names = usable + categorical
    stages = [StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep",
                            stringOrderType="alphabetAsc")] if categorical else []
    stages.append(VectorAssembler(inputCols=usable + indexed, outputCol=FEATURES, handleInvalid="keep"))
    classifier = GBTClassifier(
        featuresCol=FEATURES, labelCol=label, maxIter=n_trees, stepSize=step_size, maxDepth=max_depth,
        minInstancesPerNode=MIN_ROWS_PER_LEAF, maxBins=MAX_BINS, seed=seed)
    prepared = fill_missing(inputs, {c: fills[c] for c in usable}).withColumn(label, F.col(label).cast("double"))
    preparation = Pipeline(stages=stages).fit(prepared)
    levels = preparation.stages[0].labelsArray if categorical else []
    # One more category is for missing and unseen values.
    sizes = {c: len(known) + 1 for c, known in zip(indexed, levels)}
    trees = fit_trees(preparation.transform(prepared), usable, sizes, classifier, MIN_ROWS_PER_LEAF, weight)
    inputs.unpersist()
    pipeline = PipelineModel([*preparation.stages, trees])
    return FittedModel(pipeline, names, {c: fills[c] for c in usable}, label)


def score(model: FittedModel, df: DataFrame, out: str = "pd") -> DataFrame:
    """Add the probability of default (class 1) as ``out``."""
    scored = model.pipeline.transform(fill_missing(df, model.fill_values))
    keep = [c for c in df.columns]
    return scored.select(*keep, vector_to_array("probability")[1].alias(out))


def save_model(model: FittedModel, path: str) -> str:
    """Save the fitted pipeline to a new folder (an existing one is an error)."""
    model.pipeline.write().save(path)
    return path


def split_counts(spark: SparkSession, model: FittedModel, path: str) -> DataFrame:
    """``(feature, importance)``: internal nodes splitting on each input, over all trees.

    Counted from the saved tree table with a Spark aggregate; leaves carry
    feature index -1 and are skipped.
    """
    data = spark.read.parquet(_classifier_dir(spark, model, path) + "/data")
    names = spark.createDataFrame(list(enumerate(model.feature_names)), "idx int, feature string")
    counts = (data.select(F.col("nodeData.split.featureIndex").alias("idx"))
              .where(F.col("idx") >= 0).groupBy("idx").agg(F.count(F.lit(1)).alias("importance")))
    return counts.join(names, "idx").select("feature", "importance")


def _classifier_dir(spark: SparkSession, model: FittedModel, path: str) -> str:
    import json

    index = len(model.pipeline.stages) - 1
    meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    uid = meta["paramMap"]["stageUids"][index]
    return f"{path}/stages/{index}_{uid}"


def tree_nodes(spark: SparkSession, model: FittedModel, path: str) -> DataFrame:
    """The saved trees as rows: tree, node, children, split and node prediction."""
    data = spark.read.parquet(_classifier_dir(spark, model, path) + "/data")
    return data.select(
        F.col("treeID").alias("tree"), F.col("nodeData.id").alias("node"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("thresholds"),
        F.col("nodeData.split.numCategories").alias("num_categories"))
