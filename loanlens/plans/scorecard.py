"""The borrower-only default model as a scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.modeling.scorecard import fit_scorecard
from loanlens.operators.features import engineer_features
from loanlens.operators.split import TRAIN
from loanlens.plans.features import split_cohort
from loanlens.plans.models import model_inputs
from loanlens.sources.tables import TableStore


def default_scorecard(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Points for every range of model A's inputs, fitted on training loans and stored as ``default_scorecard``.

    Inputs are neither capped nor grouped, so that an applicant's own figures can be looked up in the table.
    """
    store = store or TableStore.default(spark)
    numeric, text = model_inputs(spark, root)
    text = ["addr_state" if c == "state_group" else c for c in text]
    train = engineer_features(split_cohort(spark, root).where(F.col("split") == TRAIN))
    card = fit_scorecard(train.select("default_flag", *numeric, *text).checkpoint(), numeric, text)
    store.save(card.coalesce(1), "default_scorecard")
    return store.load("default_scorecard").orderBy("feature", "bin")
