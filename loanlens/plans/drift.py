"""Feature drift across origination quarters.

For every numeric model A input (raw or derived), the cohort's first
``baseline_quarters`` quarters define decile bins; a text input has a bin per
value. Each quarter's share of rows per bin (NULL its own bin) is compared with the baseline's through the
population stability index, PSI = sum((p - b) * ln(p / b)). Quarters with
PSI above about 0.25 have drifted materially. The whole computation is one
long ``(feature, vintage, value)`` table aggregated per feature, quarter
and bin; only the bin edges (nine numbers per feature) are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.dates import quarter_start
from loanlens.operators import features as FT
from loanlens.operators import catalog as C
from loanlens.plans.inputs import cohort, feature_lists

SHARE_FLOOR = 1e-4
NULL_BIN = "null"


def drift_by_vintage(df: DataFrame, features: list[str], baseline_quarters: int = 4,
                     n_bins: int = 10) -> DataFrame:
    vint = df.withColumn("vintage", quarter_start("issue_date"))
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    none = F.lit(None)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"),
                               (none if f in texts else F.col(f"`{f}`")).cast("double").alias("value"),
                               (F.col(f"`{f}`") if f in texts else none).cast("string").alias("text"))
                      for f in features])
    long = vint.select("vintage", F.inline(pairs))
    quarters = vint.select("vintage").distinct().orderBy("vintage").limit(baseline_quarters)
    last_base = quarters.agg(F.max("vintage")).first()[0]
    base = long.where(F.col("vintage") <= F.lit(last_base))
    probs = [i / n_bins for i in range(1, n_bins)]
    edges = base.groupBy("feature").agg(
        F.array_distinct(F.percentile_approx("value", probs, 10000)).alias("edges"))
    # The edges are at most n_bins - 1 numbers per feature, so they are
    # broadcast; a shuffle join on the feature alone would send each
    # feature's whole column to one task.
    binned = long.join(F.broadcast(edges), "feature", "left").withColumn(
        "bin", F.when(F.col("text").isNotNull(), F.concat(F.lit("="), "text"))
        .when(F.col("value").isNull(), F.lit(NULL_BIN))
        .otherwise(F.size(F.filter(F.coalesce("edges", F.array().cast("array<double>")),
                                   lambda e: e < F.col("value"))).cast("string")))
    counts = binned.groupBy("feature", "vintage", "bin").agg(
        F.count(F.lit(1)).alias("k"), F.sum("value").alias("sv"))
    per_q = Window.partitionBy("feature", "vintage")
    shares = counts.withColumn("p", F.col("k") / F.sum("k").over(per_q))
    base_shares = (counts.where(F.col("vintage") <= F.lit(last_base)).groupBy("feature", "bin")
                   .agg(F.sum("k").alias("bk")))
    base_shares = base_shares.withColumn("b", F.col("bk") / F.sum("bk").over(Window.partitionBy("feature")))
    # Every (feature, vintage, bin) that occurs on either side.
    grid = (shares.select("feature", "vintage").distinct().join(base_shares.select("feature", "bin"), "feature")
            .unionByName(shares.select("feature", "vintage", "bin")).distinct())
    full = (grid.join(shares.select("feature", "vintage", "bin", "p"), ["feature", "vintage", "bin"], "left")
            .join(base_shares.select("feature", "bin", "b"), ["feature", "bin"], "left"))
    p = F.greatest(F.coalesce("p", F.lit(0.0)), F.lit(SHARE_FLOOR))
    b = F.greatest(F.coalesce("b", F.lit(0.0)), F.lit(SHARE_FLOOR))
    psi = full.groupBy("feature", "vintage").agg(F.sum((p - b) * F.log(p / b)).alias("psi"))
    # Row counts, null shares and means follow from the bin counts (NULLs have their
    # own), so the long table is not aggregated a second time.
    known = F.col("bin") != NULL_BIN
    stats = counts.groupBy("feature", "vintage").agg(
        F.sum("k").alias("n"), (F.coalesce(F.sum(F.when(~known, F.col("k"))), F.lit(0)) / F.sum("k"))
        .alias("null_share"), (F.sum("sv") / F.sum(F.when(known, F.col("k")))).alias("mean"))
    return (stats.join(psi, ["feature", "vintage"], "left")
            .withColumn("is_baseline", F.col("vintage") <= F.lit(last_base))
            .orderBy("feature", "vintage"))


def feature_drift_by_vintage(spark: SparkSession, root: str) -> DataFrame:
    """PSI, null share and mean (null for text) per model A input and origination quarter."""
    c = FT.engineer_features(cohort(spark, root))
    names = C.list_names(feature_lists(spark, root), C.MODEL_A, correct=True) + FT.DERIVED_COLUMNS
    return drift_by_vintage(c, [n for n in dict.fromkeys(names) if n in c.columns])
