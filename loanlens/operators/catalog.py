"""The column catalog and the model column lists.

The catalog classifies every loan column by when its value becomes known.
The stored lists name the leaky columns (known only after issue) and the
columns each default model may use. Lists and catalog are small tables;
their names are read on the driver only to build projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAKY = "leaky"
MODEL_A = "model_a"
MODEL_B_EXTRA = "model_b_extra"
LEAKY_CLASSES = ("Post-origination", "Target")
KEEP_MODEL_A = "Yes"
KEEP_MODEL_B = "Model B only"

# Known misspellings in the stored lists and the real column names they mean.
NAME_CORRECTIONS = {"tot_coll_amnt": "tot_coll_amt"}


def clean_lists(feature_lists: DataFrame) -> DataFrame:
    """The stored lists with exact copies of a (list, position) entry removed."""
    return feature_lists.dropDuplicates(["list_name", "position", "column_name"])


def list_names(feature_lists: DataFrame, list_name: str, correct: bool = False) -> list[str]:
    """Names of one list in position order (first occurrence of each name)."""
    rows = (clean_lists(feature_lists).where(F.col("list_name") == list_name)
            .orderBy("position", "column_name").select("column_name").collect())
    names: list[str] = []
    for r in rows:
        name = NAME_CORRECTIONS.get(r[0], r[0]) if correct else r[0]
        if name not in names:
            names.append(name)
    return names


def select_features(df: DataFrame, features: list[str], keep=("id", "default_flag"),
                    leaky: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Project ``keep`` then the listed features present in ``df``, in list order.

    Returns the projection and the names the table lacks. Raises if a feature
    is on the leaky list.
    """
    if leaky:
        bad = [n for n in features if n in set(leaky)]
        if bad:
            raise ValueError(f"leaky columns requested as features: {bad}")
    present = [n for n in features if n in df.columns]
    missing = [n for n in features if n not in df.columns]
    return df.select(*keep, *present), missing


def select_leaky_numeric(df: DataFrame, leaky: list[str], label: str = "default_flag",
                         include_label: bool = False) -> DataFrame:
    """The label, then the numeric leaky columns present, in list order.

    The label itself is on the leaky list; it is left out of the inputs
    unless ``include_label`` asks for it.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = [n for n in leaky if n in types and isinstance(types[n], T.NumericType)
            and (include_label or n != label)]
    cols = list(dict.fromkeys(cols))
    return df.select(label, *[c for c in cols if c != label])


def role_counts(catalog: DataFrame) -> DataFrame:
    """Catalogued columns per (classification, keep)."""
    return (catalog.groupBy("classification", "keep").agg(F.count(F.lit(1)).alias("n_columns"))
            .orderBy("classification", "keep"))


def expected_lists(catalog: DataFrame) -> DataFrame:
    """``(list_name, column_name)`` of each list as the catalog defines it."""
    cls, keep = F.col("classification"), F.col("keep")
    return catalog.select(
        F.explode(F.array_compact(F.array(
            F.when(cls.isin(*LEAKY_CLASSES), F.lit(LEAKY)),
            F.when(keep == KEEP_MODEL_A, F.lit(MODEL_A)),
            F.when(keep == KEEP_MODEL_B, F.lit(MODEL_B_EXTRA))))).alias("list_name"),
        "column_name")


def list_consistency(feature_lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Symmetric difference of each stored list and its catalog definition."""
    stored = clean_lists(feature_lists).select("list_name", "column_name").distinct() \
        .withColumn("in_list", F.lit(True))
    expected = expected_lists(catalog).distinct().withColumn("in_catalog_role", F.lit(True))
    both = stored.join(expected, ["list_name", "column_name"], "full_outer").select(
        "list_name", "column_name",
        F.coalesce("in_list", F.lit(False)).alias("in_list"),
        F.coalesce("in_catalog_role", F.lit(False)).alias("in_catalog_role"))
    return (both.where(F.col("in_list") != F.col("in_catalog_role"))
            .orderBy("list_name", "column_name"))


def spark_type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def column_audit(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each column's type and measured null share beside its catalog entry.

    Null shares of all columns come from one aggregate; ``empty_mismatch``
    flags columns whose emptiness disagrees with an ``Empty`` class.
    """
    spark = df.sparkSession
    shares = df.agg(*[F.avg(F.col(f"`{c}`").isNull().cast("double")).alias(c) for c in df.columns])
    long = shares.unpivot([], [F.col(f"`{c}`") for c in df.columns], "column_name", "null_share") \
        if df.columns else None
    types = spark.createDataFrame(
        [(f.name, spark_type_name(f.dataType), i) for i, f in enumerate(df.schema.fields)],
        "column_name string, spark_type string, ordinal int")
    audited = (types.join(long, "column_name", "left")
               .join(catalog.select("column_name", "classification", "keep", "rationale"),
                     "column_name", "left"))
    share = F.coalesce(F.col("null_share"), F.lit(1.0))
    mismatch = (((F.col("classification") == "Empty") & (share < 0.95))
                | ((share == 1.0) & ~F.col("classification").eqNullSafe(F.lit("Empty"))))
    return audited.select("column_name", "spark_type", share.alias("null_share"), "classification",
                          "keep", "rationale", F.coalesce(mismatch, F.lit(False)).alias("empty_mismatch"),
                          "ordinal").orderBy("ordinal").drop("ordinal")
