"""Single-column screens: how well one column alone separates defaults.

A column known only after issue separates defaults almost perfectly, so a
per-column AUC is a quick leakage screen. All columns are screened in one
job: the cohort is turned into ``(column_name, value, label)`` rows and the
exact AUC is computed per column with the distributed ranking helper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.operators.ranking import roc_auc
from loanlens.plans.inputs import catalog, cohort

# Exact AUC of the interest rate as a default score (ties count one half).
INT_RATE_ROC_AUC_SQL = f"""
WITH
s AS (SELECT int_rate, sum(default_flag) AS pos, count(*) - sum(default_flag) AS neg
      FROM cohort WHERE int_rate IS NOT NULL GROUP BY 1),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY int_rate ROWS BETWEEN UNBOUNDED PRECEDING
                                               AND 1 PRECEDING), 0) AS neg_below FROM s)
SELECT CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM c
"""


def int_rate_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the interest rate as a default score over the cohort."""
    return roc_auc(cohort(spark, root), "default_flag", "int_rate")


def univariate_auc_screen(spark: SparkSession, root: str) -> DataFrame:
    """Per double cohort column: rows used, AUC against default, |Gini| and catalog class."""
    c = cohort(spark, root)
    doubles = [f.name for f in c.schema.fields if isinstance(f.dataType, T.DoubleType)]
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("value")) for n in doubles])
    long = c.select("default_flag", F.inline(pairs))
    aucs = roc_auc(long, "default_flag", "value", "column_name")
    out = (aucs.where((F.col("n_pos") + F.col("n_neg")) > 0)
           .select("column_name", (F.col("n_pos") + F.col("n_neg")).alias("n_used"), "auc",
                   F.abs(F.col("auc") * 2 - 1).alias("abs_gini")))
    return (out.join(catalog(spark, root).select("column_name", "classification"), "column_name", "left")
            .orderBy(F.desc_nulls_last("abs_gini"), "column_name"))
