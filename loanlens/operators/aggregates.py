"""Grouped reports: status counts, date ranges and default rates.

All of these are a partial aggregate on each partition, a shuffle of the
small partial results, and a final aggregate: the shuffle carries one row per
group per task, however large the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.dates import parse_month, quarter_start
from loanlens.functions.numeric import pct_half_up


def status_counts(df: DataFrame, col: str = "loan_status") -> DataFrame:
    """``(col, n)`` rows per value, NULL its own group, largest first."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_last(col)))


def issue_date_range(df: DataFrame, col: str = "issue_d") -> DataFrame:
    """Earliest and latest month, compared as timestamps rather than text."""
    d = parse_month(col)
    return df.agg(F.min(d).alias("first_loan"), F.max(d).alias("last_loan"))


def _rate_aggs(label: str) -> list[Column]:
    return [F.count(F.lit(1)).alias("n_loans"),
            F.sum(F.col(label)).cast("bigint").alias("n_defaults")]


def default_rates_by(df: DataFrame, by: str | Column, name: str | None = None,
                     label: str = "default_flag", order: str = "key",
                     with_defaults: bool = True) -> DataFrame:
    """``(key, n_loans[, n_defaults], default_rate_pct)`` per group of the cohort.

    The percentage is rounded half up to 2 decimals in exact integer
    arithmetic. ``order`` is ``"key"`` (key ascending, NULL last) or
    ``"size"`` (largest group first, then key).
    """
    key = F.col(by) if isinstance(by, str) else by
    name = name or (by if isinstance(by, str) else "key")
    out = (df.groupBy(key.alias(name)).agg(*_rate_aggs(label))
           .withColumn("default_rate_pct", pct_half_up("n_defaults", "n_loans")))
    if order == "size":
        out = out.orderBy(F.desc("n_loans"), F.asc_nulls_last(name))
    else:
        out = out.orderBy(F.asc_nulls_last(name))
    cols = [name, "n_loans"] + (["n_defaults"] if with_defaults else []) + ["default_rate_pct"]
    return out.select(*cols)


def vintage_default_rates(df: DataFrame, date_col: str = "issue_date",
                          label: str = "default_flag") -> DataFrame:
    """``(vintage, n_loans, default_rate_pct)`` per origination quarter, in date order."""
    return default_rates_by(df, quarter_start(date_col), "vintage", label, with_defaults=False)


def vintage_default_curve(df: DataFrame, date_col: str = "issue_date",
                          label: str = "default_flag") -> DataFrame:
    """``(vintage, default_rate)``: the unrounded default fraction per quarter."""
    return (df.groupBy(quarter_start(date_col).alias("vintage"))
            .agg(F.avg(F.col(label).cast("double")).alias("default_rate"))
            .orderBy("vintage"))


def status_mix_by_vintage(df: DataFrame) -> DataFrame:
    """Status mix per (issue quarter, term) over raw data rows.

    Each group's share is its count over the rows of its (vintage, term);
    the denominators come from a window over the already aggregated groups,
    which are few, so no row-level data is re-sorted.
    """
    from pyspark.sql import Window

    term = F.trim(F.col("term"))
    term_months = (F.when(term == "36 months", 36).when(term == "60 months", 60)
                   .cast("int"))
    counts = (df.groupBy(quarter_start(parse_month("issue_d")).alias("vintage"),
                         term_months.alias("term_months"), F.col("loan_status"))
              .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("vintage", "term_months")
    return (counts.withColumn("share", F.col("n") / F.sum("n").over(w))
            .orderBy(F.asc_nulls_last("vintage"), F.asc_nulls_last("term_months"),
                     F.asc_nulls_last("loan_status")))


def shape(df: DataFrame) -> DataFrame:
    """``(n_rows, n_columns)`` of a table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_columns", F.lit(len(df.columns)).cast("int"))


def mix_by_vintage(df: DataFrame, by: str, date_col: str = "issue_date",
                   label: str = "default_flag") -> DataFrame:
    """``(vintage, by, n_loans, share, n_defaults, default_rate)`` per quarter and group.

    ``share`` is the group's part of its quarter's loans, so a shift in mix
    can be told apart from a shift in risk inside each group. The quarter
    totals come from a window over the aggregated groups (quarters times
    groups rows), never over loan rows.
    """
    from pyspark.sql import Window

    counts = (df.groupBy(quarter_start(date_col).alias("vintage"), F.col(by))
              .agg(*_rate_aggs(label)))
    w = Window.partitionBy("vintage")
    return (counts.select("vintage", by, "n_loans",
                          (F.col("n_loans") / F.sum("n_loans").over(w)).alias("share"),
                          "n_defaults", (F.col("n_defaults") / F.col("n_loans")).alias("default_rate"))
            .orderBy(F.asc_nulls_last("vintage"), F.asc_nulls_last(by)))


def realised_return_by(df: DataFrame, by: str, term_months: int = 36,
                       funded: str = "funded_amnt", repaid: str = "total_pymnt") -> DataFrame:
    """Realised return of finished loans per group, against the rate they were priced at.

    ``net_return`` is total repaid over total funded, minus one, over loans
    with both amounts known; ``annual_return`` spreads that over the term as
    a compound yearly rate. ``n_loans`` counts every loan of the group.
    """
    known = F.col(funded).isNotNull() & F.col(repaid).isNotNull()
    out = (df.groupBy(by)
           .agg(F.count(F.lit(1)).alias("n_loans"),
                F.count_if(known).alias("n_priced"),
                F.sum(F.when(known, F.col(funded))).alias("funded_amnt"),
                F.sum(F.when(known, F.col(repaid))).alias("total_pymnt"),
                F.avg("int_rate").alias("avg_int_rate")))
    ratio = F.try_divide(F.col("total_pymnt"), F.col("funded_amnt"))
    return (out.select(by, "n_loans", "n_priced", "funded_amnt", "total_pymnt", "avg_int_rate",
                       (ratio - 1).alias("net_return"),
                       (F.pow(ratio, F.lit(12.0 / term_months)) - 1).alias("annual_return"))
            .orderBy(F.asc_nulls_last(by)))


def _default_amounts() -> tuple[Column, Column, Column]:
    """Exposure at default, net recovery, and whether both are known with a positive exposure."""
    ead = F.col("funded_amnt") - F.col("total_rec_prncp")
    recovered = F.col("recoveries") - F.col("collection_recovery_fee")
    return ead, recovered, ead.isNotNull() & recovered.isNotNull() & (ead > 0)


def loss_given_default_by(df: DataFrame, by: str, label: str = "default_flag") -> DataFrame:
    """Loss given default of defaulted loans per group.

    Exposure at default is the funded amount less the principal repaid;
    the recovery is what was recovered after charge-off less the collection
    fee. ``lgd`` is one minus total recovery over total exposure, over
    defaulted loans with all four amounts known and a positive exposure.
    """
    ead, recovered, usable = _default_amounts()
    out = (df.where(F.col(label) == 1).groupBy(by)
           .agg(F.count(F.lit(1)).alias("n_defaults"),
                F.count_if(usable).alias("n_exposed"),
                F.sum(F.when(usable, ead)).alias("exposure"),
                F.sum(F.when(usable, recovered)).alias("net_recovery")))
    return (out.withColumn("lgd", 1 - F.try_divide(F.col("net_recovery"), F.col("exposure")))
            .orderBy(F.asc_nulls_last(by)))


def loss_parameters_by(train: DataFrame, by: str, label: str = "default_flag") -> DataFrame:
    """Per group, ``lgd`` and ``ead_share`` of the defaulted loans in ``train``.

    ``lgd`` is as in :func:`loss_given_default_by`; ``ead_share`` is the
    exposure at default over the funded amount of the same loans, the part of
    the loan still owed when it defaults.
    """
    ead, recovered, usable = _default_amounts()
    out = (train.where(F.col(label) == 1).groupBy(by)
           .agg(F.sum(F.when(usable, ead)).alias("_ead"),
                F.sum(F.when(usable, recovered)).alias("_recovered"),
                F.sum(F.when(usable, F.col("funded_amnt"))).alias("_funded")))
    return out.select(by, (1 - F.try_divide(F.col("_recovered"), F.col("_ead"))).alias("lgd"),
                      F.try_divide(F.col("_ead"), F.col("_funded")).alias("ead_share"))


def expected_loss_by(scored: DataFrame, train: DataFrame, by: str, pd: str = "pd",
                     label: str = "default_flag") -> DataFrame:
    """Model-implied against realised credit loss per group of scored loans.

    The expected loss of a loan is ``pd * funded_amnt * ead_share * lgd``,
    with ``ead_share`` and ``lgd`` fitted per group on the defaulted loans of
    ``train`` (a group without such loans gets NULL). The realised loss is the
    exposure less the net recovery of the scored loans that defaulted;
    defaulted loans with unknown amounts add nothing to it. Both sides are
    aggregated to one row per group before they are joined (NULL groups
    match).
    """
    ead, recovered, usable = _default_amounts()
    defaulted = F.col(label) == 1
    held = (scored.groupBy(by)
            .agg(F.count(F.lit(1)).alias("n_loans"),
                 F.count_if(defaulted).alias("n_defaults"),
                 F.sum("funded_amnt").alias("funded_amnt"),
                 F.avg(pd).alias("mean_pd"),
                 F.avg(F.col(label).cast("double")).alias("default_rate"),
                 F.sum(F.col(pd) * F.col("funded_amnt")).alias("_pd_funded"),
                 F.sum(F.when(defaulted & usable, ead - recovered).otherwise(F.lit(0.0))).alias("realised_loss")))
    params = loss_parameters_by(train, by, label).withColumnRenamed(by, "_by")
    joined = held.join(params, held[by].eqNullSafe(params["_by"]), "left")
    expected = F.col("_pd_funded") * F.col("ead_share") * F.col("lgd")
    return (joined.select(by, "n_loans", "n_defaults", "funded_amnt", "mean_pd", "default_rate", "lgd",
                          "ead_share", expected.alias("expected_loss"),
                          F.col("realised_loss").cast("double").alias("realised_loss"),
                          F.try_divide(expected, F.col("funded_amnt")).alias("expected_loss_rate"),
                          F.try_divide(F.col("realised_loss"), F.col("funded_amnt")).alias("realised_loss_rate"))
            .orderBy(F.asc_nulls_last(by)))
