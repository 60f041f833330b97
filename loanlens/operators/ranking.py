"""Distributed ranking: running totals, exact quantiles and exact ROC AUC.

A running total over an ordered table is normally a window with no
partition, which pulls every row into one task. Here Spark first cuts the keys
into ranges of the full sort order, as many as their number asks for. The total
of each range, one small row, gives the offset of the next, so the row-level
window only ever runs inside one range. Which range a key is in is checkpointed,
as it rests on a sample and must not change when an executor is lost. Keys are
distinct by construction (callers count repeated values first), so one hot value
can never overload a range.

Group columns are packed into one struct key, which compares NULL fields as
equal, so a NULL group is a group like any other in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.numeric import nan_to_null

KEYS_PER_RANGE = 500_000
GROUP_KEY = "_gk"
_RANGE = "_range"


def _cols(names) -> list[str]:
    return [names] if isinstance(names, str) else list(names or [])


def pack_groups(df: DataFrame, group_cols) -> DataFrame:
    """Add the struct group key ``_gk`` (a constant when there are no groups)."""
    group_cols = _cols(group_cols)
    key = F.struct(*[F.col(c) for c in group_cols]) if group_cols else F.struct(F.lit(0).alias("_all"))
    return df.withColumn(GROUP_KEY, key)


def unpack_groups(df: DataFrame, group_cols) -> DataFrame:
    group_cols = _cols(group_cols)
    rest = [c for c in df.columns if c != GROUP_KEY]
    return df.select(*[F.col(f"{GROUP_KEY}.{c}").alias(c) for c in group_cols], *rest)


def in_ranges(keys: DataFrame, order_cols, keys_per_range: int = KEYS_PER_RANGE) -> DataFrame:
    """Materialized ``keys`` with ``_range``, which grows along the order of ``_gk`` and ``order_cols``."""
    n_ranges = keys.count() // keys_per_range + 1
    return (keys.repartitionByRange(n_ranges, GROUP_KEY, *_cols(order_cols))
            .withColumn(_RANGE, F.spark_partition_id()).checkpoint())


def _earlier(keys, order_cols):
    """All rows with the same ``keys`` that come before the current one."""
    return Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)


def prefix_totals(keys: DataFrame, order_cols, weights, keys_per_range: int = KEYS_PER_RANGE) -> DataFrame:
    """Add ``<w>_before``: the sum of ``w`` over keys strictly earlier in ``order_cols``.

    ``keys`` carries the group key ``_gk`` and one row per (group, order) key.
    Sums are exact.
    """
    order_cols, weights = _cols(order_cols), _cols(weights)
    ranged = in_ranges(keys.checkpoint(), order_cols, keys_per_range)
    totals = ranged.groupBy(GROUP_KEY, _RANGE).agg(*[F.sum(w).alias(f"_t_{w}") for w in weights])
    # One row per range, so this window is small even for a single group.
    offsets = totals.select(GROUP_KEY, _RANGE, *[
        F.coalesce(F.sum(f"_t_{w}").over(_earlier([GROUP_KEY], [_RANGE])), F.lit(0)).alias(f"_o_{w}") for w in weights])
    within = _earlier([GROUP_KEY, _RANGE], order_cols)
    out = ranged.select("*", *[F.coalesce(F.sum(w).over(within), F.lit(0)).alias(f"_w_{w}") for w in weights])
    return out.join(offsets, [GROUP_KEY, _RANGE]).select(
        *keys.columns, *[(F.col(f"_o_{w}") + F.col(f"_w_{w}")).alias(f"{w}_before") for w in weights])


def exact_quantiles(df: DataFrame, value, probs, group_cols=None,
                    names: list[str] | None = None, weight: str | None = None,
                    counted: bool = False, keys_per_range: int = KEYS_PER_RANGE) -> DataFrame:
    """Linearly interpolated quantiles per group (position ``p * (n - 1)``, zero-based).

    NULL and NaN values are ignored; repeats count. One output row per group
    with a non-null value: the group columns, ``n``, ``n_distinct`` (distinct
    values) and one column per probability. Values are first counted per
    distinct value, so repeats collapse before any ordering. Range totals tell
    which ranges hold the wanted positions, and only those are sorted.
    ``weight`` names a column of repeat counts when rows are already counted;
    ``counted=True`` says ``df`` is already one row per (group, value) and
    materialized (a checkpoint or a stored table), so it is used as it is.
    """
    group_cols = _cols(group_cols)
    names = names or [f"q{i}" for i in range(len(probs))]
    vcol = F.col(value) if isinstance(value, str) else value
    wcol = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    counts = (pack_groups(df, group_cols)
              .select(GROUP_KEY, nan_to_null(vcol.cast("double")).alias("_v"), wcol.alias("_c"))
              .where(F.col("_v").isNotNull()))
    if not counted:
        counts = counts.groupBy(GROUP_KEY, "_v").agg(F.sum("_c").alias("_c")).checkpoint()
    ranged = in_ranges(counts, "_v", keys_per_range)

    group = Window.partitionBy(GROUP_KEY)
    spans = (ranged.groupBy(GROUP_KEY, _RANGE).agg(F.sum("_c").alias("_t"), F.count(F.lit(1)).alias("_d"))
             .select(GROUP_KEY, _RANGE, "_t", F.coalesce(F.sum("_t").over(_earlier([GROUP_KEY], [_RANGE])), F.lit(0)).alias("_start"),
                     F.sum("_t").over(group).alias("n"), F.sum("_d").over(group).alias("n_distinct")))
    at = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]

    def holds(rank, start, size):
        return (F.col(start) <= rank) & (rank < F.col(start) + F.col(size))

    needed = spans.where(F.exists(F.array(*[f(x) for x in at for f in (F.floor, F.ceil)]),
                                  lambda rank: holds(rank, "_start", "_t"))).drop("_t")
    # Each distinct value covers the zero-based ranks [_first, _first + _c).
    ranked = ranged.join(needed, [GROUP_KEY, _RANGE]).withColumn(
        "_first", F.col("_start") + F.coalesce(F.sum("_c").over(_earlier([GROUP_KEY, _RANGE], ["_v"])), F.lit(0)))
    found = ranked.groupBy(GROUP_KEY, "n", "n_distinct").agg(*[
        F.max(F.when(holds(f(x), "_first", "_c"), F.col("_v"))).alias(f"_{side}{i}")
        for i, x in enumerate(at) for side, f in (("lo", F.floor), ("hi", F.ceil))])
    quantiles = [F.when(F.col(f"_lo{i}") == F.col(f"_hi{i}"), F.col(f"_lo{i}")).otherwise(
        F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * (x - F.floor(x))).alias(name)
        for i, (x, name) in enumerate(zip(at, names))]
    return unpack_groups(found.select(GROUP_KEY, "n", "n_distinct", *quantiles), group_cols)


def roc_auc(df: DataFrame, label: str, score, group_cols=None) -> DataFrame:
    """Exact area under the ROC curve per group: group columns, ``n_pos``, ``n_neg``, ``auc``.

    AUC is the probability that a random positive scores above a random
    negative, ties counting one half; NULL when either class is empty. Rows
    with a NULL (or NaN) score are left out. Counts are multiplied as doubles.
    """
    group_cols = _cols(group_cols)
    scol = F.col(score) if isinstance(score, str) else score
    scored = (pack_groups(df, group_cols)
              .select(GROUP_KEY, nan_to_null(scol.cast("double")).alias("_s"),
                      F.col(label).cast("long").alias("_y"))
              .where(F.col("_s").isNotNull()))
    per_score = scored.groupBy(GROUP_KEY, "_s").agg(
        F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(F.col("_y") == 1, 0).otherwise(1)).cast("long").alias("_neg"))
    ranked = prefix_totals(per_score, "_s", "_neg")
    contrib = F.col("_pos").cast("double") * (F.col("_neg_before").cast("double")
                                              + F.col("_neg").cast("double") / 2)
    sums = [F.coalesce(F.sum("_pos"), F.lit(0)).cast("long").alias("n_pos"),
            F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("n_neg"), F.sum(contrib).alias("_area")]
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    if not group_cols:      # one row, also without any score
        return ranked.agg(*sums).select("n_pos", "n_neg", auc.alias("auc"))
    out = ranked.groupBy(GROUP_KEY).agg(*sums)
    return unpack_groups(out.select(GROUP_KEY, "n_pos", "n_neg", auc.alias("auc")), group_cols)
