"""Connected components by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.scratch import stored


def merge_linked(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Give vertices that ``links`` connect, directly or through others, the same label.

    ``labels`` holds ``id`` and ``label`` of every vertex, ``links`` pairs ``a``, ``b`` of ids. In
    each step every label takes over the least label next to it, and its neighbour's in turn, until
    no link joins two labels. Labels should look random, as hashes do; then a few steps suffice.
    """
    def relabelled(table: DataFrame, column: str, by: DataFrame, key: str, value: str) -> DataFrame:
        by = by.select(F.col(key).alias("_key"), F.col(value).alias("_value"))
        return (table.join(by, F.col(column) == F.col("_key"), "left")
                .withColumn(column, F.coalesce("_value", column)).drop("_key", "_value"))

    edges = relabelled(relabelled(links.select("a", "b"), "a", labels, "id", "label"), "b", labels, "id", "label")
    while True:
        edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct(), "links")
        if edges.isEmpty():
            return labels
        least = edges.groupBy(F.col("b").alias("old")).agg(F.min("a").alias("new"))
        least = stored(relabelled(least, "new", least, "old", "new"), "least-labels")
        labels = stored(relabelled(labels, "label", least, "old", "new"), "labels")
        edges = relabelled(relabelled(edges, "a", least, "old", "new"), "b", least, "old", "new")
