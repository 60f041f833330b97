"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals only ever add up: an insert adds a document's tokens, a delete takes them away, and a revised
count is both. Each batch of changes is summed before it meets the totals, and is applied once,
however often it is sent.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.token_ids import WORD_BPE, word_encoder
from loanlens.llm.words import slices
from loanlens.sources.tables import TableStore

KEYS = ("source", "lang", "tokenizer_version")


def count_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every whole text, with ``doc_id`` and the columns in ``KEYS``; null texts have none.

    Repeated rows are counted each on its own.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(folder)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "source", "lang")),
                 pa.array([WORD_BPE.removesuffix(".json")] * batch.num_rows),
                 pa.array(encoder.count(batch.column("text")), pa.int64())], names=["doc_id", *KEYS, "tokens"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", "text").mapInArrow(
        count, "doc_id long, source string, lang string, tokenizer_version string, tokens long")


def signed(counts: DataFrame, sign: int = 1) -> DataFrame:
    """Counts as inserts (``sign`` 1) or deletes (-1) of documents and their tokens."""
    return counts.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (sign * F.col("tokens")).alias("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that lead from the old counts of some documents to their new ones."""
    return signed(before, -1).unionByName(signed(after))


class TokenTotals:
    """Stored totals. One writer at a time; readers always see the totals of whole batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = TableStore(spark, folder)

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch of signed changes, unless it is there already; return whether it was added.

        The new totals and the batch's mark become visible in a single write, so after a failure a
        batch is either applied or can be sent again. Null keys form groups of their own.
        """
        mark = f"batch/{batch_id}"
        if self._store.current_version(mark) is not None:
            return False
        if self._store.current_version("totals") is not None:
            changes = changes.unionByName(self._store.load("totals"))
        totals = (changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                  .where("documents <> 0 OR tokens <> 0"))
        version = self._store.write_version(totals, "totals")
        self._store.publish({"totals": version, mark: version})
        return True

    def read(self) -> DataFrame:
        """``documents`` and ``tokens`` by source, language and tokenizer version."""
        return self._store.load("totals")
