"""Near duplicates: an exact join of documents whose sets of word shingles are similar.

Two sets as similar as asked for must share one of their rarest shingles, so only these prefixes are
joined, and length, positional and suffix filters drop most pairs before any is verified.

1. Texts with equal sets are one set from here on.
2. Shingles are dealt out by hash, packed into arrays. Those that only one set has, nearly all, go no
   further; the others return with their frequency.
3. A set whose own shingles fill its prefix has no partner. The rest is joined on prefix shingles.
4. Large groups of near copies would make very many pairs there. So each set is first compared with one
   other set at a time, and pairs within a component that is already linked are never made. The
   last pass makes every pair that is left, so no link between components is missed.

Shingles and sets go by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.components import merge_linked
from loanlens.llm.scratch import stored
from loanlens.llm.words import find_words, mix, shingles, slices
from loanlens.sources.tables import read_source

SHINGLE_WORDS = 5
MIN_PERCENT = 75            # of the union, that two sets must share
_PART_SHINGLES = 1_000_000  # that one task sorts at a time
_SIGNATURE_WORDS = 8        # of 64 bits each, for the suffix filter


def _sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text side by side, each text's number of them, and its set's hash."""
    hashes, first = shingles(find_words(batch.column("text"), fold_case=True), SHINGLE_WORDS)
    distinct = [np.unique(hashes[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))
    flat = np.concatenate([*distinct, np.zeros(0, np.uint64)])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(flat + np.uint64(1)))])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return flat, sizes, mix(sums[ends[1:]] - sums[ends[:-1]] + sizes.astype(np.uint64)).view(np.int64)


def shingle_sets(documents: DataFrame) -> DataFrame:
    """``doc_id``, the number of distinct shingles and the set's hash, null without words."""
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, sizes, ids = _sets(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(ids, mask=sizes == 0)],
                names=["doc_id", "n_shingles", "set_id"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_id long")


def _pack(parts: int):
    """Deal the shingles of each batch's distinct sets out to ``parts`` ranges of hashes."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=8 << 20):      # larger batches pack better
            flat, sizes, ids = _sets(batch)
            ids, example = np.unique(ids, return_index=True)
            once = np.zeros(len(sizes), dtype=bool)
            once[example] = True
            place = np.zeros(len(sizes), np.int64)
            place[example] = np.arange(len(ids))
            keep = np.repeat(once, sizes)
            flat, owner = flat[keep], np.repeat(place, sizes)[keep]
            order = np.argsort(flat)
            flat, owner = flat[order], owner[order]
            cuts = np.searchsorted(flat, (np.arange(parts, dtype=object) * 2**64 // parts).astype(np.uint64)).tolist()
            rows = []
            for part, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(flat)])):
                if a < b:
                    owners, local = np.unique(owner[a:b], return_inverse=True)
                    # Byte by byte, as the leading bytes of sorted hashes compress well.
                    planes = flat[a:b].view(np.uint8).reshape(-1, 8).T
                    rows.append((part, planes.tobytes(), local.astype(np.uint16 if len(owners) < 65536 else np.uint32)
                                 .tobytes(), ids[owners].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                    names=["part", "shingles", "owners", "sets"])
    return pack


def _keep_shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Return the shingles that at least two different sets have, each with all of its sets.

    What is met is settled a few million shingles at a time, and only one set per shingle is kept
    between, so a shingle of very many sets takes no more memory than others. Its frequency is then
    the count when it was first found shared, which serves as well for ordering. That count depends on
    the order of the rows, which must be the same whenever a task is repeated.
    """
    known = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    n = 0

    def settle() -> Iterator[pa.RecordBatch]:
        nonlocal known, waiting, n
        shingle = np.concatenate([known[0], *(w[0] for w in waiting)])
        owner = np.concatenate([known[1], *(w[1] for w in waiting)])
        told = np.concatenate([known[2], np.zeros(len(shingle) - len(known[0]), np.int64)])
        waiting, n = [], 0
        if not len(shingle):
            return
        order = np.argsort(shingle, kind="stable")
        shingle, owner, told = shingle[order], owner[order], told[order]
        starts = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
        sizes = np.diff(np.append(starts, len(shingle)))
        shared = np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts)
        frequency = np.where(told[starts] > 0, told[starts], np.where(shared, sizes, 0))
        out = (np.repeat(frequency, sizes) > 0) & (told == 0)
        known = shingle[starts], owner[starts], frequency
        of, often, sets = shingle[out].view(np.int64), np.repeat(frequency, sizes)[out], owner[out]
        for at in range(0, len(of), 100_000):
            to = at + 100_000
            yield pa.RecordBatch.from_arrays([pa.array(sets[at:to]), pa.array(often[at:to]), pa.array(of[at:to])],
                                             names=["set_id", "frequency", "shingle"])

    for batch in batches:
        for planes, local, sets in zip(*(batch.column(c) for c in ("shingles", "owners", "sets"))):
            planes = np.frombuffer(planes.as_buffer(), np.uint8).reshape(8, -1)
            size = planes.shape[1]
            local = local.as_buffer()
            local = np.frombuffer(local, np.uint16 if len(local) == 2 * size else np.uint32)
            waiting.append((np.ascontiguousarray(planes.T).view(np.uint64).ravel(),
                            np.frombuffer(sets.as_buffer(), np.int64)[local]))
            n += size
            if n > 2 * _PART_SHINGLES + len(known[0]):
                yield from settle()
    yield from settle()


def _shared_shingles(packed: DataFrame, parts: int) -> DataFrame:
    """The shared shingles of all parts, read in an order that doesn't depend on which rows arrive first."""
    return (packed.repartition(parts, "part").sortWithinPartitions("part", "sets", "owners", "shingles")
            .mapInArrow(_keep_shared, "set_id long, frequency long, shingle long"))


def _needed(a: Column, b: Column) -> Column:
    """The overlap that sets of these sizes need."""
    return F.ceil(MIN_PERCENT * (a + b) / (100 + MIN_PERCENT) - F.lit(1e-9))


def _sizes_fit(a: Column, b: Column) -> Column:
    return 100 * F.least(a, b) >= MIN_PERCENT * F.greatest(a, b)


def _in_prefix(at: Column, size: Column, other: Column) -> Column:
    """Whether a shingle's place is early enough to be the first that a similar pair of these sizes shares."""
    return at <= size - _needed(size, other)


def _possible_partners(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Sets that may have a partner, with their shared shingles, rarest first.

    ``bits`` has a bit set for every shared shingle, for the suffix filter.
    """
    distinct = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.max("n_shingles").alias("n"))
    parts = int((distinct.agg(F.sum("n")).first()[0] or 0) // _PART_SHINGLES + 1)
    packed = documents.select("text").mapInArrow(_pack(parts), "part int, shingles binary, owners binary, sets binary")
    ordered = _shared_shingles(packed, parts).groupBy("set_id").agg(F.sort_array(F.collect_set(F.struct("frequency", "shingle"))).alias("s"))
    own = F.col("n") - F.size("s")
    prefix = F.col("n") - F.ceil(MIN_PERCENT * F.col("n") / 100) + 1
    bit = lambda x: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(x, 8).bitwiseAND(63).cast("int"))
    word = lambda i: F.aggregate(F.filter("shingles", lambda x: F.pmod(x, F.lit(_SIGNATURE_WORDS)) == i),
                                 F.lit(0).cast("long"), lambda found, x: found.bitwiseOR(bit(x)))
    return (ordered.join(distinct, "set_id").where(own < prefix)
            .select("set_id", "n", own.alias("own"), (prefix - own).cast("int").alias("joined"),
                    F.col("s.shingle").alias("shingles"))
            .withColumn("bits", F.array(*map(word, range(_SIGNATURE_WORDS)))))


def _suffixes_fit(x: str, y: str) -> Column:
    """Whether the bits of two sets leave room for the overlap they need.

    A bit that only one of them has stands for at least one shingle that the other lacks.
    """
    def most(a: str, b: str) -> Column:
        only = (F.bit_count(F.col(f"{a}.bits")[i].bitwiseAND(F.bitwise_not(F.col(f"{b}.bits")[i])))
                for i in range(_SIGNATURE_WORDS))
        return F.col(f"{a}.n") - F.col(f"{a}.own") - sum(only, F.lit(0))

    return F.least(most(x, y), most(y, x)) >= _needed(F.col(f"{x}.n"), F.col(f"{y}.n"))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar."""
    side = lambda x: sets.select(F.col("set_id").alias(x), F.struct("n", "shingles").alias(f"of_{x}"))
    overlap = F.size(F.array_intersect("of_a.shingles", "of_b.shingles"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(overlap >= _needed(F.col("of_a.n"), F.col("of_b.n"))).select("a", "b"))


def _contested(prefixes: DataFrame) -> DataFrame:
    """The rows of shingles that sets of different components share.

    ``home`` is the component that most of a shingle's sets are in, and ``pairs`` adds up to the
    number of pairs that all shingles would make.
    """
    k = F.col("k").cast("double")
    by_shingle = (prefixes.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("k"))
                  .groupBy("shingle").agg(F.max_by("label", F.struct("k", "label")).alias("home"),
                                          F.count(F.lit(1)).alias("labels"),
                                          ((F.sum(k) - F.sum(k * k) / F.sum(k)) / 2).alias("pairs"))
                  .where("labels > 1").drop("labels"))
    return prefixes.join(by_shingle, "shingle")


def _one_each(prefixes: DataFrame, step: int) -> DataFrame:
    """For every set one of another component, with which it shares many prefix shingles.

    All sets of a shingle look at the same one: one with few shingles of its own, as the original of
    many edited copies is. Among equals another one is taken in every step.
    """
    rank = F.struct(F.floor(20 * F.col("own") / F.col("n")).alias("own"), F.xxhash64("set_id", F.lit(step)).alias("x"),
                    "label", "set_id", "n")
    central = prefixes.groupBy("shingle").agg(F.min(rank).alias("other"))
    return (prefixes.join(central, "shingle")
            .where((F.col("label") != F.col("other.label")) & _sizes_fit(F.col("n"), F.col("other.n"))
                   & _in_prefix(F.col("at"), F.col("n"), F.col("other.n")))
            .groupBy(F.col("set_id").alias("a"), F.col("other.set_id").alias("b")).agg(F.count(F.lit(1)).alias("k"))
            .groupBy("a").agg(F.max_by("b", F.struct("k", "b")).alias("b")))


def _all_left(contested: DataFrame, sets: DataFrame) -> DataFrame:
    """Every pair of sets in different components that passes the length, positional and suffix filters.

    The sizes of a pair tell how early its first shared shingle must come in both sets. Shingles
    that only one set has come first, so edited texts that differ too much seldom meet at all.
    """
    mixed = contested.join(sets.select("set_id", "bits"), "set_id")
    # Pairs begin at sets outside a shingle's largest component, so none of that component's own are made.
    x, y = mixed.where("label <> home").alias("x"), mixed.alias("y")
    # At most so many shingles can be shared before this one, and so many after it.
    earlier = F.least(F.col("x.at") - F.col("x.own"), F.col("y.at") - F.col("y.own"))
    later = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")) - 1
    most = earlier + 1 + later
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.label") != F.col("y.label"))
                   & ((F.col("y.label") == F.col("y.home")) | (F.col("x.set_id") < F.col("y.set_id")))
                   & _sizes_fit(F.col("x.n"), F.col("y.n")) & _in_prefix(F.col("x.at"), F.col("x.n"), F.col("y.n"))
                   & _in_prefix(F.col("y.at"), F.col("y.n"), F.col("x.n")) & (most >= _needed(F.col("x.n"), F.col("y.n")))
                   & _suffixes_fit("x", "y"))
    first = F.col("x.set_id") < F.col("y.set_id")
    by_id = lambda c, turned=False: F.when(first != turned, F.col(f"x.{c}")).otherwise(F.col(f"y.{c}"))
    after = F.least(F.col("na") - F.col("pa"), F.col("nb") - F.col("pb")) - 1
    return (pairs.select(by_id("set_id").alias("a"), by_id("set_id", True).alias("b"), by_id("n").alias("na"),
                         by_id("n", True).alias("nb"), by_id("at").alias("pa"), by_id("at", True).alias("pb"))
            .groupBy("a", "b", "na", "nb").agg(F.count(F.lit(1)).alias("k"), F.max("pa").alias("pa"), F.max("pb").alias("pb"))
            .where(F.col("k") + after >= _needed(F.col("na"), F.col("nb"))).select("a", "b"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Component of similar documents for every document: ``doc_id``, ``n_shingles``, ``component_id``.

    Documents are linked if their sets of five-word shingles (A to Z lower-cased; all words at once
    if there are fewer) have a Jaccard similarity of 0.75 or more. ``component_id`` is the least id
    that a document reaches over links. Null texts and texts without words are linked to nothing.
    Repeated rows each come back. Only ``doc_id`` and ``text`` are read.
    """
    sets = stored(shingle_sets(documents), "sets")
    partners = stored(_possible_partners(documents, sets), "partners")
    exploded = partners.select("set_id", "n", "own", F.posexplode(F.slice("shingles", F.lit(1), F.col("joined"))))
    prefixes = exploded.select("set_id", "n", "own", (F.col("own") + F.col("pos")).alias("at"),
                               F.col("col").alias("shingle"), F.col("set_id").alias("label"))
    labels = partners.select(F.col("set_id").alias("id"), F.col("set_id").alias("label"))
    at_first, before, step, last = None, float("inf"), 0, False
    while not last:
        # Shingles whose sets are all linked by now have no part in later steps.
        contested = stored(_contested(prefixes), "contested")
        rows, pairs = contested.agg(F.count(F.lit(1)), F.coalesce(F.sum("pairs"), F.lit(0.0))).first()
        at_first = at_first or rows
        # Comparing one by one goes on only while it clearly cuts the pairs that the last pass makes.
        last = pairs <= 2 * at_first or pairs > 0.8 * before
        if rows:
            chosen = _all_left(contested, partners) if last else _one_each(contested, step)
            labels = merge_linked(labels, stored(_verified(chosen, partners), "similar"))
        prefixes = contested.drop("label", "home", "pairs").join(labels.withColumnRenamed("id", "set_id"), "set_id")
        before, step = pairs, step + 1
    joined = sets.join(labels.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "set_id").alias("label"))
    least = joined.where("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("least"))
    return joined.join(least, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, less all but the least ``doc_id`` of each component.

    Of rows with the same id, null included, and the same text, one stays.
    """
    found = stored(near_duplicates(documents), "near-duplicates")
    # Stored, so that Spark knows its size and sends it to the documents if it is small.
    dropped = stored(found.where("doc_id <> component_id").select("doc_id").distinct(), "dropped")
    left = documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
    repeated = stored(found.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_doc_id")), "repeated-ids")
    if repeated.isEmpty():
        return left
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    return left.join(repeated, same, "left_anti").unionByName(left.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """The component of near duplicates of every document of ``documents``."""
    return near_duplicates(read_source(spark, root, "documents"))
