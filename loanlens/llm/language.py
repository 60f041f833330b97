"""Language identification: word frequencies first, shorter and shorter character n-grams after.

The model holds the log frequency of common words in every language. A word that it doesn't know is
scored by its longest known character n-grams instead. Words are scored once per Python worker, and
a text's languages are compared by the sums over its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.scratch import stored
from loanlens.llm.words import DistinctWords, find_words, slices
from loanlens.sources.tables import read_source

UNKNOWN = "und"
FIT_DOCUMENTS = 5_000       # about so many labelled documents of each language are used for fitting, at any corpus size
MAX_WORDS = 60_000          # most words in the model, shared out evenly among the languages
MAX_GRAMS = 60_000          # most n-grams, likewise
GRAM_SIZES = (4, 3, 2, 1)   # in the order in which they are tried
_KEPT_WORDS = 250_000
_ROW_ID_FOLDS = 5


@dataclass
class LanguageModel:
    """Log frequencies by language of words and of n-grams of words marked with ``^`` and ``$``."""

    languages: list[str]
    prior: np.ndarray
    rows: dict[str, int]        # of words, and of n-grams with a leading space
    logs: np.ndarray            # a column for each language

    def score_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The log frequency of each word's letters by language, and whether it has letters."""
        at: list[int] = []
        row: list[int] = []
        weight: list[float] = []
        lettered = np.zeros(len(words), dtype=bool)
        for i, word in enumerate(words):
            for run in [word] if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).split():
                lettered[i] = True
                run = run.lower()
                known = self.rows.get(run)
                found, size = ([known], 1) if known is not None else self._grams(f"^{run}$")
                row += found
                at += [i] * len(found)
                weight += [1 / size] * len(found)
        out = np.zeros((len(words), len(self.languages)))
        for k in range(len(self.languages)):
            out[:, k] = np.bincount(at, self.logs[row, k] * weight, len(words)) if row else 0.0
        return out, lettered

    def _grams(self, marked: str) -> tuple[list[int], int]:
        """The rows of the known n-grams of the longest size that has any."""
        get = self.rows.get
        for n in GRAM_SIZES:
            found = [g for i in range(len(marked) - n + 1) if (g := get(" " + marked[i:i + n])) is not None]
            if found:
                return found, n
        return [], 1


def held_out() -> Column:
    """Whether a document is kept out of fitting, by the CRC-32 of its id written as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % _ROW_ID_FOLDS == 0, F.lit(False))


def _log_frequencies(counts: DataFrame, key: str, languages: list[str], most: int
                     ) -> tuple[list[str], np.ndarray]:
    """Each language's most frequent keys, about ``most`` in all, with their smoothed log frequency in every language."""
    by_frequency = Window.partitionBy("lang").orderBy(F.desc("n"), key)
    chosen = (counts.withColumn("rank", F.row_number().over(by_frequency))
              .where(F.col("rank") <= max(1, most // len(languages))).select(key).distinct())
    found = counts.join(chosen, key).toPandas()
    row, names = pd.factorize(found[key], sort=True)
    values = np.zeros((len(names), len(languages)))
    np.add.at(values, (row, pd.Categorical(found["lang"], languages).codes), found["n"])
    return names.tolist(), np.log((values + 0.1) / (values.sum(axis=0) + 0.1 * max(1, len(names))))


def fit_language_model(labelled: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """Count words and n-grams over about ``fit_documents`` documents of every ``lang``, however rare it is.

    Documents are chosen by a hash of their ids and texts. Rows without text or ``lang`` are left out; with no
    row left the model knows no language.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    shares = stored(labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("documents")), "languages")
    sizes = dict(sorted((r[0], r[1]) for r in shares.collect()))
    languages = list(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), {}, np.zeros((0, 0)))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.col("documents"))
    chosen = labelled.join(shares, "lang").where(place < fit_documents)
    words = stored(
        chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
        .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")), "language-words")
    marked = F.concat(F.lit("^"), "word", F.lit("$"))

    def of_size(n: int) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(marked) - (n - 1), F.lit(1)))
        return F.transform(places, lambda i: F.substring(marked, i, F.lit(n)))

    grams = words.select("lang", "n", F.explode(F.concat(*map(of_size, GRAM_SIZES))).alias("gram"))
    grams = stored(grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-grams")
    prior = np.log(np.array(list(sizes.values()), float) / sum(sizes.values()))
    names, logs = _log_frequencies(words, "word", languages, MAX_WORDS)
    gram_names, gram_logs = _log_frequencies(grams, "gram", languages, MAX_GRAMS)
    rows = {name: i for i, name in enumerate([*names, *(" " + g for g in gram_names)])}
    return LanguageModel(languages, prior, rows, np.concatenate([logs, gram_logs]))


class _Predictor:
    """Scores the texts of one task, each distinct word once."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._clear()

    def _clear(self) -> None:
        self._seen = DistinctWords()
        self._scores, self._lettered = np.zeros((0, len(self._model.languages))), np.zeros(0, bool)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of every text."""
        if len(self._seen) > _KEPT_WORDS:
            self._clear()
        words = find_words(texts, fold_case=True)
        number, new = self._seen.numbers(words)
        if len(new):
            scores, lettered = self._model.score_words(words.texts(new))
            self._scores = np.concatenate([self._scores, scores])
            self._lettered = np.concatenate([self._lettered, lettered])
        if not self._model.languages:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        sums = np.zeros((len(number) + 1, self._scores.shape[1]))
        np.cumsum(self._scores[number], axis=0, out=sums[1:])
        totals = np.diff(sums[words.first], axis=0) + self._model.prior
        share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        names = np.array(self._model.languages, dtype=object)[totals.argmax(axis=1)]
        lettered = np.diff(np.concatenate([[0], np.cumsum(self._lettered[number])])[words.first]) > 0
        return np.where(lettered, names, UNKNOWN), np.where(lettered, share, 0.0)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text: ``doc_id``, ``lang_pred`` and ``score``.

    Texts that are null or have no letter get ``und`` with score 0, as do all texts if the model
    knows no language. The score is the prediction's share of the likelihood.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = _Predictor(shared.value)
        for batch in slices(batches):
            names, share = predictor.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(share)],
                                             names=["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def in_languages(documents: DataFrame, model: LanguageModel, languages: tuple[str, ...], least_score: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose text is in one of ``languages`` with at least ``least_score``.

    Texts that are null or have no letter go. A model that knows no language can't tell, so then all documents stay.
    """
    if not model.languages:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = _Predictor(shared.value)
        for batch in slices(batches):
            names, share = predictor.predict(batch.column("text"))
            yield batch.filter(pa.array(np.isin(names.astype(str), languages) & (share >= least_score)))

    return documents.mapInArrow(keep, documents.schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled ones not held out."""
    documents = read_source(spark, root, "documents")
    model = fit_language_model(documents.where(F.col("doc_id").isNotNull() & ~held_out()))
    return identify_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
