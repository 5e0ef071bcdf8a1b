"""Language identification: multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased and everything else becomes a space.  Runs of one, two
and three characters are hashed into a fixed number of columns, so the matrix of
log-probabilities has a fixed size per language and is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.folds import bounded_sample, held_out
from cairn.tables import read_table

COLUMNS = 1 << 15
ORDERS = (1, 2, 3)
# Labelled texts that a model is fitted on at most, chosen by the hash of their ids.
MOST_TEXTS = 20_000
UNKNOWN = "und"
_CHUNK_CHARS = 1 << 18


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each 16-bit code point its lower-case letter, or a space."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in map(chr, range(1 << 16))], dtype=np.uint32)


def _grams(texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, list[np.ndarray]]]:
    """For chunks of texts: first and last text, where each begins, and the column of the n-gram at each character.

    Two spaces follow every text, so an n-gram never reaches into the next one.
    """
    table, first = _letters(), 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= _CHUNK_CHARS):
            size += len(texts[last]) + 2
            last += 1
        codes = np.frombuffer(("  ".join(texts[first:last]) + "  ").encode("utf-32-le", "surrogatepass"), dtype="<u4")
        wide = codes > 0xFFFF
        codes = np.where(wide, codes, table[np.where(wide, 0, codes)]).astype(np.uint32)
        starts = np.concatenate([[0], np.cumsum([len(t) + 2 for t in texts[first:last]])[:-1]]).astype(np.int64)
        columns, hashed = [], np.zeros(len(codes), dtype=np.uint32)
        for order in range(1, max(ORDERS) + 1):
            n = len(codes) - order + 1
            hashed = (hashed[:n] * np.uint32(0x01000193)) ^ (codes[order - 1:] * np.uint32(0x9E3779B1))
            if order in ORDERS:
                columns.append(((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - COLUMNS.bit_length() + 1)).astype(np.intp))
        yield first, last, starts, columns
        first = last


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` in the order of the columns of ``log_likelihood`` (n-gram columns x languages)."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_likelihood: np.ndarray

    def posteriors(self, texts: list[str]) -> np.ndarray:
        """The probability of each language for each text."""
        out = np.empty((len(texts), len(self.languages)))
        for first, last, starts, columns in _grams(texts):
            # Sums run over the characters of a text and its two spaces; what begins in those counts nothing.
            ends = np.append(starts[1:], len(columns[0])) - 2
            total = np.zeros((last - first, len(self.languages)))
            for column in columns:
                scores = self.log_likelihood[column]
                for gap in (0, 1):
                    at = ends + gap
                    scores[at[at < len(scores)]] = 0
                total += np.add.reduceat(scores, starts, axis=0, dtype=np.float64)
            out[first:last] = total
        out += self.log_prior
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.1) -> LanguageModel | None:
    """Fit on every row of ``labelled``; rows without a text or language teach nothing.

    The driver receives one row per language and n-gram column that occurs.
    Returns None if there is nothing to learn from.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                counts = np.zeros(COLUMNS, dtype=np.int64)
                for _, _, _, columns in _grams(list(texts)):
                    for column in columns:
                        counts += np.bincount(column, minlength=COLUMNS)
                seen = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": language, "column": np.append(seen, -1), "n": np.append(counts[seen], len(texts))})

    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"))
    sums = (rows.mapInPandas(count, "lang string, column int, n long")
            .groupBy("lang", "column").agg(F.sum("n").alias("n")).toPandas())
    if sums.empty:
        return None
    languages = tuple(sorted(sums["lang"].unique()))
    counts = np.zeros((COLUMNS + 1, len(languages)))
    counts[sums["column"], sums["lang"].map({x: i for i, x in enumerate(languages)})] = sums["n"]
    texts, counts = counts[-1], counts[:-1] + smoothing
    return LanguageModel(languages, np.log(texts / texts.sum()), np.log(counts / counts.sum(axis=0)).astype(np.float32))


def predict_language(documents: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language given the text.

    A null text, a text without a letter, and every text if nothing was learned
    are ``und`` with score 0.  Of equally likely languages the first by name wins.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known, texts = shared.value, texts.fillna("")
        names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        if known is not None:
            usable = np.array([any(map(str.isalpha, t)) for t in texts], dtype=bool)
            if usable.any():
                chances = known.posteriors([t for t, ok in zip(texts, usable) if ok])
                names[usable] = np.array(known.languages, dtype=object)[chances.argmax(axis=1)]
                scores[usable] = chances.max(axis=1)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    found = documents.withColumn("_found", predict(F.col(text)))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def learn_from_documents(documents: DataFrame) -> LanguageModel | None:
    """A model from a bounded sample of the labelled documents that are not held out."""
    usable = documents.where(~held_out("doc_id") & F.col("lang").isNotNull() & F.col("text").isNotNull())
    return fit_languages(bounded_sample(usable, ["doc_id"], MOST_TEXTS))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document's whole text, learned from the documents that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    found = predict_language(documents.select("doc_id", "text"), learn_from_documents(documents))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
